"""Bloom-style prefiltering on a small set of keys, so that only candidate rows need to be shuffled.

The key hashes are broadcast as a bitmap of bounded size. It has no false negatives, even for null keys, but its
false positive rate grows as it fills up, so an exact join or window must follow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.storage.scratch import materialize

# Maximum number of 64-bit words in the bitmap, stored one per row.
WORDS = 2**19


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` occurs in `keys_df`, possibly with some false positives."""
    return _split_by_keys(df, keys_df, key)[0]


def anti_join_with_prefilter(
    df: DataFrame, excluded_df: DataFrame, key: str
) -> DataFrame:
    """Anti join on `key`, shuffling only the candidate matches. Both sides are read twice."""
    candidates, unmatched = _split_by_keys(df, excluded_df, key)
    return unmatched.unionByName(candidates.join(excluded_df.select(key), key, "anti"))


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `key` and rows known to be unique. `df` is read three times."""
    return _split_by_hashes(
        df, key, df.groupBy(F.hash(key).alias("_hash")).count().filter("count > 1")
    )


def _word(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(WORDS))


def _split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    return _split_by_hashes(
        df,
        key,
        keys_df.select(
            F.hash(F.col(key).try_cast(df.schema[key].dataType)).alias("_hash")
        ),
    )


def _split_by_hashes(
    df: DataFrame, key: str, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    bits = F.expr("bit_or(shiftleft(1L, _hash & 63))").alias("_bits")
    bitmap = materialize(
        hashes_df.groupBy(_word(F.col("_hash")).alias("_word")).agg(bits)
    )
    joined = df.join(F.broadcast(bitmap), _word(F.hash(key)) == F.col("_word"), "left")
    is_candidate = (
        F.getbit(F.coalesce("_bits", F.lit(0)), F.hash(key).bitwiseAND(63)) == 1
    )
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)
