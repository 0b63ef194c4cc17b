"""Skew-aware joins from a large DataFrame to lookup tables of any size.

A table within `spark.sql.autoBroadcastJoinThreshold` is broadcast to avoid a shuffle. For a larger
table, a first pass counts the input rows per hash bucket of the join key. Rows in a skewed bucket,
such as the guest account's, are then salted in proportion to the bucket's size, and only the
lookup rows in that bucket are replicated for each salt value. Exact duplicate rows get the
same salt, so large groups of duplicates are left to Spark's adaptive skew join.
"""

import functools
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.frames import estimate_size_bytes, create_literal_df
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

_NUM_BUCKETS = 16_384

# Maximum stored bytes of a lookup table per task for a shuffle hash join, since hash tables cannot spill.
MOST_HASHED_BYTES = 8 * 2**20


@dataclass(frozen=True, eq=False)
class Lookup:
    """Join specification for a lookup table with few rows per key.

    Attributes:
        on: Join key columns, with the same names and types on both sides. Null keys never match.
        how: Join type: `left`, `inner`, `semi` or `anti`.
        where: Additional join condition, which may reference both sides.
        no_larger_than: A DataFrame known to be at least as large as `table`, used instead for size
            estimation. Spark estimates the size of a join result as the product of its input sizes.
        then: Transformation applied to the join result before the next lookup.
        unique: Whether the table has one narrow row per key. Its partitions are then evenly
            sized, which allows a shuffle hash join instead of a sort-merge join.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "left"
    where: Column | None = None
    no_larger_than: DataFrame | None = None
    then: Callable[[DataFrame], DataFrame] | None = None
    unique: bool = False

    def __post_init__(self) -> None:
        if self.how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"a lookup cannot be a {self.how} join")

    @property
    def keys(self) -> list[str]:
        """The join key column names."""
        return [self.on] if isinstance(self.on, str) else list(self.on)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def enrich(df: DataFrame, *lookups: Lookup, costly: bool = False) -> DataFrame:
    """Join `df` to each lookup in order. All join keys must be columns of `df`.

    Select only the needed columns first, since the salt is a hash of the whole row. Set `costly`
    to materialize `df` rather than compute it twice when a table is too large to broadcast.
    """
    large_lookups = [
        spec
        for spec in lookups
        if not fits_broadcast(spec.no_larger_than or spec.table)
    ]
    if large_lookups and costly:
        df = materialize(df)
    salt_factors = _compute_salt_factors(df, large_lookups) if large_lookups else {}
    for spec in lookups:
        if spec not in salt_factors:
            df = _join_lookup(df, F.broadcast(spec.table), spec.keys, spec)
        elif salt_factors[spec]:
            df = _salted_join(df, spec, salt_factors[spec])
        else:
            df = _join_lookup(
                df, _hint_shuffle_hash_if_safe(spec.table, spec), spec.keys, spec
            )
        if spec.then:
            df = spec.then(df)
    return df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join `df` to a single lookup table. See `enrich`."""
    return enrich(df, Lookup(lookup_df, on, how), costly=costly)


def build_exists_lookup(keys_df: DataFrame, flag_col: str) -> Lookup:
    """Build a lookup that adds `flag_col`: true if the key is in `keys_df`, else null. Keys must be unique."""
    return Lookup(keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns)


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))


def _compute_salt_factors(
    df: DataFrame, lookups: Sequence[Lookup]
) -> dict[Lookup, dict[int, int]]:
    """Return the number of salt values for each skewed bucket of each lookup."""
    buckets = F.posexplode(F.array(*[_bucket(spec.keys) for spec in lookups])).alias(
        "lookup", "bucket"
    )
    bucket_counts = df.select(buckets).groupBy("lookup", "bucket").count()
    # The target split size is a quarter of an average partition, but at least four average buckets.
    num_splits = min(4 * get_shuffle_partitions(df.sparkSession), _NUM_BUCKETS // 4)
    lookup_stats = bucket_counts.groupBy("lookup").agg(
        (F.sum("count") / num_splits).alias("piece"),
        F.collect_list(F.struct("bucket", "count")).alias("buckets"),
    )
    skewed_buckets = F.filter(
        "buckets", lambda bucket: bucket["count"] > F.ceil("piece")
    )
    salt_factors: dict[Lookup, dict[int, int]] = {spec: {} for spec in lookups}
    for index, split_size, skewed_counts in lookup_stats.select(
        "lookup", "piece", skewed_buckets
    ).collect():
        salt_factors[lookups[index]] = {
            bucket: math.ceil(count / split_size) for bucket, count in skewed_counts
        }
    return salt_factors


def _salted_join(
    df: DataFrame, spec: Lookup, salt_factors: dict[int, int]
) -> DataFrame:
    if df.select(spec.keys).dtypes != spec.table.select(spec.keys).dtypes:
        raise TypeError(
            f"the key {spec.keys} has other types in the table than in the rows"
        )
    skewed_buckets = F.broadcast(
        create_literal_df(
            df.sparkSession, salt_factors.items(), "_bucket long, _fanout long"
        )
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(
            skewed_buckets, _bucket(spec.keys) == F.col("_bucket"), "left"
        ).select(*side_df.columns, salt.alias("_salt"))

    salt_factor = F.coalesce("_fanout", F.lit(1))
    # Derive the salt from row content only, so partitioning stays deterministic across task retries.
    salted = with_salt(
        df,
        F.when(salt_factor > 1, F.pmod(F.xxhash64(*df.columns), salt_factor)).otherwise(
            0
        ),
    )
    replicated = with_salt(spec.table, F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    return _join_lookup(
        salted,
        _hint_shuffle_hash_if_safe(replicated, spec),
        [*spec.keys, "_salt"],
        spec,
    ).drop("_salt")


def _hint_shuffle_hash_if_safe(build_df: DataFrame, spec: Lookup) -> DataFrame:
    max_bytes = MOST_HASHED_BYTES * get_shuffle_partitions(build_df.sparkSession)
    is_safe = (
        spec.unique
        and estimate_size_bytes(spec.no_larger_than or spec.table) <= max_bytes
    )
    return build_df.hint("shuffle_hash") if is_safe else build_df


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spec: Lookup
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if spec.where is not None:
        conditions.append(spec.where)
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        functools.reduce(operator.and_, conditions),
        spec.how,
    )
    return joined.drop(*key_aliases.values())
