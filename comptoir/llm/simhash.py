"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Texts are read once and never shuffled; identical fingerprints are deduplicated. To distribute the join, the bits are
split into bands. Two fingerprints that differ in d bits differ in at most d bands, so the table is replicated with
each combination of all but d bands as the join key (Manku et al., 2007). Each replica is sorted by Gray rank and
searched with `gray_index`. No pair within the Hamming distance threshold is missed.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.boundaries import white_space
from comptoir.llm.gray_index import find_close_pairs, with_gray_rank
from comptoir.llm.links import UnionFind, find_component_roots
from comptoir.llm.sorted_blocks import join_sorted_blocks
from comptoir.llm.texts import batch_texts_by_size, with_text_fields
from comptoir.operators.dedup import keep_first
from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

BLOCK_ROWS = 1 << 18

# Use more replicas with longer keys when the average number of fingerprints per key would exceed this.
FINGERPRINTS_PER_KEY = 512


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *, text: str = "text"
) -> DataFrame:
    """Add the SimHash of each full text as a bigint `fingerprint` column, replacing any existing one.

    A-Z are lower-cased, and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more
    than half the shingles, counting duplicates. A text shorter than one shingle is treated as a single shingle.
    Texts with no words, including null texts, get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_text_fields(
        docs,
        text,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint bigint",
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `fingerprint` and `component_id` (the smallest key in its connected component).

    Fingerprints are linked if they differ in at most `max_distance` bits; texts with no words get no special
    treatment. Duplicate rows are preserved. Rows with a null key are not clustered and get a null component.
    Other columns are dropped.
    """
    texts = docs.select(F.col(key).cast("bigint"), text).toDF("id", "text")
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    return cluster_fingerprints(fingerprints, max_distance).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each `cluster_by_simhash` cluster, with all its columns.

    If several rows share that key, only one is kept. All rows with a null key are kept.
    """
    identity_cols = [
        F.col(key).cast("bigint").alias("id"),
        F.xxhash64(text).alias("content"),
    ]
    texts = docs.select(*identity_cols, F.col(text).alias("text"))
    clusters = cluster_fingerprints(
        materialize(with_fingerprints(texts, shingle_words).drop("text")), max_distance
    )
    canonical = keep_first(
        clusters.filter("id = component_id"), ["id"], ["content"]
    ).select("id", "content")
    rows = docs.select(*identity_cols, F.struct("*").alias("row"))
    deduplicated = keep_first(rows.filter("id is not null"), canonical.columns, ["id"])
    return (
        deduplicated.join(canonical, canonical.columns, "semi")
        .unionByName(rows.filter("id is null"))
        .select("row.*")
    )


def cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with `id` and `fingerprint` columns."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    with_id = fingerprints.dropna(subset="id")
    distinct = materialize(
        with_id.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    roots = find_component_roots(
        materialize(_find_spanning_links(distinct, max_distance))
    ).toDF("id", "root")
    clustered = distinct.join(roots, "id", "left").filter(
        "copies > 1 or root is not null"
    )
    canonical_ids = materialize(
        clustered.select("fingerprint", F.coalesce("root", "id").alias("leader"))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("leader", "id"))
    return lookup(fingerprints, canonical_ids, "fingerprint").select(
        *fingerprints.columns, component.alias("component_id")
    )


def build_key_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks for `count` fingerprints so that any two within `max_distance` match on at least one mask."""
    for bands_per_key in range(1, min(4, 64 - max_distance) + 1):
        n_bands = max_distance + bands_per_key
        if count <= FINGERPRINTS_PER_KEY * 2 ** (64 * bands_per_key / n_bands):
            break
    bands = [
        (1 << 64 * (band + 1) // n_bands) - (1 << 64 * band // n_bands)
        for band in range(n_bands)
    ]
    return [sum(key_bands) for key_bands in combinations(bands, bands_per_key)]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    current_row = -1
    overlap_words = []
    is_short = False
    for rows, batch in batch_texts_by_size(texts, 1 << 20, [white_space]):
        for row, content in enumerate(
            batch.cast(pa.large_binary()).to_pylist(), rows.start
        ):
            # Carry trailing words between chunks of a long text so that shingles can span chunk boundaries.
            if row != current_row:
                current_row = row
                overlap_words = []
                is_short = True
            words = overlap_words + content.lower().split()
            overlap_words = words[max(0, len(words) - shingle_words + 1) :]
            if is_short:
                votes[row], is_short = (
                    _count_bit_votes(words, min(shingle_words, len(words))),
                    len(words) < shingle_words,
                )
            else:
                votes[row] += _count_bit_votes(words, shingle_words)
    return pa.array(np.packbits(votes > 0, axis=1).view(np.int64).ravel())


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, for each bit, the number of shingle hashes with it set minus the number with it unset."""
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
        axis=0, dtype=np.int32
    ) - len(hashes)


def _connect(
    forest: UnionFind,
    fingerprints: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    max_distance: int,
    key_mask: int,
) -> None:
    """Union `left_rows` with the `right_rows` within `max_distance`. Pass the same array for a self-join."""

    def get_components() -> tuple[np.ndarray, np.ndarray]:
        return forest.roots()[left_rows], forest.roots()[right_rows]

    right_fingerprints = None if right_rows is left_rows else fingerprints[right_rows]
    for left, right in find_close_pairs(
        fingerprints[left_rows],
        right_fingerprints,
        max_distance,
        key_mask,
        get_components,
    ):
        forest.link(left_rows[left], right_rows[right])


def _find_spanning_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Return enough (`node`, `root`) edges between ids to connect all fingerprints within `max_distance`."""
    masks = build_key_masks(distinct.count(), max_distance)
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )
    replicas = distinct.select(
        "id", "fingerprint", F.posexplode(signed_masks).alias("copy", "mask")
    )
    replicas = replicas.selectExpr(
        "id", "fingerprint", "copy", "fingerprint & mask as key", "fingerprint as rank"
    )
    replicas = with_gray_rank(with_gray_rank(replicas, "key"), "rank")
    replicas = replicas.select(
        F.struct("copy", "key").alias("group"), "rank", "id", "fingerprint", "copy"
    )

    def may_link(left: Column, right: Column) -> Column:
        left_only_bits = left["in_all"].bitwiseAND(F.bitwise_not(right["in_any"]))
        right_only_bits = right["in_all"].bitwiseAND(F.bitwise_not(left["in_any"]))
        return F.bit_count(left_only_bits.bitwiseOR(right_only_bits)) <= max_distance

    def join_blocks(left: pa.Table, right: pa.Table | None) -> pa.Table:
        combined = left if right is None else pa.concat_tables([left, right])
        ids, fingerprints, replica_ids = (
            combined[name].to_numpy() for name in ("id", "fingerprint", "copy")
        )
        forest = UnionFind(len(combined))
        for replica_id in pc.unique(left["copy"]).to_pylist():
            rows = np.flatnonzero(replica_ids == replica_id)
            left_rows, right_rows = (
                (rows, rows)
                if right is None
                else (rows[rows < len(left)], rows[rows >= len(left)])
            )
            _connect(
                forest,
                fingerprints,
                left_rows,
                right_rows,
                max_distance,
                masks[replica_id],
            )
        roots = ids[forest.roots()]
        return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

    return join_sorted_blocks(
        replicas,
        order=["rank"],
        payload=["id", "fingerprint", "copy"],
        bounds={
            "in_all": (F.bit_and, F.col("fingerprint")),
            "in_any": (F.bit_or, F.col("fingerprint")),
        },
        may_link=may_link,
        join=join_blocks,
        schema="node bigint, root bigint",
        block_rows=BLOCK_ROWS,
    )
