"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean distance threshold epsilon, and projecting
onto the leading principal axes never increases distances. Vectors are therefore sorted by their cell in a grid of
width epsilon, and intervals of the sorted sequence are joined recursively, pruning pairs whose bounding boxes are more
than epsilon apart. Spark handles the upper levels of the recursion (`sorted_blocks`) and the lower levels run inside
tasks. The join is exact: no matching pair is missed.
"""

import functools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from comptoir.llm.links import UnionFind, find_component_roots
from comptoir.llm.sorted_blocks import join_sorted_blocks
from comptoir.llm.vectors import as_matrix, is_finite, deduplicate_by_id
from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import materialize

BLOCK_COMPONENTS = 1 << 21
LEAF_ROWS = 256

# Added to epsilon so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-6


def cluster_embeddings(
    embeddings: DataFrame,
    min_similarity: float,
    *,
    within: str | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    grid_dimensions: int = 8,
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine similarity is at least `min_similarity`.

    Returns one row per integer `key` with `n_links` (the number of direct neighbours), `component_id` (the minimum
    key in its connected component) and `kept` (whether the row has that minimum key). Other columns are dropped.
    If `within` is set, only rows with the same value in that column are compared.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null `within`
    value. Shorter vectors are zero-padded. Rows with a null key are dropped, and duplicate keys keep only the
    minimum row. Identical vectors are deduplicated before the join, and dense clusters produce counts, not pairs.
    """
    if not -1 <= min_similarity <= 1 or grid_dimensions < 1:
        raise ValueError("a cosine is from -1 to 1, and the grid needs a dimension")
    group_col = F.col(within).cast("string") if within else F.lit("")
    vectors_df = embeddings.select(F.col(key).cast("bigint"), group_col, vector).toDF(
        "id", "group", "vector"
    )
    # Keep float32 vectors as they are to halve shuffle and storage size. They are upcast only inside the tasks.
    if not isinstance(vectors_df.schema["vector"].dataType.elementType, FloatType):
        vectors_df = vectors_df.withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
    is_nonzero = (F.array_min("vector") < 0) | (F.array_max("vector") > 0)
    is_valid = F.col("group").isNotNull() & is_finite("vector") & is_nonzero
    # A 128-bit hash is enough to identify a vector. Spark treats -0.0 as 0.0 in both hashing and grouping.
    vector_hash = F.struct(
        *[
            F.xxhash64(F.lit(salt), "group", "vector").alias(salt)
            for salt in ("high", "low")
        ]
    )
    vectors_df = materialize(
        deduplicate_by_id(vectors_df).withColumn(
            "address", F.when(is_valid, vector_hash)
        )
    )
    grouped = vectors_df.dropna(subset="address").groupBy("address", "group", "vector")
    distinct_df = materialize(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    neighbours_df = materialize(
        _find_neighbours(distinct_df.drop("address"), min_similarity, grid_dimensions)
    )
    degrees_df = neighbours_df.groupBy(F.col("node").alias("id")).agg(
        F.sum("links").alias("links")
    )
    roots_df = find_component_roots(
        neighbours_df.filter("node != root").select("node", "root")
    ).toDF("id", "root")
    linked_df = distinct_df.join(degrees_df, "id", "left").join(roots_df, "id", "left")
    linked_df = linked_df.selectExpr(
        "address",
        "copies - 1 + coalesce(links, 0) as links",
        "coalesce(root, id) as root",
    )
    return lookup(
        vectors_df.select("id", "address"),
        materialize(linked_df.filter("links > 0")),
        "address",
    ).select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("root", "id") == F.col("id")).alias("kept"),
    )


def compute_principal_axes(
    vectors_df: DataFrame, vector_dim: int, num_axes: int
) -> np.ndarray:
    """Return the top `num_axes` principal axes of the normalised `vector` column, as the columns of a matrix."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Appending a constant 1 to each vector lets one matrix accumulate the count, sums and cross products.
        moments = np.zeros((vector_dim + 1, vector_dim + 1))
        for batch in batches:
            augmented = np.pad(
                _normalise_vectors(batch["vector"], vector_dim),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(moments.size), moments.ravel()], names=["cell", "value"]
        )

    sums_df = (
        vectors_df.select("vector")
        .mapInArrow(compute_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = (
        sums_df.toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(vector_dim + 1, vector_dim + 1)
    )
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def find_candidate_interval_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield pairs of leaf-sized intervals that cover every pair of points within `epsilon` of each other.

    `left` must either equal or precede `right`.
    """
    bounding_boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}
    stack = [(left, right)] if left and right else []
    while stack:
        left, right = stack.pop()
        for span in {left, right} - bounding_boxes.keys():
            bounding_boxes[span] = points[span.start : span.stop].min(axis=0), points[
                span.start : span.stop
            ].max(axis=0)
        (left_min, left_max), (right_min, right_max) = (
            bounding_boxes[left],
            bounding_boxes[right],
        )
        gaps = np.maximum(0, np.maximum(left_min - right_max, right_min - left_max))
        if gaps @ gaps > epsilon**2:
            continue
        if max(len(left), len(right)) <= LEAF_ROWS:
            yield left, right
        else:
            stack += [
                (a, b)
                for a in _split_interval(left)
                for b in _split_interval(right)
                if a.start <= b.start
            ]


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval]
        if len(interval) <= LEAF_ROWS
        else [interval[:middle], interval[middle:]]
    )


def _normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, vector_dim: int
) -> np.ndarray:
    matrix = as_matrix(vectors, vector_dim).astype(np.float64, copy=False)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_links(
    unit_vectors: np.ndarray,
    group_ids: np.ndarray,
    copy_counts: np.ndarray,
    interval_pairs: Iterator[tuple[range, range]],
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's link count, weighted by `copy_counts`, and the lowest index in its connected component.

    Links are counted with matrix products. Only pairs that are not already connected are enumerated.
    """
    link_counts = np.zeros(len(unit_vectors))
    weights = copy_counts.astype(float)
    union_find = UnionFind(len(unit_vectors))
    for pair in interval_pairs:
        a, b = (slice(interval.start, interval.stop) for interval in pair)
        is_match = (unit_vectors[a] @ unit_vectors[b].T >= min_similarity) & (
            group_ids[a, None] == group_ids[b]
        )
        is_match = np.triu(is_match, 1) if a == b else is_match
        if is_match.any():
            link_counts[a] += is_match @ weights[b]
            link_counts[b] += weights[a] @ is_match
            roots_differ = union_find.roots()[a, None] != union_find.roots()[b]
            left_idx, right_idx = np.divmod(
                np.flatnonzero(is_match & roots_differ), is_match.shape[1]
            )
            union_find.link(left_idx + a.start, right_idx + b.start)
    return link_counts.astype(np.int64), union_find.roots()


def _find_neighbours(
    distinct_df: DataFrame, min_similarity: float, grid_dimensions: int
) -> DataFrame:
    """Return one row per linked `node` per block pair, with its `links` count and component `root` in that pair."""
    vector_dim = distinct_df.agg(F.max(F.size("vector"))).first()[0]
    if vector_dim is None:
        return distinct_df.selectExpr("id as node", "copies as links", "id as root")
    epsilon = math.sqrt(2 - 2 * min_similarity) + _TOLERANCE
    axes = compute_principal_axes(distinct_df, vector_dim, grid_dimensions)
    dimensions = range(axes.shape[1])

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = _normalise_vectors(vectors, vector_dim) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * len(dimensions), points.ravel()
        )

    def boxes_within_epsilon(left: Column, right: Column) -> Column:
        gaps = (
            F.greatest(
                left[f"low{i}"] - right[f"high{i}"], right[f"low{i}"] - left[f"high{i}"]
            )
            for i in dimensions
        )
        return (
            functools.reduce(
                operator.add, (F.greatest(gap, F.lit(0.0)) ** 2 for gap in gaps)
            )
            <= epsilon**2
        )

    def join_block_pair(left: pa.Table, right: pa.Table | None) -> pa.Table:
        table = left if right is None else pa.concat_tables([left, right])
        ids = table["id"].to_numpy()
        copy_counts = table["copies"].to_numpy()
        unit_vectors = _normalise_vectors(table["vector"], vector_dim)
        left_rows = range(len(left))
        right_rows = range(0 if right is None else len(left), len(table))
        # Use the group as an extra coordinate so that interval pairs from different groups are pruned.
        group_ids = (
            table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        interval_pairs = find_candidate_interval_pairs(
            np.column_stack([2 * epsilon * group_ids, unit_vectors @ axes]),
            left_rows,
            right_rows,
            epsilon,
        )
        link_counts, roots = _count_links(
            unit_vectors, group_ids, copy_counts, interval_pairs, min_similarity
        )
        return pa.table({"node": ids, "links": link_counts, "root": ids[roots]}).filter(
            link_counts > 0
        )

    projected_df = distinct_df.withColumn("place", project("vector"))
    return join_sorted_blocks(
        projected_df.withColumn(
            "cell",
            F.transform("place", lambda coordinate: F.floor(coordinate / epsilon)),
        ),
        order=["cell", "id"],
        payload=["id", "group", "copies", "vector"],
        bounds={f"low{i}": (F.min, F.col("place")[i]) for i in dimensions}
        | {f"high{i}": (F.max, F.col("place")[i]) for i in dimensions},
        may_link=boxes_within_epsilon,
        join=join_block_pair,
        schema="node bigint, links bigint, root bigint",
        block_rows=max(1, BLOCK_COMPONENTS // vector_dim),
    )
