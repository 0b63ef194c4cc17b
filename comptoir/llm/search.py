"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

Follows Hwang et al., "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012). On a segment of n
components, the squared distance between two vectors is at least n times the sum of the squared differences of their
means and standard deviations. Summing over segments gives a lower bound on the distance, and therefore an upper
bound on the inner product. Candidates are pruned from coarse to fine, and only those remaining are scored exactly.

Queries and candidates are both partitioned into blocks, so neither is broadcast and memory per task is bounded.
"""

import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from comptoir.llm.vectors import as_matrix, is_finite, deduplicate_by_id
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

Metric = Literal["inner_product", "euclidean"]

BLOCK_COMPONENTS = 1 << 21

_QUERIES_PER_BATCH = 256
_MAX_CANDIDATES_PER_BATCH = 2048
_PRODUCTS_PER_BATCH = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max


def quantise(vector: Column | str, scale: float) -> Column:
    """Return floor(`scale` * x) for each component, or null if any component is null or non-finite.

    Results are clamped to the bigint range.
    """
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `key` column and an integer array `vector` column. The score is the exact inner
    product or negative squared distance, clamped to the bigint range. Ties are broken by the smaller key. With
    `exclude_self`, the candidate with the same key as the query is skipped.

    Rows with a null key, vector or component are ignored, and rows are deduplicated by key, keeping the smallest
    vector. Shorter vectors are padded with zeros. Other columns are dropped.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    queries, n_queries, query_width = _prepare_vectors(queries, key, vector)
    candidates, n_candidates, candidate_width = _prepare_vectors(
        candidates, key, vector
    )
    width = max(query_width, candidate_width, 1)
    query_blocks = max(1, math.ceil(n_queries * width / BLOCK_COMPONENTS))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(cores / query_blocks),
        math.ceil(n_candidates * width / BLOCK_COMPONENTS),
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_block = _VectorBlock(query_block, width)
        candidate_block = _VectorBlock(candidate_block.sort_by("id"), width)
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(query_block.ids), _QUERIES_PER_BATCH):
            query_batch = slice(start, start + _QUERIES_PER_BATCH)
            results.append(
                _search_block(
                    query_block, query_batch, candidate_block, k, metric, exclude_self
                )
            )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    block_keys = ["query_block", "candidate_block"]
    query_side = _replicate_to_block_pairs(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_side = _replicate_to_block_pairs(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    # A block pair's cost is the product of its block sizes, which Spark's size-based partition coalescing ignores.
    tasks = min(
        query_blocks * candidate_blocks,
        max(cores, get_shuffle_partitions(queries.sparkSession)),
    )
    query_side, candidate_side = (
        df.repartition(tasks, *block_keys).groupBy(*block_keys)
        for df in (query_side, candidate_side)
    )
    local_top_k = query_side.cogroup(candidate_side).applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(segment length), from coarse to fine.

    Each level preserves vector norms and never increases the distance between two vectors.
    """
    n_rows, width = vectors.shape
    levels, length = [], 2
    while not levels or length < width:
        count = math.ceil(width / length)
        segments = np.pad(
            vectors.astype(float), ((0, 0), (0, count * length - width))
        ).reshape(n_rows, count, length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)
        )
        length *= 4
    return levels[::-1]


class _VectorBlock:
    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids = table["id"].to_numpy()
        self.vectors = as_matrix(table["vector"], width)
        self.levels = compute_segment_statistics(self.vectors)
        self.squares = (self.levels[0] ** 2).sum(axis=1)


def _prepare_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated rows with their count and maximum vector length."""
    df = df.select(key, vector).toDF("id", "vector")
    if not isinstance(df.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError(f"{vector} must hold integers; see quantise")
    df = df.withColumns(
        {
            "id": F.col("id").cast("bigint"),
            "vector": F.col("vector").cast("array<bigint>"),
        }
    )
    valid_df = materialize(deduplicate_by_id(df.filter(is_finite("vector"))))
    count, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return valid_df, count, width or 0


def _replicate_to_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Hash each row into a block, then replicate it for every block on the other side."""
    blocked = df.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    )
    return blocked.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _search_block(
    queries: _VectorBlock,
    query_batch: slice,
    candidates: _VectorBlock,
    k: int,
    metric: Metric,
    exclude_self: bool,
) -> np.ndarray:
    """Return top-k query ids, candidate ids and scores. Candidate batches start small to raise the threshold early."""
    n_queries = len(queries.ids[query_batch])
    top_k = np.empty((3, 0), np.int64)
    threshold = np.full(n_queries, -_INT64_MAX - 1)
    start = 0
    while start < len(candidates.ids):
        candidate_batch = slice(
            start, start + min(max(start, k + 1), _MAX_CANDIDATES_PER_BATCH)
        )
        query, candidate = _prune_candidates(
            queries,
            query_batch,
            candidates,
            candidate_batch,
            np.where(threshold < -_INT64_MAX, -np.inf, threshold),
            metric,
        )
        score = _compute_exact_scores(queries, query, candidates, candidate, metric)
        # Candidates are sorted by id, so one that only equals the threshold loses the tie-break.
        is_better = score > threshold[query - query_batch.start]
        if exclude_self:
            is_better &= queries.ids[query] != candidates.ids[candidate]
        top_k = np.hstack([top_k, np.array([query, candidate, score])[:, is_better]])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        threshold[top_k[0, rank == k] - query_batch.start] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
        start = candidate_batch.stop
    return np.array([queries.ids[top_k[0]], candidates.ids[top_k[1]], top_k[2]])


def _prune_candidates(
    queries: _VectorBlock,
    query_batch: slice,
    candidates: _VectorBlock,
    candidate_batch: slice,
    threshold: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose score upper bound meets the query's threshold at every resolution."""
    squared_norms = (
        queries.squares[query_batch, None] + candidates.squares[candidate_batch]
    )
    # Minimum inner product of the segment statistics, minus a tolerance for rounding error.
    min_product = (
        threshold[:, None]
        if metric == "inner_product"
        else (threshold[:, None] + squared_norms) / 2
    ) - 1e-9 * squared_norms
    mask = np.ones(min_product.shape, bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        query_stats = query_stats[query_batch]
        candidate_stats = candidate_stats[candidate_batch]
        # While many pairs remain, a dense matrix product is cheaper than gathering them by index.
        if np.count_nonzero(mask) > mask.size // 64:
            mask &= query_stats @ candidate_stats.T >= min_product
        else:
            query, candidate = np.nonzero(mask)
            mask[query, candidate] = (
                np.einsum("ij,ij->i", query_stats[query], candidate_stats[candidate])
                >= min_product[query, candidate]
            )
    query, candidate = np.nonzero(mask)
    return query + query_batch.start, candidate + candidate_batch.start


def _compute_exact_scores(
    queries: _VectorBlock,
    query: np.ndarray,
    candidates: _VectorBlock,
    candidate: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    batch_size = 1 + _PRODUCTS_PER_BATCH // queries.vectors.shape[1]
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.vectors[query[batch]]
        right = candidates.vectors[candidate[batch]]
        if (
            queries.squares[query[batch]] + candidates.squares[candidate[batch]]
        ).max() > _INT64_MAX / 4:
            left = left.astype(object)
            right = right.astype(object)
        terms = left * right if metric == "inner_product" else -((left - right) ** 2)
        scores[batch] = terms.sum(axis=1).clip(-_INT64_MAX, _INT64_MAX)
    return scores
