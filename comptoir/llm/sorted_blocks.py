"""A generic similarity self-join over a sorted table.

Rows are sorted so that similar ones are close together, then split into equal-sized blocks; a heavily skewed group
simply spans many blocks. Consecutive blocks form a tree whose nodes store bounds on their rows. Starting from the
root paired with itself, each node pair is expanded into its child pairs, pruning those whose bounds rule out a
match. The remaining block pairs are the candidates that tasks compare.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.ordering import number_rows
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

FAN_OUT = 64
MIN_BLOCK_ROWS = 1024

Bounds = Mapping[str, tuple[Callable[[Column], Column], Column]]


def join_sorted_blocks(
    df: DataFrame,
    order: Sequence[str],
    payload: Sequence[str],
    bounds: Bounds,
    may_link: Callable[[Column, Column], Column],
    join: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply `join` to block pairs, covering each row pair within a `group` exactly once unless the bounds prune it.

    Args:
        df: the input rows, with a non-null `group` column.
        order: the columns that sort rows within a group, without ties.
        payload: the columns passed to `join`.
        bounds: maps each name to an aggregate function and its input. The aggregate must be able to merge its results.
        may_link: whether two structs of bounds allow a match. Must be true for a node pair if true for any child pair.
        join: takes the sorted rows of two blocks, or one block and None for a self-join.
        schema: the output schema of `join`.
        block_rows: the maximum number of rows per block.
    """
    spark = df.sparkSession
    numbered = number_rows(df, ["group", *order], "number", after=-1)
    count = numbered.count()
    cores = spark.sparkContext.defaultParallelism
    block_rows = min(block_rows, max(MIN_BLOCK_ROWS, math.ceil(count / cores)))
    blocked = numbered.withColumn("node", F.expr(f"number div {block_rows}"))
    bounds = {
        "first_group": (F.min, F.col("group")),
        "last_group": (F.max, F.col("group")),
        **bounds,
    }
    pairs = _find_candidate_block_pairs(
        blocked, math.ceil(count / block_rows), bounds, may_link
    )

    def join_pair(pair: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        left_count = pc.sum(pc.equal(table["node"], pair[0])).as_py()
        return join(
            table[:left_count], None if pair[0] == pair[1] else table[left_count:]
        )

    # For each pair, keep only the rows in the group range that both blocks cover.
    pair_blocks = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("one", "other")))
    )
    pair_rows = blocked.join(pair_blocks, "node").filter(
        F.col("group").between(F.col("first_group"), F.col("last_group"))
    )
    tasks = max(cores, min(pairs.count(), get_shuffle_partitions(spark)))
    pair_rows = pair_rows.select(
        "one", "other", "node", "number", *payload
    ).repartition(tasks, "one", "other")
    return pair_rows.groupBy("one", "other").applyInArrow(join_pair, schema)


def _find_candidate_block_pairs(
    blocked: DataFrame,
    n_blocks: int,
    bounds: Bounds,
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the block pairs (`one` <= `other`) that may contain a match, with their overlapping group range."""
    leaves = blocked.groupBy("node").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in bounds.items()]
    )
    levels = [materialize(leaves)]
    while FAN_OUT ** len(levels) < n_blocks:
        parents = levels[-1].groupBy(F.expr(f"node div {FAN_OUT}").alias("node"))
        levels.append(
            parents.agg(
                *[
                    agg_fn(F.col(name)).alias(name)
                    for name, (agg_fn, _) in bounds.items()
                ]
            )
        )

    pairs = blocked.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as one", "id as other"
    )
    for nodes in reversed(levels):
        for side in ("one", "other"):
            children = F.explode(
                F.sequence(F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1)
            )
            node_bounds = nodes.select(
                F.col("node").alias(side), F.struct(*bounds).alias(f"{side}_bounds")
            )
            pairs = pairs.withColumn(side, children).join(node_bounds, side)
        group_overlap = {
            "first_group": F.greatest(
                "one_bounds.first_group", "other_bounds.first_group"
            ),
            "last_group": F.least("one_bounds.last_group", "other_bounds.last_group"),
        }
        candidates = pairs.withColumns(group_overlap).filter(
            "one <= other and first_group <= last_group"
        )
        candidates = candidates.filter(
            may_link(F.col("one_bounds"), F.col("other_bounds"))
        )
        pairs = materialize(candidates.select("one", "other", *group_overlap))
    return pairs
