"""Row numbers and running aggregates that avoid moving a whole table or group to one partition.

Sorted rows are split into contiguous ranges, called slices. Each slice is processed
independently, then combined with a one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.storage.scratch import materialize

SLICE_COLUMN = "_slice"


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df` into slices of roughly equal size. `order` must have no ties.

    Adds `_slice`, the partition ID, and `_place`, which is consecutive within a slice. Spark resamples
    the range boundaries on each evaluation, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def number_sliced_rows(
    sliced_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the output of `sort_into_slices` from `after` + 1. Only per-slice statistics are collected."""
    slice_stats = (
        sliced_df.groupBy(SLICE_COLUMN).agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (1 + max((row[SLICE_COLUMN] for row in slice_stats), default=0))
    next_number = after + 1
    for slice_id, row_count, first_position in sorted(slice_stats):
        offsets[slice_id] = next_number - first_position
        next_number += row_count
    offset_literals = ", ".join(f"{offset}L" for offset in offsets)
    return sliced_df.withColumn(
        output_col, F.expr(f"_place + get(array({offset_literals}), {SLICE_COLUMN})")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at `after` + 1."""
    return number_sliced_rows(sort_into_slices(df, order), output_col, after).select(
        output_col, *df.columns
    )


def sum_before(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows, and the group total as `<value_col>_total`.

    `df` must have a `_slice` column that is non-decreasing along `order` within each group.
    """
    partials = _with_preceding_partial_aggregates(
        df, F.sum, value_col, group_cols, order
    )
    preceding_sum = F.coalesce("_in_slice", F.lit(0)) + F.coalesce(
        "_in_earlier_slices", F.lit(0)
    )
    return partials.select(
        *df.columns,
        preceding_sum.alias(output_col),
        F.col("_in_group").alias(f"{value_col}_total"),
    )


def with_preceding_max(
    df: DataFrame,
    value_col: str,
    output_col: str,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the maximum of `value_col` over the group's preceding rows, or null for the first row.

    `df` must have a `_slice` column that is non-decreasing along `order` within each group.
    """
    partials = _with_preceding_partial_aggregates(
        df, F.max, value_col, group_cols, order
    )
    return partials.select(
        *df.columns, F.greatest("_in_slice", "_in_earlier_slices").alias(output_col)
    )


def _with_preceding_partial_aggregates(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    # Use one struct key for both the window and the join, so rows are shuffled once and null keys match.
    keyed = df.withColumn("_part", F.struct(*group_cols, SLICE_COLUMN))
    preceding_rows = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_aggs = df.groupBy(*group_cols, SLICE_COLUMN).agg(
        agg_func(value_col).alias(value_col)
    )
    cross_slice_aggs = slice_aggs.select(
        F.struct(*group_cols, SLICE_COLUMN).alias("_part"),
        agg_func(value_col).over(preceding_slices).alias("_in_earlier_slices"),
        agg_func(value_col).over(all_slices).alias("_in_group"),
    )
    return keyed.withColumn("_in_slice", agg_func(value_col).over(preceding_rows)).join(
        cross_slice_aggs, "_part"
    )
