"""Operators for deduplicating rows by key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which should have no ties. Null is a valid key.

    Spark applies the one-row limit in every task before the shuffle (WindowGroupLimit),
    so even a heavily skewed key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key. Nulls rank lowest."""
    return keep_first(df, keys, [F.desc(column) for column in order_by])


def compute_group_modes(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the smallest value."""
    counts = df.groupBy(*keys, value_col).agg(F.count(value_col).alias("_rows"))
    return keep_first(counts, keys, [F.desc("_rows"), value_col]).drop("_rows")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their row count `nb_copies` and any extra aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("nb_copies"), *aggregates)
        .filter("nb_copies > 1")
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles every copy of a row to one task. Running this first reduces that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
