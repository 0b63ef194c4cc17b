"""Small helpers for building and reshaping DataFrames."""

import functools
import json
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stored_bytes(rows: DataFrame) -> int:
    """Return `estimate_size_bytes` for a file-backed table, or 0 if Spark's estimate is implausibly large."""
    estimate = estimate_size_bytes(rows)
    return estimate if estimate < 2**50 else 0


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return functools.reduce(DataFrame.unionByName, dfs)


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    Spark pushes a filter below a plain projection by inlining the column's expression
    in the predicate. A generator prevents this, so each value is computed once.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        F.inline(F.array(struct_col)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `on` columns using null-safe equality, keeping the join keys from `left`."""
    right_keys = {key: f"_right_{key}" for key in on}
    join_condition = functools.reduce(
        operator.and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def aggregate_to_rows(
    rows: DataFrame, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Compute one output row per record in a single aggregation pass, even if the input is empty.

    Each record maps column names to literals or to aggregate expressions over all of `rows`.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return rows.agg(F.array(*structs).alias("records")).select(
        F.inline_outer("records")
    )
