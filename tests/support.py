"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.plain_sql import build_statement
from comptoir.sources.schemas import TABLE_COLUMNS, to_ddl


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    ddl = to_ddl(TABLE_COLUMNS[schema]) if schema in TABLE_COLUMNS else schema
    return spark.createDataFrame(create_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(
    output_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            create_arrow_table(to_ddl(columns), tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        rows,
        key=lambda row: [
            () if isinstance(value, float | None) else (value,) for value in row
        ],
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the named reference SQL query run on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_statement(sql_name))
        assert df.columns == expected.columns
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def assert_declared_columns(df: DataFrame, job: str) -> None:
    """The names and types that `result_columns.txt` declares for a job's result, if it declares any."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    schemas = dict(line.split(": ") for line in lines)
    assert (
        job not in schemas
        or df.schema.simpleString() == StructType.fromDDL(schemas[job]).simpleString()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


# Disable automatic broadcast joins to simulate cluster-scale tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
