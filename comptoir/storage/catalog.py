"""Register warehouse tables in the Spark catalog for SQL users and dashboards."""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.frames import create_literal_df, union_all
from comptoir.storage.warehouse import Snapshot


def register_tables(
    snapshot: Snapshot, schemas: Mapping[str, Sequence[str]], prefix: str = ""
) -> None:
    """Create any missing schemas and tables, and set the table locations to the snapshot's directories.

    The tables are external, so no data is copied or deleted. Call this again after each release.
    """
    spark = snapshot.spark
    for schema, tables in schemas.items():
        location = _quote_sql_string(f"{snapshot.folder.uri}/schemas/{schema}")
        spark.sql(f"create schema if not exists `{prefix}{schema}` location {location}")
        for table in tables:
            qualified_name = f"`{prefix}{schema}`.`{table}`"
            location = _quote_sql_string(_location(snapshot, table))
            columns_ddl = snapshot.schema(table).toNullable().toDDL()
            spark.sql(
                f"create table if not exists {qualified_name} ({columns_ddl}) using parquet location {location}"
            )
            spark.sql(f"alter table {qualified_name} set location {location}")


def build_table_inventory(
    spark: SparkSession, schemas: Sequence[str], prefix: str = ""
) -> DataFrame:
    """List the catalog tables in the given schemas with their row counts."""
    row_counts = [
        create_literal_df(
            spark, [], "table_schema string, table_name string, nb_lignes bigint"
        )
    ]
    for schema in schemas:
        for table in spark.sql(f"show tables in `{prefix}{schema}`").collect():
            if not table.isTemporary:
                df = spark.table(f"`{prefix}{schema}`.`{table.tableName}`")
                row_counts.append(
                    df.agg(F.lit(schema), F.lit(table.tableName), F.count("*")).toDF(
                        *row_counts[0].columns
                    )
                )
    return union_all(row_counts)


def _location(snapshot: Snapshot, table: str) -> str:
    """Return a single path covering the table's directories, using a glob pattern if there are several."""
    folders = snapshot.folders(table)
    if not folders:
        return snapshot.folder.create_folder(f"tables/{table}/empty")
    if len(folders) == 1:
        return f"{snapshot.folder.uri}/{folders[0]}"
    parent = posixpath.commonpath(folders)
    relative_paths = ",".join(posixpath.relpath(name, parent) for name in folders)
    return f"{snapshot.folder.uri}/{parent}/{{{relative_paths}}}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
