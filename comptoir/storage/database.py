"""Load tables into a relational database over JDBC."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import is_single_node

log = logging.getLogger(__name__)

URL_SETTING = "spark.comptoir.database.url"

BATCH_SIZE = 5_000

# Derby cannot compare its unbounded text type, so use its maximum varchar length and reject longer strings.
DERBY_TEXT_LENGTH = 32_672

# Spark-to-SQL type mapping, for types whose names differ.
_SQL_TYPES = {
    "string": "text",
    "double": "double precision",
    "timestamp_ntz": "timestamp",
}


@dataclass(frozen=True)
class Database:
    """A database reachable from the driver and all executors. Its JDBC JAR must be on the classpath.

    Attributes:
        properties: connection properties, such as `user` and `password`.
        connections: maximum number of concurrent write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by `spark.comptoir.database.url`.

        If it is unset in local mode, fall back to a new in-memory Derby
        database, which opens no port and is only visible to this process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_single_node(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise write its log to the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(spark, f"jdbc:derby:memory:comptoir{uuid.uuid4().hex};create=true")

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database over a single connection. Intended for small result sets."""
        df = self.spark.read.jdbc(
            self.url, f"({sql}) result_rows", properties=dict(self.properties)
        )
        return df.toDF(*[name.lower() for name in df.columns])

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        primary_keys: Mapping[str, str],
        then: Sequence[str] = (),
    ) -> None:
        """Overwrite the tables in the given order and run the `then` statements, all in one transaction.

        Rows are batch-inserted into staging tables first, so a failure leaves the target tables
        unchanged. Missing schemas and tables are created; existing ones keep their constraints, indexes
        and views. Strings that exceed the database's limit raise an error instead of being truncated.
        """
        for table, df in tables.items():
            self._require_text_to_fit(table, df)
        for schema in sorted({table.rpartition(".")[0] for table in tables} - {""}):
            self._create_schema(schema)
        run_id = uuid.uuid4().hex[:12]
        staging_tables, insert_statements = [], []
        try:
            for table, df in tables.items():
                staging_table = f"{table}_{run_id}"
                self._insert(df.filter("false"), staging_table, "errorifexists")
                staging_tables.append(staging_table)
                insert_statements.append(self._stage(df, table, staging_table))
                if not self._has_table(table):
                    self._create_table(table, df, primary_keys.get(table))
            with self.transaction() as execute:
                for statement in [
                    *self._emptying(list(tables)),
                    *insert_statements,
                    *then,
                ]:
                    execute(statement)
        finally:
            with self.transaction() as execute:
                for name in staging_tables:
                    execute(f"drop table {name}")

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes SQL statements. Commit on success and roll back if the block raises."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _sql_type(self, data_type: str) -> str:
        is_derby_string = data_type == "string" and self.url.startswith("jdbc:derby:")
        return (
            f"varchar({DERBY_TEXT_LENGTH})"
            if is_derby_string
            else _SQL_TYPES.get(data_type, data_type)
        )

    def _require_text_to_fit(self, table: str, df: DataFrame) -> None:
        # Derby measures string length in UTF-16 code units.
        lengths = [
            F.octet_length(F.encode(name, "UTF-16BE")) / 2
            for name, data_type in df.dtypes
            if data_type == "string"
        ]
        if lengths and self._sql_type("string") != "text":
            if not df.filter(
                F.array_max(F.array(*lengths)) > DERBY_TEXT_LENGTH
            ).isEmpty():
                raise ValueError(
                    f"{table} holds text of over {DERBY_TEXT_LENGTH} characters, which Derby would cut"
                )

    def _emptying(self, tables: Sequence[str]) -> list[str]:
        """Build statements that delete all rows. PostgreSQL supports transactional TRUNCATE, which avoids a scan."""
        if self.url.startswith("jdbc:postgresql:"):
            return [f"truncate {', '.join(tables)}"]
        return [f"delete from {table}" for table in reversed(tables)]

    def _create_schema(self, schema: str) -> None:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            if not metadata.getSchemas(
                None,
                schema.upper() if metadata.storesUpperCaseIdentifiers() else schema,
            ).next():
                connection.createStatement().execute(f"create schema {schema}")

    def _connect(self) -> Any:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    def _has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            schema, _, name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            ).rpartition(".")
            return metadata.getTables(
                None, schema or connection.getSchema(), name, None
            ).next()

    def _create_table(self, table: str, df: DataFrame, primary_key: str | None) -> None:
        column_definitions = [
            f"{name} {self._sql_type(data_type)}{' not null primary key' if name == primary_key else ''}"
            for name, data_type in df.dtypes
        ]
        with self.transaction() as execute:
            execute(f"create table {table} ({', '.join(column_definitions)})")

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        # Write timestamp_ntz values as strings so that an executor's time zone cannot shift them.
        timestamp_casts = {
            name: F.col(name).cast("string")
            for name, data_type in df.dtypes
            if data_type == "timestamp_ntz"
        }
        writer = df.withColumns(timestamp_casts).write.options(
            batchsize=BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _stage(self, df: DataFrame, table: str, staging_table: str) -> str:
        """Load the staging table and return the SQL that copies it to the target. Input rows must be distinct."""
        self._insert(df, staging_table, "append")
        expected_count = df.count()
        # A task lost after committing is retried, which inserts duplicate rows.
        has_duplicates = (
            self.query(f"select count(*) as nb from {staging_table}").first().nb
            != expected_count
        )
        log.info("%s: %d rows staged in the database", table, expected_count)
        select_exprs = []
        for name, data_type in df.dtypes:
            source_expr = (
                f'cast("{name}" as varchar(40))'
                if data_type == "timestamp_ntz"
                else f'"{name}"'
            )
            select_exprs.append(f"cast({source_expr} as {self._sql_type(data_type)})")
        select_sql = f"select {'distinct ' if has_duplicates else ''}{', '.join(select_exprs)} from {staging_table}"
        return f"insert into {table} ({', '.join(df.columns)}) {select_sql}"
