"""A set of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes the old data before the new data is complete. Here every
write goes to a new folder instead, and a small numbered manifest, the release, then lists the
folders that make up each table. Readers use the latest release:

    <root>/tables/<table>/<write>/[periode=<value>/]*.parquet
    <root>/releases/<number>.json
    <root>/loads/<load id>/<table>.json     checkpoints for tables written by an unfinished load
    <root>/loads/<load id>/stages/...       staging data for those tables

Nothing is ever deleted, so concurrent readers are safe. Only one writer at a time is supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from comptoir.operators.frames import create_literal_df
from comptoir.storage.files import Folder
from comptoir.storage.scratch import materialize, new_scratch_path, write_options

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "periode"


class TableEntry(TypedDict):
    """A table's metadata in a release manifest."""

    schema: str
    folders: list[str]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Snapshot:
    """A view of the warehouse as of one release, isolated from later releases."""

    def __init__(self, warehouse: "Warehouse", release_file: str | None) -> None:
        manifest = warehouse.folder.read_json(release_file) if release_file else {}
        self.spark = warehouse.spark
        self.folder = warehouse.folder
        self.number: int = manifest.get("number", 0)
        self.tables: dict[str, TableEntry] = manifest.get("tables", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self.stages: list[str] = manifest.get("stages", [])

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        """Return the table's folders, oldest first, or an empty list if the table does not exist."""
        return self.tables[table]["folders"] if table in self else []

    def partition_folders(
        self, table: str, partition_values: Collection[int]
    ) -> list[str]:
        """Return the folders of a partitioned table that hold the given partitions."""
        if any(f"/{_PARTITION_COLUMN}=" not in path for path in self.folders(table)):
            raise ValueError(f"{table} is not stored in partitions")
        requested_values = set(map(str, partition_values))
        return [
            path
            for path in self.folders(table)
            if path.rpartition("=")[2] in requested_values
        ]

    def schema(self, table: str) -> StructType:
        """Return the table's schema. Raises LookupError if the table does not exist."""
        if table not in self:
            raise LookupError(
                f"the warehouse at {self.folder.uri} has no table {table}"
            )
        return StructType.fromJson(json.loads(self.tables[table]["schema"]))

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        return self._scan(
            self.schema(table), self.folders(table) if folders is None else folders
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder.uri}/{path}" for path in folders]
        )


class Release(Snapshot):
    """An open transaction on the warehouse. Its reads include its own uncommitted writes."""

    def __init__(
        self, warehouse: "Warehouse", release_file: str | None, load_id: str | None
    ) -> None:
        super().__init__(warehouse, release_file)
        self.stages = []
        self._load_id = load_id
        self._published = self._content()

    def resume(self, table: str) -> bool:
        """Restore the table from a previous attempt at this load. Returns False if no attempt completed it."""
        checkpoint_file = self._load_id and self.folder.last_name(self._receipt(table))
        if checkpoint_file:
            self.tables[table] = self.folder.read_json(checkpoint_file)
            log.info(
                "%s: kept from an earlier attempt at load %s", table, self._load_id
            )
        return bool(checkpoint_file)

    def remember(self, name: str, value: Any = None) -> Any:
        """Return the value already saved under `name` for this load, or save `value` for retries and return it."""
        checkpoint_file = self._receipt(f"notes/{name}")
        if self._load_id and self.folder.last_name(checkpoint_file):
            return self.folder.read_json(checkpoint_file)
        if self._load_id:
            self.folder.create_json(checkpoint_file, value)
        return value

    def stage(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Materialize an intermediate result. Retries of this load reuse it instead of recomputing it."""
        if not self._load_id:
            return materialize(build_df())
        checkpoint_file = self._receipt(f"stages/{name}")
        if not self.folder.last_name(checkpoint_file):
            self.folder.create_json(
                checkpoint_file,
                self._write(name, build_df(), None, f"loads/{self._load_id}/stages"),
            )
        entry = self.folder.read_json(checkpoint_file)
        self.stages.extend(entry["folders"])
        return self._scan(
            StructType.fromJson(json.loads(entry["schema"])), entry["folders"]
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self.tables.setdefault(table, {"schema": schema.json(), "folders": []})

    def replace(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> None:
        """Overwrite a table, partitioned by `partition` if given."""
        self.tables[table] = self._write(table, df, partition)

    def reload(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> bool:
        """Overwrite a table, enforcing its schema, unless `df` is empty. Returns whether `df` had rows.

        An empty extract is far more likely to be a failed export than a source with no data.
        """
        self._require_same_columns(table, df)
        entry = self._write(table, df, partition)
        has_rows = not self._scan(df.schema, entry["folders"]).isEmpty()
        if has_rows or table not in self:
            self._complete(table, entry)
        if not has_rows:
            log.warning("%s: the input is empty, so the stored rows stay", table)
        return has_rows

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append rows to a table, replacing the folders in `instead_of`. Returns the new rows as stored."""
        self._require_same_columns(table, df)
        entry = self._write(table, df, partition)
        retained = [path for path in self.folders(table) if path not in instead_of]
        self.tables[table] = {
            "schema": self.tables.get(table, entry)["schema"],
            "folders": retained + entry["folders"],
        }
        return self.read(table, entry["folders"])

    def publish(self) -> None:
        """Commit all changes atomically. Raises FileExistsError if another writer committed first."""
        if self._content() != self._published:
            next_number = self.number + 1
            manifest = {"number": next_number, "stages": self.stages, **self._content()}
            self.folder.create_json(f"releases/{next_number:012d}.json", manifest)
            self.number, self._published = next_number, self._content()

    def _require_same_columns(self, table: str, df: DataFrame) -> None:
        if table in self and _column_types(df.schema) != _column_types(
            self.schema(table)
        ):
            raise ValueError(
                f"the new rows of {table} have other columns or types than the stored ones"
            )

    def _content(self) -> dict[str, Any]:
        return {"tables": dict(self.tables), "progress": dict(self.progress)}

    def _receipt(self, table: str) -> str:
        return f"loads/{self._load_id}/{table}.json"

    def _complete(self, table: str, entry: TableEntry) -> None:
        self.tables[table] = entry
        if self._load_id:
            self.folder.create_json(self._receipt(table), entry)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None,
        parent: str = "tables",
    ) -> TableEntry:
        path = f"{parent}/{table}/{uuid.uuid4().hex}"
        writer = df.write
        if partition is not None:
            writer = df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
                _PARTITION_COLUMN
            )
        writer.options(**write_options()).parquet(f"{self.folder.uri}/{path}")
        folders = (
            [path]
            if partition is None
            else self.folder.names(f"{path}/{_PARTITION_COLUMN}=*")
        )
        return {"schema": df.schema.json(), "folders": folders}


class Warehouse:
    """The tables published under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder. It is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self, self.folder.last_name("releases/*.json"))

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def release(self, load_id: str | None = None) -> Iterator[Release]:
        """Open a release and commit its changes atomically on exit, unless the block raises.

        With a `load_id`, each reloaded table is checkpointed so that a retry can resume from it.
        """
        release = Release(self, self.folder.last_name("releases/*.json"), load_id)
        yield release
        release.publish()

    def superseded_folders(self, keep_releases: int) -> list[str]:
        """List folders used only by older releases or completed loads, for the storage retention policy to expire."""
        if keep_releases < 1:
            raise ValueError("the newest release must be kept")
        snapshots = [
            Snapshot(self, path) for path in self.folder.names("releases/*.json")
        ]
        referenced = [
            {path for table in snapshot.tables for path in snapshot.folders(table)}
            for snapshot in snapshots
        ]
        superseded = set().union(*referenced[:-keep_releases]) - set().union(
            *referenced[-keep_releases:]
        )
        superseded.update(path for snapshot in snapshots for path in snapshot.stages)
        return [f"{self.folder.uri}/{path}" for path in sorted(superseded)]
