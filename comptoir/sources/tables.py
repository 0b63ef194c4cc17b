"""Read the input tables in a data directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from comptoir.sources.documents import STREAM_OPTIONS
from comptoir.sources.schemas import TABLE_COLUMNS, to_ddl


class SourceError(ValueError):
    """Raised when an input does not match its declared schema."""


@dataclass(frozen=True)
class Tables:
    """Reads input tables by name with their declared schema, e.g. `tables["src_orders"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            self._location(name)
        )

    def verified(self, name: str) -> DataFrame:
        """Read a table, raising SourceError for missing columns, which would otherwise be read as null."""
        actual_columns = self.spark.read.parquet(self._location(name)).columns
        missing_columns = [
            column for column in TABLE_COLUMNS[name] if column not in actual_columns
        ]
        if missing_columns:
            raise SourceError(
                f"{self._location(name)} lacks the columns {', '.join(missing_columns)}"
            )
        return self[name]

    def documents(self, name: str) -> DataFrame:
        """Read a table of archived documents, repartitioning it if it has fewer files than the default parallelism.

        Text is highly compressible, so partitioning by on-disk size would concentrate parsing in a few tasks.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, "id_fichier")
            if len(df.inputFiles()) < parallelism
            else df
        )

    def stored_regions(self) -> DataFrame:
        """Build the region dimension from the city list, keyed by the line numbers that stored sales reference."""
        return self["src_cities"].selectExpr(
            "num_ligne as id_region",
            "nom_ville_standard as ville",
            "province",
            "region_admin",
            "zone_geo",
        )

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files arriving in a directory, using the declared schema of the table `name`."""
    return (
        spark.readStream.schema(to_ddl(TABLE_COLUMNS[name]))
        .options(**STREAM_OPTIONS)
        .parquet(folder)
    )
