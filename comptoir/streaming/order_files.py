"""Streaming ingestion of order CSV files from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comptoir.sources.csv_files import assemble_records, stream_lines
from comptoir.sources.order_files import extract_orders
from comptoir.storage.merged import MergedTable
from comptoir.storage.warehouse import Release
from comptoir.streaming.sink import WarehouseSink

RAW_ORDERS = "commandes_brutes"
FILE_LEDGER = "registre_fichiers"

_LEDGER_SCHEMA = "id_fichier bigint, nb_lignes bigint, dernier_rang int, nb_commandes bigint, nb_sans_livreur bigint"


def build_file_ledger(records_df: DataFrame) -> DataFrame:
    """Aggregate per file: record count, last record position, distinct orders and records without a driver."""
    return records_df.groupBy("id_fichier").agg(
        F.count("*").alias("nb_lignes"),
        F.max("rang").alias("dernier_rang"),
        F.count_distinct(F.nullif("id_commande", F.lit(""))).alias("nb_commandes"),
        F.count_if(F.col("id_livreur") == "").alias("nb_sans_livreur"),
    )


def ingest_order_files(landing_dir: str, sink: WarehouseSink) -> StreamingQuery:
    """Append each file's records to `RAW_ORDERS` and metrics to `FILE_LEDGER` exactly once, quarantining rejects."""

    def process_batch(lines_df: DataFrame, release: Release) -> None:
        valid_df = extract_orders(
            release,
            assemble_records(lines_df, sink.batch_files("order_files", release)),
        )
        records_df = MergedTable.append_only(RAW_ORDERS).apply(release, valid_df)
        MergedTable.append_only(FILE_LEDGER).apply(
            release, build_file_ledger(records_df)
        )

    with sink.warehouse.release() as release:
        release.declare(FILE_LEDGER, StructType.fromDDL(_LEDGER_SCHEMA))
    return sink.start(
        "order_files", stream_lines(sink.warehouse.spark, landing_dir), process_batch
    )
