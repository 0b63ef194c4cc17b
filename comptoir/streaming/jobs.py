"""The stream registry, and backfill jobs that replay a data folder's archived tables through the streams.

Archived rows are written to a landing folder in several batches, in no particular order. After each batch the
stream resumes from its checkpoint, processes the new files and stops, as a scheduled run would.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.operators.frames import estimate_size_bytes
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.session import LOW_LISTING_PARALLELISM, configured, get_shuffle_partitions
from comptoir.sources.documents import restore_documents
from comptoir.sources.tables import Tables, stream_table
from comptoir.storage.scratch import WRITE_OPTIONS, new_scratch_path
from comptoir.storage.warehouse import Snapshot, Warehouse
from comptoir.streaming import deliveries, order_files, orders, products
from comptoir.streaming.sink import WarehouseSink

# Maps each stream to its source table. Order files land as CSV, all other sources as Parquet.
STREAMS = {
    "order_files": "order_files",
    "orders": "src_orders",
    "revenue": "src_orders",
    "quality": "src_orders",
    "lateness": "dwh_facts",
    "catalogs": "catalog_files",
}

_BYTES_PER_TASK = 16 * 2**20


def start_stream(
    name: str,
    landing_dir: str,
    tables: Tables,
    sink: WarehouseSink,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start or resume one of the `STREAMS`, reading its static tables from a data folder."""
    if name == "order_files":
        return order_files.ingest_order_files(landing_dir, sink)
    feed = stream_table(tables.spark, landing_dir, STREAMS[name])
    if name == "quality":
        return orders.watch_quality(feed, sink)
    if name == "lateness":
        return deliveries.start_lateness_stream(
            feed, tables["dwh_drivers"], sink, rules
        )
    if name == "catalogs":
        return products.follow_catalogs(feed, sink)
    cities_df = tables["src_cities"]
    aliases_df = tables["city_aliases"]
    if name == "orders":
        return orders.start_orders_stream(feed, cities_df, aliases_df, sink, rules)
    return orders.start_revenue_stream(
        feed, tables["src_products"], cities_df, aliases_df, sink, rules
    )


def replay(name: str, tables: Tables, num_batches: int = 3) -> Snapshot:
    """Replay a stream's entire archived source table, split into `num_batches` batches by key hash."""
    sink = WarehouseSink(Warehouse.temporary(tables.spark))
    landing_dir = new_scratch_path(tables.spark, "inbox")
    archive_df = tables[STREAMS[name]]
    bucket = F.width_bucket(
        F.hash(archive_df.columns[0]), F.lit(-(2**31)), F.lit(2**31), num_batches
    )
    # Streaming queries do not coalesce small shuffle partitions, and each partition adds files in every batch.
    num_tasks = max(
        tables.spark.sparkContext.defaultParallelism,
        estimate_size_bytes(archive_df) // _BYTES_PER_TASK,
    )
    settings = {
        **LOW_LISTING_PARALLELISM,
        "spark.sql.shuffle.partitions": str(
            min(num_tasks, get_shuffle_partitions(tables.spark))
        ),
    }
    for batch_number in range(1, num_batches + 1):
        batch_df = archive_df.filter(bucket == batch_number)
        if name == "order_files":
            restore_documents(batch_df, landing_dir, "csv")
        else:
            batch_df.write.options(**WRITE_OPTIONS).parquet(landing_dir, mode="append")
        with configured(tables.spark, settings):
            start_stream(name, landing_dir, tables, sink).awaitTermination()
    return sink.warehouse.snapshot()


def stream_order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order file exactly once as it arrives, and return the file ledger."""
    return replay("order_files", Tables(spark, data_dir)).read(order_files.FILE_LEDGER)


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders, handling late, duplicate and corrected rows, and return their current cleaned state."""
    return orders.LIVE_ORDERS.current(replay("orders", Tables(spark, data_dir)))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily delivered revenue by city and category, retracting the old amounts of corrected orders."""
    return replay("revenue", Tables(spark, data_dir)).read(orders.DAILY_REVENUE)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of order feed rows that violate the cleaning rules."""
    return replay("quality", Tables(spark, data_dir)).read(orders.HOURLY_QUALITY)


def stream_driver_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for drivers whose deliveries are mostly late within four-week sliding windows."""
    return deliveries.get_lateness_alerts(replay("lateness", Tables(spark, data_dir)))


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product version history from a stream of catalogue documents, including late-arriving ones."""
    return products.read_product_history(replay("catalogs", Tables(spark, data_dir)))
