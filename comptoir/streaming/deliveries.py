"""Alerts for drivers whose deliveries are mostly late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.operators.dedup import keep_last, drop_local_duplicates
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import is_late, filter_shipped_with_delivery_time
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.merged import MergedTable
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Release, Snapshot
from comptoir.streaming.sink import WarehouseSink

# Minimum number of deliveries in a window to raise an alert.
MIN_DELIVERIES = 5

# A window's delivery count only increases, so the row with the highest count is the latest.
_WINDOWS = MergedTable(
    "alertes_livreurs",
    lambda df: keep_last(df, ["id_livreur", "debut"], ["nb_livraisons"]),
)


def start_lateness_stream(
    sales_df: DataFrame,
    drivers_df: DataFrame,
    sink: WarehouseSink,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Count total and late deliveries per driver in four-week sliding windows that start every Monday.

    Sales are deduplicated by ID. The IDs are kept in the state store, distributed across executors; use RocksDB for it.
    """
    deliveries_df = join_calendar(
        filter_shipped_with_delivery_time(sales_df).filter("id_livreur is not null"),
        "date",
        rules=rules,
    )
    # Windows are aligned to the Unix epoch (1970-01-01); a four-day offset makes them start on Mondays.
    window = F.window(
        F.col("date").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
    )
    counts_df = (
        drop_local_duplicates(
            deliveries_df.select(
                "id_vente", "id_livreur", "date", is_late(rules).alias("en_retard")
            )
        )
        .dropDuplicates(["id_vente"])
        .groupBy("id_livreur", window)
        .agg(
            F.count("*").alias("nb_livraisons"),
            F.count_if("en_retard").alias("nb_retards"),
        )
    )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        # Keep only windows that raise an alert, or may have raised one that must now be retracted.
        candidates_df = batch_df.filter(
            f"nb_livraisons >= {MIN_DELIVERIES} and 2 * nb_retards > {MIN_DELIVERIES}"
        )
        enriched_df = materialize(candidates_df).join(drivers_df, "id_livreur")
        columns = (
            "id_livreur",
            "date(window.start) as debut",
            "nom_livreur",
            "nb_livraisons",
            "nb_retards",
        )
        _WINDOWS.apply(release, enriched_df.selectExpr(*columns))

    return sink.start("lateness", counts_df, process_batch, "update")


def get_lateness_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the windows from `start_lateness_stream` in which more than half of a driver's deliveries are late."""
    return _WINDOWS.read(snapshot).filter("2 * nb_retards > nb_livraisons")
