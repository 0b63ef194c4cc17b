"""Product history from a stream of catalogue documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.parallel import run_in_parallel
from comptoir.plans.history.products import (
    build_daily_states,
    last_of_each_day,
    build_product_history,
)
from comptoir.sources.catalog_json import (
    QUARANTINED_CATALOGS,
    explode_catalog_products,
    parse_catalogs,
    get_rejected_catalogs,
)
from comptoir.storage.merged import MergedTable
from comptoir.storage.warehouse import Release, Snapshot
from comptoir.streaming.sink import WarehouseSink


def _get_latest_revision(versions: DataFrame) -> DataFrame:
    revision_rank = F.rank().over(
        Window.partitionBy("id_produit").orderBy(F.desc("revision"))
    )
    return versions.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")


_STATES = MergedTable("etats_produits", last_of_each_day, key="id_produit")
_VERSIONS = MergedTable("historique_produits", _get_latest_revision)


def follow_catalogs(documents: DataFrame, sink: WarehouseSink) -> StreamingQuery:
    """Maintain the product version history and quarantine rejected documents.

    A late document can split, shift or remove a version, which cannot be derived from the versions alone. Each
    product's daily states are therefore stored, and history is rebuilt only for the products in each batch.
    """

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        parsed_df = parse_catalogs(batch_df)
        new_states_df, _ = run_in_parallel(
            release.spark,
            lambda: _STATES.apply(
                release, build_daily_states(explode_catalog_products(parsed_df))
            ),
            lambda: MergedTable.append_only(QUARANTINED_CATALOGS).apply(
                release, get_rejected_catalogs(parsed_df)
            ),
        )
        history_df = build_product_history(
            last_of_each_day(_STATES.rows_of(release, new_states_df))
        )
        _VERSIONS.apply(
            release, history_df.withColumn("revision", F.lit(release.number))
        )

    return sink.start("catalogs", documents, process_batch)


def read_product_history(snapshot: Snapshot) -> DataFrame:
    """Read the product versions written by `follow_catalogs`."""
    return _VERSIONS.read(snapshot).drop("revision")
