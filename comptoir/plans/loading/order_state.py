"""A cleaned orders table, updated incrementally as new order versions arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.plans.cleaning.orders import (
    CLEAN_FIELDS,
    select_raw_fields,
    standardise_and_validate_orders,
    standardize_delivery_city,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.csv_files import split_records
from comptoir.sources.order_files import extract_orders
from comptoir.storage.merged import MergedTable
from comptoir.storage.scratch import short_lived_stages
from comptoir.storage.warehouse import Release, Snapshot, Warehouse

MERGED_FILES = "fichiers_fusionnes"


class OrderState:
    """Track the latest cleaned version of each order and the number of versions received.

    The latest version is the one with the highest `ordering_cols` values, regardless of batch. An invalid latest
    version is stored as a tombstone: it hides the order and prevents an older valid version from restoring it.
    """

    def __init__(self, name: str, ordering_cols: Sequence[str]) -> None:
        self._position = tuple(ordering_cols)
        self._table = MergedTable(name, self.last_copies, key="id_commande")

    def last_copies(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to the latest version of each order, summing `nb_copies`."""
        value_cols = [
            name
            for name in versions.columns
            if name not in ("id_commande", "nb_copies")
        ]
        merged = versions.groupBy("id_commande").agg(
            F.max_by(F.struct(*value_cols), F.struct(*self._position)).alias("last"),
            F.sum("nb_copies").alias("nb_copies"),
        )
        return merged.select("id_commande", "last.*", "nb_copies").select(
            *versions.columns
        )

    def apply(
        self,
        release: Release,
        raw_orders: DataFrame,
        cities: DataFrame,
        aliases: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> DataFrame:
        """Apply a batch of raw orders as inserts, updates and deletes, and return the batch's latest versions."""
        versions = select_raw_fields(raw_orders, self._position).withColumn(
            "nb_copies", F.lit(1)
        )
        # Range partitioning evaluates its input twice, so repartition before cleaning.
        partitioned = self.last_copies(versions).repartitionByRange("id_commande")
        validated = standardize_delivery_city(
            standardise_and_validate_orders(partitioned, rules), cities, aliases
        )
        return self._table.apply(
            release,
            validated.select(*self._position, *CLEAN_FIELDS, "nb_copies", "regle"),
        )

    def stored_copies(self, snapshot: Snapshot, orders: DataFrame) -> DataFrame:
        """Return the latest stored version of each given order, valid or not, with the same columns as `orders`."""
        if self._table.name not in snapshot:
            return orders.filter("false")
        return self.last_copies(
            self._table.rows_of(snapshot, orders).select(*orders.columns)
        )

    def current(self, snapshot: Snapshot) -> DataFrame:
        """Return the orders whose latest version is valid."""
        return self._table.read(snapshot).filter("regle is null").drop("regle")


FILE_ORDERS = OrderState("commandes_des_fichiers", ["id_fichier", "rang"])


def merge_order_files(
    warehouse: Warehouse,
    files: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Merge a batch of CSV documents (`id_fichier`, `contenu`) into `FILE_ORDERS`.

    The merge is idempotent: orders and processed file IDs are published in one release, and processed
    files are skipped, so a batch can be retried or resumed without creating duplicates.
    """
    with short_lived_stages(warehouse.spark), warehouse.release() as release:
        if MERGED_FILES in release:
            files = files.join(release.read(MERGED_FILES), "id_fichier", "anti")
        documents = files.select(
            F.col("id_fichier").cast("string").alias("fichier"), "contenu"
        )
        FILE_ORDERS.apply(
            release,
            extract_orders(release, split_records(documents)),
            cities,
            aliases,
            rules,
        )
        MergedTable.append_only(MERGED_FILES).apply(release, files.select("id_fichier"))
