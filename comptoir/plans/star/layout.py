"""Warehouse table names, schemas and keys, plus the partitioning and file layout of the large tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.numbers import AMOUNT_TYPE
from comptoir.plans.star.calendar import day_code
from comptoir.session import get_shuffle_partitions
from comptoir.sources.schemas import TABLE_COLUMNS, to_ddl
from comptoir.storage.warehouse import Snapshot

STATUSES = "dim_statut_commande"
CALENDAR = "dim_temps"
PRODUCTS = "dim_produit"
REGIONS = "dim_region"
DRIVERS = "dim_livreur"
CUSTOMERS = "dim_client"
FACTS = "fait_ventes"
MONTHLY_REVENUE = "mv_ca_mensuel"
TOP_PRODUCTS = "mv_top_produits"
DRIVER_PERFORMANCE = "mv_performance_livreurs"

DIMENSIONS = (STATUSES, CALENDAR, PRODUCTS, REGIONS, DRIVERS, CUSTOMERS)
MARTS = (MONTHLY_REVENUE, TOP_PRODUCTS, DRIVER_PERFORMANCE)
ALL_TABLES = (*DIMENSIONS, FACTS, *MARTS)

PRIMARY_KEYS = {
    STATUSES: "id_statut",
    CALENDAR: "id_date",
    PRODUCTS: "id_produit_sk",
    REGIONS: "id_region",
    DRIVERS: "id_livreur",
    CUSTOMERS: "id_client_sk",
    FACTS: "id_vente",
}

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {
    "id_date": CALENDAR,
    "id_produit": PRODUCTS,
    "id_client": CUSTOMERS,
    "id_region": REGIONS,
    "id_livreur": DRIVERS,
    "id_statut": STATUSES,
}

# The DDL schema of each table.
SCHEMAS = {
    STATUSES: (
        "id_statut int, code_statut string, libelle string, categorie string, est_terminal boolean, est_positif boolean"
    ),
    CALENDAR: (
        "id_date int, jour int, mois int, trimestre int, annee int, semaine int, libelle_jour string, "
        "libelle_mois string, est_weekend boolean, est_ferie_maroc boolean, periode_ramadan boolean"
    ),
    PRODUCTS: to_ddl(TABLE_COLUMNS["dwh_products"]),
    REGIONS: "id_region bigint, ville string, province string, region_admin string, zone_geo string, pays string",
    DRIVERS: to_ddl(TABLE_COLUMNS["dwh_drivers"]),
    CUSTOMERS: to_ddl(TABLE_COLUMNS["dwh_customers"]),
    FACTS: to_ddl(
        TABLE_COLUMNS["dwh_facts"]
        | {"montant_ht": AMOUNT_TYPE, "montant_ttc": AMOUNT_TYPE}
    ),
    MONTHLY_REVENUE: (
        "annee int, mois int, libelle_mois string, periode_ramadan boolean, region_admin string, zone_geo string, "
        "categorie string, ca_ttc decimal(28,2), ca_ht decimal(28,2), nb_clients_actifs bigint, volume_vendu bigint, "
        "panier_moyen double, nb_commandes bigint"
    ),
    TOP_PRODUCTS: (
        "annee int, trimestre int, nom_produit string, categorie string, marque string, qte_totale bigint, "
        "ca_total decimal(28,2), rang_dans_categorie bigint"
    ),
    DRIVER_PERFORMANCE: (
        "nom_livreur string, zone_couverture string, annee int, mois int, nb_livraisons bigint, "
        "delai_moyen_jours double, nb_livraisons_retard bigint, taux_retard_pct decimal(5,2)"
    ),
}

# Maps previously loaded warehouse tables to their names in the data directory.
STORED_TABLE_NAMES = {
    FACTS: "dwh_facts",
    PRODUCTS: "dwh_products",
    CUSTOMERS: "dwh_customers",
    DRIVERS: "dwh_drivers",
}


def fact_month() -> Column:
    """Return the fact table's partition key: the month as yyyymm, or 0 if the year or month is out of range."""
    is_in_range = (
        "id_date between 19700101 and 20991231 and id_date % 10000 between 100 and 1299"
    )
    return F.expr(f"if({is_in_range}, id_date div 100, 0)")


def partition_sales_by_month(facts: DataFrame) -> tuple[DataFrame, Column]:
    """Return the sales sorted for writing, along with their partition expression.

    Files are sorted by date so that filters on `id_date` can skip Parquet row groups.
    """
    return facts.sortWithinPartitions(fact_month(), "id_date"), fact_month()


def read_sales_between(snapshot: Snapshot, start: date, end: date) -> DataFrame:
    """Read the stored sales in an inclusive date range, listing only the matching month partitions."""
    start_key = day_code(start)
    end_key = day_code(end)
    months = [
        *range(start_key // 100, end_key // 100 + 1),
        *([0] if start.year < 1970 or end.year > 2099 else []),
    ]
    return snapshot.read(FACTS, snapshot.partition_folders(FACTS, months)).filter(
        F.col("id_date").between(start_key, end_key)
    )


def mart_month() -> Column:
    """Return the partition key of a monthly mart, as yyyymm."""
    return F.expr("annee * 100 + mois")


def partition_mart_by_month(mart: DataFrame) -> tuple[DataFrame, Column]:
    """Return the mart repartitioned to write one file per month, along with its partition expression."""
    return (
        mart.repartition(get_shuffle_partitions(mart.sparkSession), mart_month()),
        mart_month(),
    )
