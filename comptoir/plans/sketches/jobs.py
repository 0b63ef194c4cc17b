"""Approximate aggregation jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.sketches import feed, sales
from comptoir.sources.tables import Tables
from comptoir.storage.warehouse import Warehouse

CUSTOMER_SKETCHES = "resumes_clients_actifs"


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write customer sketches per month and region, then estimate active customers at each rollup level."""
    tables = Tables(spark, data_dir)
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        release.replace(
            CUSTOMER_SKETCHES,
            sales.build_customer_sketches(tables["dwh_facts"], tables.stored_regions()),
        )
    return sales.estimate_active_customers(release.read(CUSTOMER_SKETCHES))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of delivered order amounts per year and category."""
    tables = Tables(spark, data_dir)
    return sales.estimate_basket_quantiles(tables["dwh_facts"], tables["dwh_products"])


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly cardinality of each order column, to detect new spellings and duplicate IDs."""
    return feed.estimate_monthly_cardinalities(Tables(spark, data_dir)["src_orders"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among the customers, products, delivery drivers and raw city names in the order feed."""
    columns = ("id_client", "id_produit", "id_livreur", "ville_livraison")
    return feed.find_heavy_hitters(Tables(spark, data_dir)["src_orders"], columns)
