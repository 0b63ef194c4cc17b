"""Dimension and data mart jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.cleaning.jobs import (
    clean_orders,
    clean_products,
    build_segmented_customers,
)
from comptoir.plans.star import dimensions, marts
from comptoir.sources.shop import ShopSources
from comptoir.sources.tables import Tables
from comptoir.storage.warehouse import Warehouse

DASHBOARD_EXPORT = "export_ventes"


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the official city list."""
    return dimensions.dim_region(Tables(spark, data_dir)["src_cities"])


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with the initial version of each product and consecutive surrogate keys."""
    return dimensions.dim_product(clean_products(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension, with standard city, region, segment, full name and an unknown member."""
    tables = Tables(spark, data_dir)
    return dimensions.dim_customer(
        build_segmented_customers(tables), tables["src_cities"], tables["city_aliases"]
    )


def dim_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension from the orders, with each driver's most frequent delivery city."""
    return dimensions.dim_driver(clean_orders(spark, data_dir))


def sources_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue by region and category from the raw sources in a single query plan."""
    return marts.monthly_revenue_from_sources(ShopSources.from_tables(spark, data_dir))


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue, volume, average order value and active customers from the stored sales."""
    tables = Tables(spark, data_dir)
    return marts.monthly_revenue(
        tables["dwh_facts"], tables["dwh_products"], tables.stored_regions()
    )


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly delivered quantity and revenue per product, ranked within each category."""
    tables = Tables(spark, data_dir)
    return marts.top_products(tables["dwh_facts"], tables["dwh_products"])


def mart_driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly delivery count, average delivery time and late delivery rate per driver."""
    tables = Tables(spark, data_dir)
    return marts.driver_performance(tables["dwh_facts"], tables["dwh_drivers"])


def sales_dashboard_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a denormalised table of all stored sales for the dashboard, overwriting the previous export."""
    tables = Tables(spark, data_dir)
    dimension_tables = (
        tables["dwh_products"],
        tables["dwh_customers"],
        tables.stored_regions(),
        tables["dwh_drivers"],
    )
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        release.replace(
            DASHBOARD_EXPORT,
            marts.dashboard_sales(tables["dwh_facts"], *dimension_tables),
        )
    return release.read(DASHBOARD_EXPORT)
