"""Extraction jobs for the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.sources.catalog_json import (
    QUARANTINED_CATALOGS,
    explode_catalog_products,
    parse_catalogs,
    get_rejected_catalogs,
)
from comptoir.sources.csv_exports import read_export, write_export
from comptoir.sources.csv_files import read_records
from comptoir.sources.documents import restore_documents
from comptoir.sources.order_files import extract_orders
from comptoir.sources.schemas import TABLE_COLUMNS, to_ddl
from comptoir.sources.tables import Tables
from comptoir.storage.scratch import new_scratch_path
from comptoir.storage.warehouse import Warehouse


def extract_orders_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restore the archived order files and read them as strings, quarantining malformed files and records."""
    scratch_dir = new_scratch_path(spark, "order-files")
    restore_documents(Tables(spark, data_dir)["order_files"], scratch_dir, "csv")
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        return extract_orders(release, read_records(spark, scratch_dir))


def extract_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers to CSV and read them back as strings, with no type conversion or data loss."""
    scratch_dir = new_scratch_path(spark, "customer-export")
    write_export(Tables(spark, data_dir)["src_customers"], scratch_dir)
    return read_export(spark, scratch_dir, to_ddl(TABLE_COLUMNS["src_customers"]))


def extract_products_json(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the catalogs into one row per product record, quarantining documents without a product list."""
    parsed_df = parse_catalogs(Tables(spark, data_dir).documents("catalog_files"))
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        release.replace(QUARANTINED_CATALOGS, get_rejected_catalogs(parsed_df))
    return explode_catalog_products(parsed_df)
