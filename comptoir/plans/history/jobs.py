"""SCD jobs that run on a data directory. If no warehouse is given, merges target a copy of its star schema."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators.versions import find_interval_violations
from comptoir.plans.cleaning.jobs import clean_products, build_segmented_customers
from comptoir.plans.history import merges, products, repair
from comptoir.plans.loading.publishing import copy_of_star
from comptoir.plans.star import layout
from comptoir.plans.star.dimensions import build_customer_members, build_product_members
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.catalog_json import explode_catalog_products, parse_catalogs
from comptoir.sources.tables import Tables
from comptoir.storage.warehouse import Warehouse


def scd2_product_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the current catalogue into the stored product dimension, expiring changed versions and inserting new ones."""
    target = warehouse or copy_of_star(Tables(spark, data_dir), [layout.PRODUCTS])
    return merges.merge_products(
        target, build_product_members(clean_products(spark, data_dir), rules), rules
    )


def scd2_customer_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge current customers into the stored dimension, versioning location (SCD2) and overwriting the segment (SCD1)."""
    tables = Tables(spark, data_dir)
    members = build_customer_members(
        build_segmented_customers(tables, rules),
        tables["src_cities"],
        tables["city_aliases"],
        rules,
    )
    return merges.merge_customers(
        warehouse or copy_of_star(tables, [layout.CUSTOMERS]), members, rules
    )


def scd1_segment_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each customer's segment from the sales fact table and overwrite it in the dimension."""
    tables = Tables(spark, data_dir)
    updated = merges.overwrite_segments(
        copy_of_star(tables, [layout.CUSTOMERS]), tables["dwh_facts"]
    )
    return updated.select(
        "id_client_sk", "id_client_nk", "ca_12m", "segment_client", "a_change"
    )


def scd2_history_from_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild product version history from dated catalogue documents, handling late arrivals and duplicates."""
    records = explode_catalog_products(
        parse_catalogs(Tables(spark, data_dir).documents("catalog_files"))
    )
    return products.build_product_history(products.build_daily_states(records))


def scd2_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stored sale to the product version that was valid on the sale date."""
    tables = Tables(spark, data_dir)
    return products.relink_sales(tables["dwh_facts"], tables["dwh_products"])


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and invalid dates in the validity intervals of product and customer versions."""

    def load_versions(table_name: str, key_prefix: str) -> DataFrame:
        dimension = Tables(spark, data_dir)[table_name].withColumnsRenamed(
            {f"{key_prefix}_sk": "id_sk", f"{key_prefix}_nk": "id_nk"}
        )
        return dimension.selectExpr(
            f"'{table_name}' as table_name", "id_sk", "id_nk", "date_debut", "date_fin"
        )

    all_versions = load_versions("dwh_products", "id_produit").unionByName(
        load_versions("dwh_customers", "id_client")
    )
    violations = find_interval_violations(
        all_versions.filter("id_nk is not null"), ["table_name", "id_nk"], "id_sk"
    )
    return violations.select("table_name", "id_sk", "id_nk", "probleme", "nb_jours")


def warehouse_history_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fix gaps and overlaps in product and customer history, and relink each sale to the versions valid on its date."""
    target = warehouse or copy_of_star(
        Tables(spark, data_dir), [layout.FACTS, layout.PRODUCTS, layout.CUSTOMERS]
    )
    snapshot_before = target.snapshot()
    return repair.summarize_repair_effects(
        snapshot_before, repair.repair_history(target)
    ).replace(layout.STORED_TABLE_NAMES, subset="table_name")
