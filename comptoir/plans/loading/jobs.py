"""Load jobs for the tables in a data directory. Jobs use a temporary warehouse unless one is provided."""

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.numbers import TOTAL_TYPE, total
from comptoir.operators.frames import union_all
from comptoir.parallel import run_in_parallel
from comptoir.plans.cleaning.orders import clean_orders, split_duplicate_orders
from comptoir.plans.loading import incremental
from comptoir.plans.loading.full_load import (
    clean_sources,
    full_load,
    load_dimensions,
    load_facts,
    write_marts,
)
from comptoir.plans.loading.incremental_load import incremental_load, summarize_load
from comptoir.plans.loading.load_audit import LOAD_AUDIT
from comptoir.plans.loading.order_state import FILE_ORDERS, merge_order_files
from comptoir.plans.loading.publishing import (
    CATALOG_SCHEMAS,
    copy_of_star,
    declare_tables,
    import_star,
    publish_to_catalog,
    publish_to_database,
    row_counts,
)
from comptoir.plans.star import layout, marts
from comptoir.plans.star.calendar import dim_calendar
from comptoir.plans.star.dimensions import dim_region, dim_status
from comptoir.plans.star.jobs import dim_product
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.shop import ShopSources
from comptoir.sources.tables import Tables
from comptoir.storage.database import Database
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Snapshot, Warehouse


def warehouse_full_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the sources, publish the star schema and marts, and return each table's row count and revenue."""
    sources = ShopSources.from_tables(spark, data_dir)
    return row_counts(
        full_load(sources, warehouse or Warehouse.temporary(spark)), layout.ALL_TABLES
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the dimension phase, resume it, and return the visible row counts after each run."""

    def interrupt_load(phase: str, _: Snapshot) -> None:
        raise InterruptedError(f"stopped after the {phase}")

    def count_visible_rows(stage: str) -> DataFrame:
        counts = row_counts(warehouse.snapshot(), list(layout.STORED_TABLE_NAMES))
        return counts.select(F.lit(stage).alias("moment"), "table_name", "nb_lignes")

    sources = ShopSources.from_tables(spark, data_dir)
    warehouse = copy_of_star(Tables(spark, data_dir))
    with suppress(InterruptedError):
        full_load(sources, warehouse, load_id="drill", after_phase=interrupt_load)
    interrupted_counts = count_visible_rows("stopped")
    full_load(sources, warehouse, load_id="drill")
    return interrupted_counts.unionByName(count_visible_rows("finished"))


def warehouse_create_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse schemas and tables, load the stored star schema, and return row counts per table."""
    tables = Tables(spark, data_dir)
    with Warehouse.temporary(spark).release() as release:
        declare_tables(release)
        run_in_parallel(
            spark,
            lambda: import_star(release, tables),
            lambda: release.reload(layout.REGIONS, dim_region(tables["src_cities"])),
            lambda: release.reload(layout.CALENDAR, dim_calendar(spark)),
            lambda: release.reload(layout.STATUSES, dim_status(spark)),
        )
    # The tables do not outlive the application, so these schemas must be dropped from the catalog.
    prefix = f"comptoir_{uuid.uuid4().hex}_"
    try:
        return materialize(publish_to_catalog(release, prefix))
    finally:
        for schema in CATALOG_SCHEMAS:
            spark.sql(f"drop schema if exists {prefix}{schema} cascade")


def warehouse_database_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Run a full load into the dashboard database and return the table counts read back from it."""
    target = database or Database.of_session(spark)
    return publish_to_database(
        full_load(ShopSources.from_tables(spark, data_dir), Warehouse.temporary(spark)),
        target,
    )


def fact_sales_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and publish the sales fact table and its dimensions, and return the stored fact table."""
    cleaned = clean_sources(ShopSources.from_tables(spark, data_dir))
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        load_dimensions(cleaned, release)
        load_facts(cleaned, release)
    return release.read(layout.FACTS)


def dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise the reload guard with stored, current and empty product data, summarizing the table after each load."""
    warehouse = Warehouse.temporary(spark)
    stored_products = Tables(spark, data_dir)["dwh_products"]
    summaries = []
    for load_number, df in enumerate(
        (
            stored_products,
            dim_product(spark, data_dir),
            stored_products.filter("false"),
        ),
        start=1,
    ):
        with warehouse.release() as release:
            was_replaced = release.reload(layout.PRODUCTS, df)
        summaries.append(
            warehouse.read(layout.PRODUCTS).agg(
                F.lit(load_number).alias("chargement"),
                F.lit(not was_replaced).alias("est_ignore"),
                F.count("*").alias("nb_lignes"),
                F.count_if("est_actif").alias("nb_actifs"),
                total("prix_standard").alias("total_prix"),
            )
        )
    return union_all(summaries)


def marts_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the three marts from the stored star schema, publish them in one release, and return their totals."""
    tables = Tables(spark, data_dir)
    star_tables = (
        tables["dwh_facts"],
        tables["dwh_products"],
        tables.stored_regions(),
        tables["dwh_drivers"],
    )
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        write_marts(release, *star_tables)
    measures = {
        layout.MONTHLY_REVENUE: ("ca_ttc", "volume_vendu"),
        layout.TOP_PRODUCTS: ("ca_total", "qte_totale"),
        layout.DRIVER_PERFORMANCE: (F.lit(None).cast(TOTAL_TYPE), "nb_livraisons"),
    }
    return union_all(
        release.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("nb_lignes"),
            total(amount).alias("total_ttc"),
            F.sum(units).alias("total_unites"),
        )
        for name, (amount, units) in measures.items()
    )


def orders_incremental_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the archived order files into the cleaned orders table, in one batch per landing year."""
    tables = Tables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    # Partition the archive by year up front so that each batch reads only its own files.
    with Warehouse.temporary(spark).release() as archive:
        archive.replace(
            "fichiers", tables.documents("order_files"), F.year("depose_le")
        )
    for batch in [[partition] for partition in archive.folders("fichiers")] or [[]]:
        merge_order_files(
            warehouse,
            archive.read("fichiers", batch),
            tables["src_cities"],
            tables["city_aliases"],
        )
    return FILE_ORDERS.current(warehouse.snapshot()).drop("nb_copies")


def fact_incremental_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append new orders to the sales fact table, quarantining orders for unknown products."""
    tables = Tables(spark, data_dir)
    orders = clean_orders(
        tables["src_orders"], tables["src_cities"], tables["city_aliases"], rules
    )
    target = warehouse or copy_of_star(
        tables, [*layout.STORED_TABLE_NAMES, layout.REGIONS]
    )
    return incremental.append_sales(target, orders, rules)


def fact_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each order's first version to the sales fact table, then apply later versions as corrections."""
    tables = Tables(spark, data_dir)
    cities = tables["src_cities"]
    aliases = tables["city_aliases"]
    first_versions, later_versions = split_duplicate_orders(tables["src_orders"])
    warehouse = copy_of_star(tables, [*layout.STORED_TABLE_NAMES, layout.REGIONS])
    incremental.append_sales(warehouse, clean_orders(first_versions, cities, aliases))
    snapshot_before = warehouse.snapshot()
    incremental.correct_sales(warehouse, later_versions, cities, aliases)
    return incremental.summarize_corrections(snapshot_before, warehouse.snapshot())


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the current sources into the stored star schema, preserving history, and summarize additions per table."""
    sources = ShopSources.from_tables(spark, data_dir)
    target = warehouse or copy_of_star(
        Tables(spark, data_dir), [*layout.STORED_TABLE_NAMES, layout.REGIONS]
    )
    snapshot_before = target.snapshot()
    return summarize_load(snapshot_before, incremental_load(sources, target, rules))


def load_audit_history(
    spark: SparkSession, data_dir: str, second_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Load the orders sent before `second_from`, then all orders, and return the audit records of both loads."""
    sources = ShopSources.from_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    in_first_load = F.isnull("emis_le") | (
        F.col("emis_le") < F.lit(second_from).cast("timestamp_ntz")
    )
    full_load(replace(sources, orders=sources.orders.filter(in_first_load)), warehouse)
    return full_load(sources, warehouse).read(LOAD_AUDIT)


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, new_from: date = date(2023, 10, 1)
) -> DataFrame:
    """Build the monthly mart from sales loaded before `new_from`, then refresh the months affected by later loads."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    facts = tables["dwh_facts"]
    products = tables["dwh_products"]
    regions = tables.stored_regions()
    is_new = F.col("date_chargement") >= F.lit(new_from).cast("timestamp_ntz")
    with warehouse.release() as release:
        existing_facts = facts.filter(F.isnull("date_chargement") | ~is_new)
        release.replace(
            layout.MONTHLY_REVENUE,
            *layout.partition_mart_by_month(
                marts.monthly_revenue(existing_facts, products, regions)
            ),
        )
    refreshed_months = incremental.refresh_months(
        warehouse, facts, facts.filter(is_new), products, regions
    )
    return warehouse.read(layout.MONTHLY_REVENUE).withColumn(
        "est_rafraichi", layout.mart_month().isin(refreshed_months)
    )


def fact_tax_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct tax errors in a copy of the stored fact table and summarize the impact per year."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.release() as release:
        release.replace(
            layout.FACTS,
            *layout.partition_sales_by_month(Tables(spark, data_dir)["dwh_facts"]),
        )
    return incremental.repair_tax(warehouse)
