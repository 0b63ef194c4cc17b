"""Nightly incremental load that preserves history: merge the dimensions, append new sales and refresh the marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.frames import union_all
from comptoir.parallel import run_in_parallel
from comptoir.plans.cleaning.orders import filter_valid_orders
from comptoir.plans.cleaning.products import impute_missing_prices
from comptoir.plans.history.merges import (
    build_merged_customers,
    build_merged_drivers,
    build_merged_products,
)
from comptoir.plans.loading.full_load import clean_sources, refresh_marts
from comptoir.plans.loading.incremental import append_orders
from comptoir.plans.loading.publishing import row_counts
from comptoir.plans.star import layout
from comptoir.plans.star.dimensions import (
    build_customer_members,
    dim_driver,
    build_product_members,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.shop import ShopSources
from comptoir.storage.scratch import short_lived_stages
from comptoir.storage.warehouse import Snapshot, Warehouse


def incremental_load(
    sources: ShopSources, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> Snapshot:
    """Update a stored star schema from the current sources, preserving existing sales and surrogate keys.

    The load is idempotent and is published atomically in one release, so it can simply be rerun if interrupted.
    A dimension member first seen in this run has no version for earlier dates; its orders fall back to its latest one.
    """
    with short_lived_stages(warehouse.spark), warehouse.release() as release:
        cleaned = clean_sources(sources, rules, whole_orders=True)
        orders = filter_valid_orders(cleaned.orders)
        products = build_product_members(impute_missing_prices(cleaned.products), rules)
        customers = build_customer_members(
            cleaned.customers, sources.cities, sources.aliases, rules
        )
        merge_functions = {
            layout.PRODUCTS: lambda target: build_merged_products(
                target, products, rules
            ),
            layout.CUSTOMERS: lambda target: build_merged_customers(
                target, customers, rules
            ),
            layout.DRIVERS: lambda target: build_merged_drivers(
                target, dim_driver(orders)
            ),
        }

        def merge_dimension(table: str) -> None:
            release.replace(table, merge_functions[table](release.read(table)))

        run_in_parallel(
            release.spark,
            *[partial(merge_dimension, table) for table in merge_functions]
        )
        append_orders(release, orders, rules, or_latest_version=True)
        refresh_marts(release, rules)
    return release


def summarize_load(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the row count, rows added, rows referenced by sales, and revenue of each table an incremental load writes."""

    def count_referenced_rows(foreign_key: str, table: str) -> DataFrame:
        keys = (
            after.read(layout.FACTS)
            .select(F.col(foreign_key).alias(layout.PRIMARY_KEYS[table]))
            .distinct()
        )
        referenced_rows = after.read(table).join(
            keys, layout.PRIMARY_KEYS[table], "semi"
        )
        return referenced_rows.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("nb_utilisees")
        )

    referenced_counts = union_all(
        count_referenced_rows(foreign_key, table)
        for foreign_key, table in layout.FOREIGN_KEYS.items()
        if table in layout.STORED_TABLE_NAMES
    )
    previous_counts = row_counts(before, list(layout.STORED_TABLE_NAMES)).selectExpr(
        "table_name", "nb_lignes as nb_avant"
    )
    counts = row_counts(after, [*layout.STORED_TABLE_NAMES, *layout.MARTS]).join(
        previous_counts, "table_name", "left"
    )
    return counts.join(referenced_counts, "table_name", "left").selectExpr(
        "table_name",
        "nb_lignes",
        "nb_lignes - nb_avant as nb_ajoutees",
        "nb_utilisees",
        "total_ttc",
    )
