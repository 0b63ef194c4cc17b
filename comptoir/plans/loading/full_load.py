"""Nightly full load: clean the sources, then write the dimensions, the fact table and the marts in that order."""

import logging
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from comptoir.parallel import run_in_parallel
from comptoir.plans.cleaning import audits
from comptoir.plans.cleaning.customers import clean_customers, with_segments
from comptoir.plans.cleaning.orders import (
    CLEAN_FIELDS,
    filter_valid_orders,
    standardise_and_validate_orders,
    last_copies,
    standardize_delivery_city,
)
from comptoir.plans.cleaning.products import impute_missing_prices, with_price_medians
from comptoir.plans.loading.load_audit import record_load
from comptoir.plans.loading.publishing import declare_tables
from comptoir.plans.star import layout, marts
from comptoir.plans.star.calendar import dim_calendar
from comptoir.plans.star.dimensions import (
    dim_customer,
    dim_driver,
    dim_product,
    dim_region,
    dim_status,
)
from comptoir.plans.star.facts import LOADED, sales_facts
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.shop import ShopSources
from comptoir.sources.tables import SourceError
from comptoir.storage.scratch import materialize, quick_writes, short_lived_stages
from comptoir.storage.warehouse import Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

_LAST_LOAD_KEY = "last load"

# Cleaned columns that neither the star schema nor the audit uses.
_UNUSED_ORDER_FIELDS = ("id_commande", "prix_unitaire", "mode_paiement")
_UNUSED_CUSTOMER_FIELDS = ("telephone", "date_naissance")
_STAR_FIELDS = tuple(
    field for field in CLEAN_FIELDS if field not in _UNUSED_ORDER_FIELDS
)


class CleanedSources(NamedTuple):
    """Cleaned sources with unused columns dropped, materialized once and shared by all steps of a load.

    Attributes:
        orders: the latest record of each order, with its validation result and standardized city.
        customers: the cleaned customers, with their segments.
        products: the standardized products, with their price medians.
    """

    raw: ShopSources
    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def full_load(
    sources: ShopSources,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    *,
    load_id: str | None = None,
    after_phase: Callable[[str, Snapshot], None] | None = None,
) -> Snapshot:
    """Rebuild the ten warehouse tables from the sources and publish them atomically.

    Until then, readers see the previous release. A dimension or fact table whose result is empty keeps
    its existing rows. An interrupted load restarted with the same `load_id` resumes from the cleaned
    sources, dimensions and fact table it had completed; if its sources or rules have since changed,
    it raises SourceError. `after_phase` is called with each phase name (`dimensions`, `facts`, then
    `marts`) and the tables written so far; it can abort the load by raising. The load's row counts are
    published in the same release, in `LOAD_AUDIT`.
    """
    start_time = time.monotonic()

    def on_phase_complete(phase: str) -> None:
        log.info(
            "%s written, %.1f s into the load", phase, time.monotonic() - start_time
        )
        if after_phase:
            after_phase(phase, release)

    with short_lived_stages(warehouse.spark), quick_writes(), warehouse.release(
        load_id
    ) as release:
        if load_id:
            _require_same_input(release, sources, rules)
            if release.progress.get(_LAST_LOAD_KEY) == load_id:
                log.info("load %s is published already", load_id)
                return release
        release.progress[_LAST_LOAD_KEY] = load_id
        declare_tables(release)
        cleaned = clean_sources(sources, rules, release)
        load_dimensions(cleaned, release, rules)
        on_phase_complete("dimensions")
        steps = (
            partial(load_facts, cleaned, release, rules),
            partial(count_rules, cleaned),
        )
        sales_counts, rule_counts = run_in_parallel(release.spark, *steps)
        on_phase_complete("facts")
        refresh_marts(release, rules, unique=sales_counts[LOADED] > 0)
        on_phase_complete("marts")
        record_load(release, {**rule_counts, "ventes": sales_counts})
    log.info("published release %d of %s", release.number, warehouse.folder.uri)
    return release


def _require_same_input(release: Release, sources: ShopSources, rules: Rules) -> None:
    """Raise SourceError if the input has changed since a previous attempt, as that attempt's tables cannot be reused."""
    digests = {**sources.digests(), "rules": repr(rules)}
    previous_digests = release.remember("input", digests)
    if changed := [
        name for name in digests if digests[name] != previous_digests.get(name)
    ]:
        raise SourceError(
            f"the {' and '.join(changed)} have changed since this load began; give it a new id"
        )


def clean_sources(
    sources: ShopSources,
    rules: Rules = DEFAULT_RULES,
    release: Release | None = None,
    *,
    whole_orders: bool = False,
) -> CleanedSources:
    """Clean the raw orders, customers and products, and materialize the results, as stages of `release` if given.

    With `whole_orders`, the orders also keep the columns that the star schema does not use, such as the order id.
    """

    def materialize_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return release.stage(name, build) if release else materialize(build())

    def build_validated_orders() -> DataFrame:
        orders = standardize_delivery_city(
            standardise_and_validate_orders(last_copies(sources.orders), rules),
            sources.cities,
            sources.aliases,
        )
        return orders if whole_orders else orders.drop(*_UNUSED_ORDER_FIELDS)

    def stage_orders_and_customers() -> tuple[DataFrame, DataFrame]:
        orders = materialize_stage("orders", build_validated_orders)
        customers = clean_customers(sources.customers, rules).drop(
            *_UNUSED_CUSTOMER_FIELDS
        )
        return orders, materialize_stage(
            "customers",
            lambda: with_segments(customers, _select_star_orders(orders), rules),
        )

    (orders, customers), products = run_in_parallel(
        sources.orders.sparkSession,
        stage_orders_and_customers,
        lambda: materialize_stage(
            "products", lambda: with_price_medians(sources.products)
        ),
    )
    return CleanedSources(sources, orders, customers, products)


def _select_star_orders(validated_orders: DataFrame) -> DataFrame:
    return filter_valid_orders(validated_orders, fields=_STAR_FIELDS)


def load_dimensions(
    cleaned: CleanedSources, release: Release, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the six dimensions, skipping any that a previous attempt completed."""
    builders = {
        layout.CUSTOMERS: lambda: dim_customer(
            cleaned.customers, cleaned.raw.cities, cleaned.raw.aliases, rules
        ),
        layout.DRIVERS: lambda: dim_driver(_select_star_orders(cleaned.orders)),
        layout.PRODUCTS: lambda: dim_product(
            impute_missing_prices(cleaned.products), rules
        ),
        layout.REGIONS: lambda: dim_region(cleaned.raw.cities),
        layout.CALENDAR: lambda: dim_calendar(release.spark, rules),
        layout.STATUSES: lambda: dim_status(release.spark),
    }

    def load_dimension(table: str) -> None:
        if not release.resume(table):
            release.reload(table, builders[table]())

    run_in_parallel(
        release.spark, *[partial(load_dimension, table) for table in builders]
    )


def load_facts(
    cleaned: CleanedSources, release: Release, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Write the fact table, unless a previous attempt completed it, and return the counts from `sales_facts`."""
    if release.resume(layout.FACTS):
        return release.remember("sales")
    tables = (layout.PRODUCTS, layout.CUSTOMERS, layout.REGIONS, layout.DRIVERS)
    facts, counts = sales_facts(
        _select_star_orders(cleaned.orders),
        *[release.read(table) for table in tables],
        rules,
    )
    release.remember("sales", counts)
    release.reload(layout.FACTS, *layout.partition_sales_by_month(facts))
    return counts


def refresh_marts(
    release: Release, rules: Rules = DEFAULT_RULES, *, unique: bool = False
) -> None:
    """Run `write_marts` on the release's own fact and dimension tables."""
    tables = (layout.FACTS, layout.PRODUCTS, layout.REGIONS, layout.DRIVERS)
    write_marts(
        release, *[release.read(table) for table in tables], rules, unique=unique
    )


def write_marts(
    release: Release,
    facts: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    drivers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    unique: bool = False,
) -> None:
    """Rebuild the three marts from the given facts and dimensions. Set `unique` if `facts` has no duplicate sales."""

    def build_monthly_revenue() -> DataFrame:
        return marts.monthly_revenue(facts, products, regions, rules, unique=unique)

    run_in_parallel(
        release.spark,
        lambda: release.replace(
            layout.TOP_PRODUCTS, marts.top_products(facts, products, rules)
        ),
        lambda: release.replace(
            layout.DRIVER_PERFORMANCE, marts.driver_performance(facts, drivers, rules)
        ),
        lambda: release.replace(
            layout.MONTHLY_REVENUE,
            *layout.partition_mart_by_month(build_monthly_revenue()),
        ),
    )


def count_rules(cleaned: CleanedSources) -> dict[str, dict[str, int]]:
    """Log how many rows each cleaning rule affects, and return the counts by source and metric."""
    order_steps, customer_counts, product_counts = run_in_parallel(
        cleaned.orders.sparkSession,
        lambda: sorted(
            audits.order_rule_audit(cleaned.raw.orders, cleaned.orders).collect()
        ),
        lambda: dict(
            audits.customer_rule_audit(
                cleaned.raw.customers, cleaned.customers
            ).collect()
        ),
        lambda: dict(
            audits.product_rule_audit(cleaned.raw.products, cleaned.products).collect()
        ),
    )
    for _, rule, rows_before, rows_affected, rows_after, _ in order_steps:
        log.info(
            "orders, %s: %d of %d rows affected, %d left",
            rule,
            rows_affected,
            rows_before,
            rows_after,
        )
    for source, counts in (
        ("customers", customer_counts),
        ("products", product_counts),
    ):
        log.info(
            "%s: %s",
            source,
            ", ".join(f"{name} {count}" for name, count in counts.items()),
        )
    order_counts = {step.regle: step.nb_touchees for step in order_steps}
    order_counts |= {
        "lignes_lues": order_steps[0].nb_avant,
        "lignes_gardees": order_steps[-1].nb_apres,
    }
    return {
        "commandes": order_counts,
        "clients": customer_counts,
        "produits": product_counts,
    }
