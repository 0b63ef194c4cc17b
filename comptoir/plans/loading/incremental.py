"""Idempotent incremental updates to a stored star schema that rewrite only the affected data."""

import functools
import logging
import operator
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.functions.codes import UNKNOWN_CUSTOMER
from comptoir.functions.dates import date_key
from comptoir.functions.numbers import has_tax_mismatch, total, add_tax
from comptoir.operators.dedup import keep_last
from comptoir.operators.frames import join_null_safe, union_all
from comptoir.operators.lookup import Lookup, enrich
from comptoir.operators.ordering import number_rows
from comptoir.operators.sieve import prefilter_by_keys, anti_join_with_prefilter
from comptoir.operators.versions import get_max_key, build_version_lookup
from comptoir.parallel import run_in_parallel
from comptoir.plans.cleaning.orders import (
    CLEAN_FIELDS,
    filter_valid_orders,
    standardise_and_validate_orders,
    last_copies,
    standardize_delivery_city,
)
from comptoir.plans.star import layout, marts
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.facts import (
    FACT_COLUMNS,
    by_arrival,
    dropping_key,
    is_on_calendar,
    key_lookup,
    sale_columns,
    sale_inputs,
    sale_measures,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.schemas import to_ddl
from comptoir.storage.merged import MergedTable
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

APPENDED_ORDERS = "commandes_ajoutees"
WAITING_ORDERS = "commandes_en_attente"

# Tracks each order's last applied record and its sale id, which is null if a correction deleted the sale.
_LEDGER = MergedTable(
    APPENDED_ORDERS,
    lambda df: keep_last(df, ["id_commande"], ["arrivee", "id_vente"]),
    key="id_commande",
)
_LEDGER_COLUMNS = {
    "id_commande": "string",
    "arrivee": "bigint",
    "id_vente": "bigint",
    "id_date": "int",
}


def append_sales(
    warehouse: Warehouse, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run `append_orders` in a new release and return the appended sales, as stored, with their `id_commande`."""
    with warehouse.release() as release:
        return append_orders(release, materialize(orders), rules)


def append_orders(
    release: Release,
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    or_latest_version: bool = False,
) -> DataFrame:
    """Append cleaned orders to the fact table, keyed to the dimension versions valid on the order date.

    Orders appended by a previous call are skipped. Those without a product version are held in
    `WAITING_ORDERS` and retried on the next call. With `or_latest_version`, a product or customer
    with no version on the order date falls back to its latest version. The fact table stores no order ids,
    so `orders` must not contain any that a full load has already written. `orders` is read several times,
    so it should be materialized.
    """
    candidates = orders.filter(is_on_calendar(rules))
    if WAITING_ORDERS in release:
        with_waiting = candidates.unionByName(release.read(WAITING_ORDERS))
        candidates = materialize(keep_last(with_waiting, ["id_commande"], ["arrivee"]))
    if APPENDED_ORDERS in release:
        with_ledger = candidates.join(
            _get_ledger_entries(release, candidates), "id_commande", "left"
        )
        is_new = (
            "connue is null or (connue.id_vente is null and arrivee >= connue.arrivee)"
        )
        candidates = materialize(with_ledger.filter(is_new).select(*orders.columns))

    lookups, max_sale_id = _get_lookups_and_max_sale_id(
        release, rules, or_latest_version
    )
    enriched = enrich(
        sale_inputs(candidates, "id_commande"), *map(dropping_key, lookups)
    )
    is_waiting = F.isnull("cle_produit")
    numbered = number_rows(enriched, by_arrival(~is_waiting), "id_vente", max_sale_id)
    new_sales = numbered.filter(~is_waiting).select(
        "id_commande", "arrivee", "id_vente", *_build_sale_columns(release, rules)
    )
    sales, ledger_entries, _ = run_in_parallel(
        release.spark,
        lambda: release.append(
            layout.FACTS,
            *layout.partition_sales_by_month(new_sales.select(*FACT_COLUMNS)),
        ),
        lambda: _LEDGER.apply(release, new_sales.select(*_LEDGER_COLUMNS)),
        lambda: release.replace(
            WAITING_ORDERS,
            _get_full_order_rows(candidates, numbered.filter(is_waiting)),
        ),
    )
    return _with_order_ids(sales, ledger_entries)


def correct_sales(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Apply raw order updates to the sales created by `append_orders`.

    A valid record upserts the order's sale, preserving any existing id. A record that is invalid, outside the calendar
    or waiting for its product deletes the sale. A record that is not newer than the last one applied is ignored.
    Only the monthly partitions containing replaced or deleted sales are rewritten.
    """
    validated_orders = standardize_delivery_city(
        standardise_and_validate_orders(last_copies(raw_orders), rules), cities, aliases
    )
    updates = materialize(validated_orders.select("arrivee", *CLEAN_FIELDS, "regle"))
    with warehouse.release() as release:
        release.declare(APPENDED_ORDERS, StructType.fromDDL(to_ddl(_LEDGER_COLUMNS)))
        release.declare(WAITING_ORDERS, filter_valid_orders(updates).schema)
        with_ledger = updates.join(
            _get_ledger_entries(release, updates), "id_commande", "left"
        )
        newer_updates = materialize(
            with_ledger.filter("connue is null or arrivee > connue.arrivee")
        )
        lookups, max_sale_id = _get_lookups_and_max_sale_id(release, rules)
        enriched = enrich(newer_updates, *lookups)

        is_eligible = F.isnull("regle") & is_on_calendar(rules)
        is_sale = is_eligible & F.isnotnull("cle_produit")
        had_sale = F.isnotnull("connue.id_vente")
        numbered = number_rows(
            enriched, [had_sale | ~is_sale, "arrivee"], "id_vente", max_sale_id
        )
        changes = numbered.withColumn(
            "id_vente", F.when(is_sale, F.coalesce("connue.id_vente", "id_vente"))
        )

        stale_sales = changes.filter(had_sale).select(
            "connue.id_vente", "connue.id_date"
        )
        partitions = _get_affected_partitions(release, stale_sales)
        unchanged_sales = anti_join_with_prefilter(
            release.read(layout.FACTS, partitions), stale_sales, "id_vente"
        )
        upserts = changes.filter(is_sale).withColumns(sale_measures())
        sales = unchanged_sales.unionByName(
            upserts.select("id_vente", *_build_sale_columns(release, rules))
        )
        still_waiting = release.read(WAITING_ORDERS).join(
            changes, "id_commande", "anti"
        )
        waiting_orders = still_waiting.unionByName(
            filter_valid_orders(changes.filter(is_eligible & ~is_sale))
        )
        ledger_entries = changes.withColumn(
            "id_date", date_key("date_commande")
        ).select(*_LEDGER_COLUMNS)
        run_in_parallel(
            release.spark,
            lambda: release.append(
                layout.FACTS,
                *layout.partition_sales_by_month(sales),
                instead_of=partitions,
            ),
            lambda: release.replace(WAITING_ORDERS, waiting_orders),
            lambda: _LEDGER.apply(release, ledger_entries),
        )


def summarize_corrections(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each order with an appended sale in either snapshot, with its change type (`effet`) and resulting sale."""
    snapshots = {"avant": before, "apres": after}
    sale_ids = materialize(_get_sale_ids(snapshots))
    min_sale_id = sale_ids.agg(F.min(F.least("id_avant", "id_apres"))).first()[0] or 0

    def read_sales(name: str) -> DataFrame:
        return (
            snapshots[name].read(layout.FACTS).filter(F.col("id_vente") >= min_sale_id)
        )

    def with_sale(
        orders: DataFrame, sales: DataFrame, name: str, join_key: str
    ) -> DataFrame:
        renamed = sales.toDF(*[f"_{column}" for column in sales.columns])
        joined = orders.join(renamed, F.expr(f"{join_key} = _id_vente"), "left")
        sale = F.struct(*[F.col(f"_{column}").alias(column) for column in FACT_COLUMNS])
        return joined.select(
            *orders.columns, F.when(F.expr(f"id_{name} = _id_vente"), sale).alias(name)
        )

    # A sale keeps its id unless it was deleted and reinserted, so one shuffle of the orders serves both joins.
    is_renumbered = F.expr("coalesce(id_avant != id_apres, false)")
    stable_ids = sale_ids.filter(~is_renumbered).withColumn(
        "id", F.coalesce("id_apres", "id_avant")
    )
    renumbered = sale_ids.filter(is_renumbered)
    comparison = with_sale(
        with_sale(stable_ids, read_sales("avant"), "avant", "id"),
        read_sales("apres"),
        "apres",
        "id",
    ).drop("id")
    if not renumbered.isEmpty():
        for name in snapshots:
            renumbered = with_sale(renumbered, read_sales(name), name, f"id_{name}")
        comparison = comparison.unionByName(renumbered)

    old, new = F.col("avant"), F.col("apres")
    effect = (
        F.when(old.isNull(), "ajoutee")
        .when(new.isNull(), "supprimee")
        .when(old.eqNullSafe(new), "inchangee")
    )
    return comparison.filter(old.isNotNull() | new.isNotNull()).select(
        "id_commande",
        effect.otherwise("remplacee").alias("effet"),
        F.coalesce(new["id_vente"], old["id_vente"]).alias("id_vente"),
        *[new[name].alias(name) for name in FACT_COLUMNS if name != "id_vente"],
    )


def _get_sale_ids(snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Return each ledger order's sale id in each named snapshot, as `id_<name>`. Shared folders are read only once."""
    folder_groups: dict[tuple[str, ...], list[str]] = {
        (name,): [] for name in snapshots
    }
    for folder in {
        folder
        for snapshot in snapshots.values()
        for folder in snapshot.folders(APPENDED_ORDERS)
    }:
        names = tuple(
            name
            for name, snapshot in snapshots.items()
            if folder in snapshot.folders(APPENDED_ORDERS)
        )
        folder_groups.setdefault(names, []).append(folder)
    ledger_entries = union_all(
        snapshots[names[0]]
        .read(APPENDED_ORDERS, folders)
        .withColumns({name: F.lit(name in names) for name in snapshots})
        for names, folders in folder_groups.items()
    )
    latest_ids = [
        F.expr(
            f"max(if({name}, struct(arrivee, id_vente), null)).id_vente as id_{name}"
        )
        for name in snapshots
    ]
    # An order has one entry per folder, so partial aggregation before the shuffle would not help.
    return (
        ledger_entries.repartition("id_commande")
        .groupBy("id_commande")
        .agg(*latest_ids)
    )


def _with_order_ids(sales: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    return (
        ledger_entries.select("id_commande", "id_vente")
        .join(sales, "id_vente")
        .select("id_commande", *sales.columns)
    )


def _get_ledger_entries(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Return the ledger entry of each previously seen order, including waiting orders, as the struct `connue`."""
    waiting_orders = snapshot.read(WAITING_ORDERS).select("id_commande", "arrivee")
    ledger_entries = _LEDGER.merge(
        _LEDGER.rows_of(snapshot, orders).unionByName(
            waiting_orders, allowMissingColumns=True
        )
    )
    return ledger_entries.select(
        "id_commande", F.struct("arrivee", "id_vente", "id_date").alias("connue")
    )


def _get_lookups_and_max_sale_id(
    snapshot: Snapshot, rules: Rules, or_latest_version: bool = False
) -> tuple[list[Lookup], int]:
    """Return the lookups for an order's four `cle_*` dimension keys, and the maximum stored sale id."""
    lookups, max_sale_id = run_in_parallel(
        snapshot.spark,
        lambda: _build_dimension_lookups(snapshot, rules, or_latest_version),
        lambda: get_max_key(snapshot.read(layout.FACTS), "id_vente"),
    )
    return lookups, max_sale_id


def _get_full_order_rows(orders: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Return the rows of `orders` that match `order_keys` on `id_commande` and `arrivee`."""
    join_keys = ["id_commande", "arrivee"]
    return join_null_safe(
        prefilter_by_keys(orders, order_keys, "arrivee"),
        order_keys.select(*join_keys),
        join_keys,
        "semi",
    )


def _build_sale_columns(snapshot: Snapshot, rules: Rules) -> list[Column]:
    unknown_members = snapshot.read(layout.CUSTOMERS).filter(
        F.col("id_client_nk") == UNKNOWN_CUSTOMER
    )
    return sale_columns(
        rules,
        unknown_customer=unknown_members.agg(F.max("id_client_sk")).scalar(),
        unknown_region=snapshot.read(layout.REGIONS).agg(F.min("id_region")).scalar(),
    )


def _get_affected_partitions(snapshot: Snapshot, sales: DataFrame) -> list[str]:
    """Return the fact table's partition folders for the months in `sales`."""
    months = [
        month for (month,) in sales.select(layout.fact_month()).distinct().collect()
    ]
    partitions = snapshot.partition_folders(layout.FACTS, months)
    if len(partitions) < len(months):
        raise ValueError(f"{layout.FACTS} is not stored by month; load it again")
    return partitions


def _build_dimension_lookups(
    snapshot: Snapshot, rules: Rules, or_latest_version: bool
) -> list[Lookup]:
    def build_as_of_lookup(table: str, join_key: str, output_column: str) -> Lookup:
        versions = snapshot.read(table).withColumnsRenamed(
            {f"{join_key}_nk": join_key, f"{join_key}_sk": output_column}
        )
        period = (rules.calendar_start, rules.calendar_end)
        version_lookup = build_version_lookup(
            versions,
            join_key,
            day="date_commande",
            period=period,
            prefer=[output_column],
            take=[output_column],
        )
        if not or_latest_version:
            return version_lookup

        def resolve_with_fallback(df: DataFrame) -> DataFrame:
            return (
                version_lookup.then(df)
                .withColumn(output_column, F.coalesce(output_column, "_latest"))
                .drop("_latest")
            )

        # Attach the latest version to each member's history so that the orders are joined only once.
        latest_versions = versions.groupBy(join_key).agg(
            F.max(output_column).alias("_latest")
        )
        return replace(
            version_lookup,
            table=materialize(
                latest_versions.join(version_lookup.table, join_key, "left")
            ),
            then=resolve_with_fallback,
        )

    return [
        key_lookup(
            snapshot.read(layout.REGIONS),
            "ville",
            "id_region",
            on="ville_livraison",
            name="cle_region",
        ),
        key_lookup(
            snapshot.read(layout.DRIVERS),
            "id_livreur_nk",
            "id_livreur",
            on="id_livreur",
            name="cle_livreur",
        ),
        *run_in_parallel(
            snapshot.spark,
            lambda: build_as_of_lookup(layout.PRODUCTS, "id_produit", "cle_produit"),
            lambda: build_as_of_lookup(layout.CUSTOMERS, "id_client", "cle_client"),
        ),
    ]


def refresh_months(
    warehouse: Warehouse,
    facts: DataFrame,
    new_facts: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> list[int]:
    """Incrementally refresh the monthly revenue mart for `new_facts`, which `facts` must already include.

    Distinct counts are not additive, so each month with a new sale is recomputed from all its
    sales. Other months are neither read nor written. Returns the refreshed months, as yyyymm.
    """
    affected_months = (
        marts.monthly_sales(new_facts, products, regions, rules)
        .select(layout.mart_month())
        .distinct()
    )
    months = sorted(month for (month,) in affected_months.collect())
    if months:
        month_filters = [
            F.col("id_date").between(month * 100 + 1, month * 100 + 31)
            for month in months
        ]
        mart = marts.monthly_revenue(
            facts.filter(functools.reduce(operator.or_, month_filters)),
            products,
            regions,
            rules,
        )
        with warehouse.release() as release:
            stale_partitions = release.partition_folders(layout.MONTHLY_REVENUE, months)
            release.append(
                layout.MONTHLY_REVENUE,
                *layout.partition_mart_by_month(mart),
                instead_of=stale_partitions,
            )
    log.info("%s: refreshed the months %s", layout.MONTHLY_REVENUE, months)
    return months


def repair_tax(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recompute the tax-inclusive amount of sales that fail the tax check, unless it would overflow the column.

    Only the affected monthly partitions are rewritten. Returns, per year, the number of sales, the number
    corrected, and the tax-inclusive total before and after.
    """
    with warehouse.release() as release:
        original_facts = release.read(layout.FACTS)
        corrected_amount = add_tax(F.col("montant_ht"), rules).try_cast(
            original_facts.schema["montant_ttc"].dataType
        )
        needs_correction = (
            has_tax_mismatch(F.col("montant_ht"), F.col("montant_ttc"), rules)
            & corrected_amount.isNotNull()
        )
        if partitions := _get_affected_partitions(
            release, original_facts.filter(needs_correction)
        ):
            amount = F.when(needs_correction, corrected_amount).otherwise(
                F.col("montant_ttc")
            )
            repaired = release.read(layout.FACTS, partitions).withColumn(
                "montant_ttc", amount
            )
            release.append(
                layout.FACTS,
                *layout.partition_sales_by_month(repaired),
                instead_of=partitions,
            )

    old_amounts = original_facts.select(
        "id_date",
        needs_correction.alias("corrigee"),
        F.col("montant_ttc").alias("avant"),
    )
    new_amounts = release.read(layout.FACTS).selectExpr(
        "id_date", "true as stockee", "montant_ttc as apres"
    )
    combined = join_calendar(
        old_amounts.unionByName(new_amounts, allowMissingColumns=True),
        "annee",
        rules=rules,
        how="left",
    )
    return combined.groupBy("annee").agg(
        F.count_if("stockee").alias("nb_lignes"),
        F.count_if("corrigee").alias("nb_corrigees"),
        total("avant").alias("ttc_avant"),
        total("apres").alias("ttc_apres"),
    )
