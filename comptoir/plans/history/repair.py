"""Repair gaps and overlaps in dimension history and relink each sale to the versions valid on its date."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_last
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import Lookup, enrich
from comptoir.operators.versions import build_version_lookup
from comptoir.parallel import run_in_parallel
from comptoir.plans.star import layout
from comptoir.plans.star.calendar import join_calendar
from comptoir.rules import DEFAULT_RULES, OPEN_END, Rules
from comptoir.storage.scratch import materialize, short_lived_stages
from comptoir.storage.warehouse import Snapshot, Warehouse

# SCD Type 2 dimensions, mapped to their foreign key in the fact table.
_VERSIONED = {layout.PRODUCTS: "id_produit", layout.CUSTOMERS: "id_client"}


def repair_version_intervals(versions: DataFrame, foreign_key: str) -> DataFrame:
    """Return the valid versions, each ending the day before the next version of its natural key starts.

    A version is invalid, and excluded, if its natural key or start date is null, or if a version with a higher surrogate
    key shares both. A member's last version keeps its end date, unless that is null or precedes its start date. A member
    has at most one valid version per day, which bounds the window partition size.
    """
    dedup_keys = [f"{foreign_key}_nk", "date_debut"]
    valid_versions = keep_last(
        versions.dropna(subset=dedup_keys), dedup_keys, [f"{foreign_key}_sk"]
    )
    next_start = F.lead("date_debut").over(
        Window.partitionBy(f"{foreign_key}_nk").orderBy("date_debut")
    )
    valid_end = F.when(F.col("date_fin") >= F.col("date_debut"), F.col("date_fin"))
    return valid_versions.select(
        f"{foreign_key}_sk",
        *dedup_keys,
        F.coalesce(F.date_sub(next_start, 1), valid_end, F.lit(OPEN_END)).alias(
            "date_fin"
        ),
        (next_start.isNull() & F.col("est_actif")).alias("est_actif"),
    )


def repair_history(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> Snapshot:
    """Apply `repair_version_intervals` to products and customers, and publish them together with the relinked sales.

    Invalid versions and the sales that reference them are left unchanged. So are sales dated outside the calendar or
    outside every version of their dimension member. The repair is idempotent.
    """

    def repair_dimension(table: str, foreign_key: str) -> tuple[Lookup, Lookup]:
        dimension = release.read(table)
        surrogate_key = f"{foreign_key}_sk"
        natural_key = f"{foreign_key}_nk"
        valid_versions = materialize(repair_version_intervals(dimension, foreign_key))
        repaired = dimension.drop("date_fin", "est_actif").join(
            valid_versions.select(surrogate_key, "date_fin", "est_actif"), surrogate_key
        )
        release.replace(
            table,
            repaired.unionByName(
                dimension.join(valid_versions, surrogate_key, "anti")
            ).select(*dimension.columns),
        )
        period = (rules.calendar_start, rules.calendar_end)
        version_lookup = build_version_lookup(
            valid_versions,
            natural_key,
            day="date",
            period=period,
            prefer=[surrogate_key],
            take=[surrogate_key],
        )
        return (
            Lookup(
                valid_versions.select(
                    F.col(surrogate_key).alias(foreign_key), natural_key
                ),
                foreign_key,
            ),
            version_lookup,
        )

    with short_lived_stages(warehouse.spark), warehouse.release() as release:
        natural_key_lookups, version_lookups = zip(
            *run_in_parallel(
                release.spark,
                *[partial(repair_dimension, *item) for item in _VERSIONED.items()],
            )
        )
        facts = release.read(layout.FACTS)
        with_natural_keys = enrich(
            join_calendar(facts, "date", rules=rules, how="left"), *natural_key_lookups
        )
        updated_keys = {
            foreign_key: F.coalesce(f"{foreign_key}_sk", foreign_key)
            for foreign_key in _VERSIONED.values()
        }
        relinked = (
            enrich(with_natural_keys, *version_lookups, costly=True)
            .withColumns(updated_keys)
            .select(*facts.columns)
        )
        release.replace(
            layout.FACTS,
            *layout.partition_sales_by_month(relinked.hint("rebalance", "id_date")),
        )
    return release


def summarize_repair_effects(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every version after a repair, with its outcome (`effet`) and its sale counts before and after."""

    def summarize_dimension(table: str, foreign_key: str) -> DataFrame:
        surrogate_key = f"{foreign_key}_sk"
        state = F.struct("date_fin", "est_actif")
        valid_versions = repair_version_intervals(
            before.read(table), foreign_key
        ).select(surrogate_key, F.lit(True).alias("est_saine"))
        previous_states = before.read(table).select(surrogate_key, state.alias("avant"))
        versions = (
            after.read(table)
            .join(previous_states, surrogate_key)
            .join(valid_versions, surrogate_key, "left")
        )
        snapshots = {"nb_ventes_avant": before, "nb_ventes_apres": after}
        for count_column, snapshot in snapshots.items():
            versions = versions.join(
                snapshot.read(layout.FACTS)
                .groupBy(foreign_key)
                .count()
                .toDF(surrogate_key, count_column),
                surrogate_key,
                "left",
            )
        effect = F.when(F.isnull("est_saine"), "douteuse").when(
            state.eqNullSafe(F.col("avant")), "inchangee"
        )
        return versions.fillna(0, list(snapshots)).select(
            F.lit(table).alias("table_name"),
            F.col(surrogate_key).alias("id_sk"),
            F.col(f"{foreign_key}_nk").alias("id_nk"),
            "date_debut",
            "date_fin",
            "est_actif",
            effect.otherwise("corrigee").alias("effet"),
            *snapshots,
        )

    return union_all(
        summarize_dimension(table, foreign_key)
        for table, foreign_key in _VERSIONED.items()
    )
