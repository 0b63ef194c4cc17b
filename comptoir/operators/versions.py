"""Slowly changing dimensions (SCD).

A version is valid from `date_debut` to `date_fin`, inclusive. Open versions end on `OPEN_END`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_last
from comptoir.operators.frames import with_columns_no_pushdown
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.operators.ordering import (
    sort_into_slices,
    with_preceding_max,
    number_rows,
)
from comptoir.rules import OPEN_END
from comptoir.storage.scratch import materialize


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of the key column, or 0 if `df` is empty."""
    return df.agg(F.max(key)).first()[0] or 0


def merge_versions(
    existing: DataFrame,
    incoming: DataFrame,
    *,
    key: str,
    natural_key: str,
    order: Sequence[Column | str],
    effective: date,
    tracked: Sequence[str],
    overwritten: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming records into a dimension and return all its versions.

    If a member is new or a `tracked` column has changed, its open versions are closed and the
    incoming row is inserted (SCD type 2). The `overwritten` columns are updated in all of the
    member's versions (SCD type 1). Members absent from `incoming` are left unchanged.

    `incoming` has all the dimension's columns except the surrogate `key`. It is deduplicated by
    natural key, keeping the last row by `order`. New surrogate keys are assigned in the same order.
    """
    is_open = F.col("date_fin") == F.lit(OPEN_END)
    state = F.struct(*tracked)
    current = keep_last(existing.filter(is_open), [natural_key], [key]).select(
        natural_key, state.alias("_current")
    )
    deduplicated = keep_last(
        incoming.filter(F.isnotnull(natural_key)), [natural_key], order
    )
    compared = deduplicated.join(current, natural_key, "left").withColumn(
        "_same", state.eqNullSafe(F.col("_current"))
    )
    # Sort new and changed members first so that their surrogate keys directly follow the existing ones.
    numbered = number_rows(
        compared.drop("_current"),
        ["_same", *order],
        key,
        after=get_max_key(existing, key),
    )

    updates = numbered.select(
        natural_key,
        "_same",
        *[F.col(name).alias(f"_new_{name}") for name in overwritten],
    )
    should_close = is_open & ~F.col("_same")
    is_matched = F.isnotnull("_same")
    updated = lookup(existing, updates, natural_key).withColumns(
        {
            "date_fin": F.when(
                should_close, F.lit(effective - timedelta(days=1))
            ).otherwise(F.col("date_fin")),
            "est_actif": F.when(should_close, False).otherwise(F.col("est_actif")),
            **{
                name: F.when(is_matched, F.col(f"_new_{name}")).otherwise(F.col(name))
                for name in overwritten
            },
        }
    )
    return updated.select(*existing.columns).unionByName(
        numbered.filter("not _same").select(*existing.columns)
    )


def build_versions_from_states(
    states: DataFrame, natural_key: str, day: str, tracked: Sequence[str]
) -> DataFrame:
    """Build numbered, contiguous versions from snapshots with at most one row per member and day.

    A change in any `tracked` column starts a new version. Each window partition
    holds one member, so its size is bounded by the number of days.
    """
    member_window = Window.partitionBy(natural_key).orderBy(day)
    state = F.struct(*tracked)
    changes = states.withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(member_window))
    ).filter("not _same")
    return changes.select(
        natural_key,
        F.row_number().over(member_window).alias("version"),
        *tracked,
        F.col(day).alias("date_debut"),
        F.coalesce(
            F.date_sub(F.lead(day).over(member_window), 1), F.lit(OPEN_END)
        ).alias("date_fin"),
    )


def build_version_lookup(
    versions: DataFrame,
    natural_key: str,
    *,
    day: str,
    period: tuple[date, date],
    prefer: Sequence[str],
    take: Sequence[str],
) -> Lookup:
    """Build a point-in-time lookup adding the `take` columns of the version valid on `day`, within `period`.

    If versions overlap, the one with the highest `prefer` values is used. Overlaps are resolved before
    the join by building one timeline per member, with at most one entry per day of the period. The
    join therefore never duplicates rows, and each row finds its entry by binary search.
    """
    clipped = versions.dropna(subset=[natural_key, "date_debut", "date_fin"]).select(
        natural_key,
        F.greatest("date_debut", F.lit(period[0])).alias("_start"),
        F.least("date_fin", F.lit(period[1])).alias("_end"),
        *dict.fromkeys([*prefer, *take]),
    )
    intervals = clipped.filter("_start <= _end")
    # The preferred version can only change on a version's start date or the day after its end date.
    boundaries = intervals.selectExpr(
        natural_key, "explode(array(_start, _end + 1)) as _turn"
    ).distinct()
    boundary_lookup = Lookup(
        boundaries, natural_key, "inner", F.expr("_turn >= _start and _turn <= _end")
    )
    candidates = enrich(
        keep_last(intervals, [natural_key, "_start", "_end"], prefer), boundary_lookup
    )
    timelines = (
        keep_last(candidates, [natural_key, "_turn"], prefer)
        .groupBy(natural_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("_turn", "_end", *take))).alias(
                "_timeline"
            )
        )
    )

    def resolve_version(df: DataFrame) -> DataFrame:
        df = df.withColumn("_at", F.lit(-1))
        for bit in reversed(range(((period[1] - period[0]).days + 1).bit_length())):
            probe_index = f"_at + {1 << bit}"
            df = df.withColumn(
                "_at",
                F.expr(
                    f"if(get(_timeline, {probe_index})._turn <= {day}, {probe_index}, _at)"
                ),
            )
        entry = F.get("_timeline", "_at")
        version_cols = {
            name: F.when(F.col(day) <= entry["_end"], entry[name]) for name in take
        }
        # Block predicate pushdown, which would inline each search step's expression into the next.
        return with_columns_no_pushdown(df, version_cols).drop("_timeline", "_at")

    return Lookup(
        materialize(timelines), natural_key, then=resolve_version, unique=True
    )


def find_interval_violations(
    versions: DataFrame, member_cols: Sequence[str], key: str
) -> DataFrame:
    """Return the versions that violate the rule of exactly one valid version per member at any time.

    `probleme` is `date_nulle` (null date), `inverse` (ends before it starts), `chevauchement` (overlaps
    earlier versions by `nb_jours` days) or `trou` (follows a gap of `nb_jours` days).
    """
    start = F.col("date_debut")
    end = F.col("date_fin")
    covered_until = F.col("_covered_until")
    intervals = versions.select(
        *member_cols, key, start, end, F.when(start <= end, end).alias("_sound_end")
    )
    order = ["date_debut", key]
    compared = with_preceding_max(
        sort_into_slices(intervals, [*member_cols, *order]),
        "_sound_end",
        "_covered_until",
        member_cols,
        order,
    )
    overlap = F.datediff(F.least(end, covered_until), start) + 1
    gap = F.datediff(start, covered_until) - 1
    violation = (
        F.when(start.isNull() | end.isNull(), "date_nulle")
        .when(end < start, "inverse")
        .when(start <= covered_until, "chevauchement")
        .when(gap > 0, "trou")
    )
    days = F.when(start <= end, F.when(start <= covered_until, overlap).otherwise(gap))
    return compared.select(
        *member_cols, key, violation.alias("probleme"), days.alias("nb_jours")
    ).dropna(subset="probleme")
