"""Root cause analysis: attribute a revenue change to the few slices that deviate from the overall trend."""

import functools
import itertools
import operator
from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from comptoir.functions.numbers import TOTAL_TYPE, total_or_zero, safe_divide
from comptoir.operators.frames import create_literal_df
from comptoir.plans.analytics.revenue import SLICE_ATTRIBUTES, with_slice_attributes
from comptoir.plans.star.calendar import day_code, join_calendar
from comptoir.plans.star.sales import filter_delivered_with_amount
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

Period = tuple[date, date]

# Family-wise error rate: the accepted probability of reporting any tested slice when nothing has changed.
FALSE_POSITIVE_RATE = 0.01


def last_two_years(
    facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[Period, Period]:
    """Return two consecutive twelve-month periods, the second ending on the date of the latest delivered sale."""
    sales = join_calendar(filter_delivered_with_amount(facts), "date", rules=rules)
    latest_date = F.coalesce(F.max("date"), F.lit(rules.calendar_end))
    year_ago = F.add_months(latest_date, -12)
    two_years_ago = F.add_months(latest_date, -24)
    bounds = sales.agg(
        F.date_add(two_years_ago, 1), year_ago, F.date_add(year_ago, 1), latest_date
    ).first()
    return (bounds[0], bounds[1]), (bounds[2], bounds[3])


def revenue_root_causes(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    periods: tuple[Period, Period],
    causes: int = 8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply `explain_change` to delivered revenue between two periods, by city, customer profile and category."""
    before, after = periods
    in_before, in_after = (
        F.col("id_date").between(*map(day_code, period)) for period in periods
    )
    sales = join_calendar(
        filter_delivered_with_amount(facts).filter(in_before | in_after), rules=rules
    )
    amount = F.col("montant_ttc")
    aggregates = (
        with_slice_attributes(sales, products, customers, regions)
        .groupBy(*SLICE_ATTRIBUTES)
        .agg(
            total_or_zero(F.sum(F.when(in_before, amount))).alias("avant"),
            total_or_zero(F.sum(F.when(in_after, amount))).alias("apres"),
            F.sum(F.when(in_before, F.pow(amount, 2)).otherwise(0)).alias(
                "carres_avant"
            ),
            F.sum(F.when(in_after, F.pow(amount, 2)).otherwise(0)).alias(
                "carres_apres"
            ),
        )
    )
    bounds = dict(
        zip(
            ("debut_avant", "fin_avant", "debut_apres", "fin_apres"),
            map(F.lit, (*before, *after)),
        )
    )
    return explain_change(aggregates, SLICE_ATTRIBUTES, causes).withColumns(bounds)


def explain_change(
    aggregates: DataFrame, attributes: Sequence[str], causes: int, max_depth: int = 3
) -> DataFrame:
    """Decompose a change into overall growth (`rang` 0) and up to `causes` slices that deviate from it.

    `aggregates` has one row per combination of string attributes, with the summed amounts (`avant`, `apres`)
    and sums of squares (`carres_avant`, `carres_apres`). A slice filters on up to `max_depth` attributes,
    listed in `attributs`. Each iteration greedily selects the slice with the largest absolute residual
    (`ecart`) against the current prediction, net of a noise margin, then corrects the prediction for it.
    This prevents overlapping slices from reporting the same cause again. `score` is the residual's
    absolute z-score; its threshold rises with the number of slices tested (Bonferroni correction).
    """
    aggregates = materialize(aggregates)
    total_before, total_after, row_count = aggregates.agg(
        total_or_zero(F.sum("avant")), total_or_zero(F.sum("apres")), F.count("*")
    ).first()
    report_rows = (
        [
            (
                "",
                *[None] * len(attributes),
                total_before,
                total_after,
                float(total_after - total_before),
                None,
            )
        ]
        if row_count
        else []
    )
    prediction = _rescale_predictions(
        F.col("avant").cast("double"), float(total_before), float(total_after)
    )
    for _ in range(causes):
        aggregates = aggregates.withColumn("prevu", prediction)
        top_slice = _find_most_anomalous_slice(aggregates, attributes, max_depth)
        if top_slice is None:
            break
        residual = float(top_slice.apres) - top_slice.prevu
        report_rows.append(
            (
                top_slice.attributs,
                *[top_slice[name] for name in attributes],
                top_slice.avant,
                top_slice.apres,
                residual,
                top_slice.score,
            )
        )
        slice_filters = [
            F.col(name).eqNullSafe(top_slice[name])
            for name in top_slice.attributs.split(",")
        ]
        # Rescale the rows outside the slice to offset its correction and preserve the overall total.
        inside_prediction = _rescale_predictions(
            F.col("prevu"), top_slice.prevu, float(top_slice.apres)
        )
        outside_prediction = _rescale_predictions(
            F.col("prevu"),
            float(total_after) - top_slice.prevu,
            float(total_after - top_slice.apres),
        )
        prediction = F.when(
            functools.reduce(operator.and_, slice_filters), inside_prediction
        ).otherwise(outside_prediction)

    schema = (
        f"rang int, attributs string, {', '.join(f'{name} string' for name in attributes)}, "
        f"ca_avant {TOTAL_TYPE}, ca_apres {TOTAL_TYPE}, ecart {TOTAL_TYPE}, score double"
    )
    report = create_literal_df(
        aggregates.sparkSession,
        [(rank, *row) for rank, row in enumerate(report_rows)],
        schema,
    )
    return report.withColumn(
        "part_variation", safe_divide(F.col("ecart"), F.lit(total_after - total_before))
    )


def _find_most_anomalous_slice(
    aggregates: DataFrame, attributes: Sequence[str], max_depth: int
) -> Row | None:
    subsets = [
        ",".join(subset)
        for size in range(1, max_depth + 1)
        for subset in itertools.combinations(attributes, size)
    ]
    group_cols = [
        F.expr(f"if(find_in_set('{name}', attributs) > 0, {name}, null)").alias(name)
        for name in attributes
    ]
    variance = F.expr(
        "carres_apres + carres_avant * coalesce(pow(try_divide(prevu, avant), 2), 1)"
    )
    slices = (
        aggregates.withColumn("variance", variance)
        .withColumn("attributs", F.explode(F.lit(subsets)))
        .groupBy("attributs", *group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("avant", "apres", "prevu", "variance")
            ]
        )
    )
    z_threshold = -NormalDist().inv_cdf(
        FALSE_POSITIVE_RATE / 2 / max(slices.count(), 1)
    )
    abs_residual = F.expr("abs(apres - prevu)")
    stddev = F.sqrt("variance")
    excess_residual = F.round(abs_residual - z_threshold * stddev, 2)
    scored = slices.withColumns(
        {"beyond": excess_residual, "score": F.try_divide(abs_residual, stddev)}
    )
    num_attributes = F.size(F.split("attributs", ","))
    return (
        scored.filter("beyond > 0")
        .orderBy(F.desc("beyond"), num_attributes, "attributs", *attributes)
        .first()
    )


def _rescale_predictions(
    prediction: Column, predicted_total: float, actual_total: float
) -> Column:
    """Scale predictions to sum to `actual_total`, falling back to actual amounts if `predicted_total` is below 0.01."""
    return (
        prediction * (actual_total / predicted_total)
        if predicted_total >= 0.01
        else F.col("apres").cast("double")
    )
