"""One-year forecast of daily demand per category."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.lookup import lookup
from comptoir.plans.star.calendar import build_calendar_days, join_calendar
from comptoir.plans.star.sales import (
    filter_delivered,
    deduplicate_sales,
    select_product_attributes,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

# L2 penalty that shrinks coefficients towards zero, with a weight equivalent to this many sales.
_RIDGE_PENALTY = 10.0
_NEWTON_STEPS = 25

# Cap daily forecasts at this multiple of the historical daily maximum.
_MAX_GROWTH = 10


def compute_daily_demand(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count delivered sales (`nb_reel`) per category and day, zero-filled from the category's first sale onwards."""
    categories = select_product_attributes(products, "categorie").where(
        "categorie is not null"
    )
    sales = lookup(
        deduplicate_sales(filter_delivered(facts), "id_date", "id_produit"),
        categories,
        "id_produit",
        "inner",
        costly=True,
    )
    counts = materialize(
        join_calendar(sales, "date", rules=rules).groupBy("categorie", "date").count()
    )
    date_ranges = counts.groupBy("categorie").agg(
        F.sequence(F.min("date"), F.lit(rules.calendar_end)).alias("days")
    )
    date_spine = date_ranges.select(
        "categorie", F.explode("days").alias("date"), F.lit(0).alias("count")
    )
    return (
        counts.unionByName(date_spine)
        .groupBy("categorie", "date")
        .agg(F.sum("count").alias("nb_reel"))
    )


def forecast_year(
    demand: DataFrame, year: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `compute_daily_demand` rows for `year` with a forecast `nb_prevu` trained on earlier years only.

    Fits a Poisson regression on trend, month, weekday, holidays and Ramadan for each category with sales
    history. Each series has one row per calendar day, so it fits in a single task regardless of sales volume.
    """

    def forecast_category(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        is_training = (series["annee"] < year).to_numpy()
        # A log-time trend flattens out instead of compounding over the forecast horizon.
        trend = np.log1p(np.arange(len(series)) / 365)
        seasonal_dummies = pd.get_dummies(series[["mois", "libelle_jour"]].astype(str))
        holiday_flags = series[["est_ferie_maroc", "periode_ramadan"]]
        design_matrix = np.column_stack(
            [np.ones(len(series)), trend, seasonal_dummies, holiday_flags]
        ).astype(float)
        x_train = design_matrix[is_training]
        y_train = series["nb_reel"].to_numpy(float)[is_training]
        penalty = np.diag([1e-9] + [_RIDGE_PENALTY] * (design_matrix.shape[1] - 1))
        log_bounds = np.log([1e-9, _MAX_GROWTH * y_train.max(initial=1)])
        fitted = y_train + 0.5
        for _ in range(_NEWTON_STEPS):
            weighted_response = fitted * np.log(fitted) + y_train - fitted
            coefficients = np.linalg.solve(
                x_train.T @ (x_train * fitted[:, None]) + penalty,
                x_train.T @ weighted_response,
            )
            predicted = np.exp((design_matrix @ coefficients).clip(*log_bounds))
            fitted = predicted[is_training]
        forecast = series.assign(jour=series["date"], nb_prevu=predicted)[~is_training]
        return forecast[["categorie", "jour", "nb_reel", "nb_prevu"]]

    days = build_calendar_days(demand.sparkSession, rules).where(F.col("annee") <= year)
    calendar_features = days.select(
        "date", "annee", "mois", "libelle_jour", "est_ferie_maroc", "periode_ramadan"
    )
    return (
        demand.join(F.broadcast(calendar_features), "date")
        .withColumn("first_year", F.min("annee").over(Window.partitionBy("categorie")))
        .where(F.col("first_year") < year)
        .groupBy("categorie")
        .applyInPandas(
            forecast_category,
            "categorie string, jour date, nb_reel bigint, nb_prevu double",
        )
    )
