"""Delivery analytics: delivery time percentiles, orders in transit and driver effects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.numbers import total_or_zero
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.operators.quantiles import histogram_percentile, build_value_histogram
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import is_late, filter_shipped_with_delivery_time
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

DELAY = "delai_livraison_jours"

_ITERATIONS_PER_PLAN = 4


def delay_percentiles(
    facts: DataFrame,
    drivers: DataFrame,
    regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute exact delivery time percentiles and the late delivery rate by zone and vehicle type."""
    deliveries = enrich(
        filter_shipped_with_delivery_time(facts).select(
            "id_date", "id_livreur", "id_region", DELAY
        ),
        Lookup(drivers.select("id_livreur", "type_transport"), "id_livreur", "inner"),
        Lookup(regions.select("id_region", "zone_geo"), "id_region", "inner"),
    )
    group_cols = ["zone_geo", "type_transport"]
    return (
        build_value_histogram(deliveries, group_cols, DELAY)
        .groupBy(*group_cols)
        .agg(
            F.sum("nb").alias("nb_livraisons"),
            *[
                histogram_percentile(DELAY, percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ],
            F.max(DELAY).alias("delai_max"),
            (
                F.sum(F.when(is_late(rules), F.col("nb")).otherwise(0)) / F.sum("nb")
            ).alias("part_retard"),
        )
    )


def orders_in_transit(
    facts: DataFrame, regions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count, overdue count and total value of in-transit orders per city and day.

    To avoid exploding each sale into one row per day, sales emit a positive delta on departure and
    a negative delta on arrival. A running sum of the deltas per city gives the daily totals.
    """
    sales = filter_shipped_with_delivery_time(facts).filter(F.col(DELAY) > 0)
    shipments = sales.groupBy("id_region", "id_date", DELAY).agg(
        F.count("*").alias("nb"), F.sum("montant_ttc").alias("ca")
    )
    cities = regions.select("id_region", "ville")
    city_shipments = lookup(
        join_calendar(shipments, "date", rules=rules), cities, "id_region", "inner"
    )

    def build_event(
        offset_days: Column, in_transit_delta: int, overdue_delta: int
    ) -> Column:
        return F.struct(
            F.date_add("date", offset_days).alias("debut"),
            (F.col("nb") * in_transit_delta).alias("nb_en_route"),
            (F.col("nb") * overdue_delta).alias("nb_en_retard"),
            total_or_zero(F.col("ca") * in_transit_delta).alias("valeur_ttc"),
        )

    days_in_transit = F.least(
        F.col(DELAY), F.datediff(F.lit(rules.calendar_end), "date") + 1
    )
    days_on_time = F.least(days_in_transit, F.lit(rules.late_after_days))
    events = F.array(
        build_event(F.lit(0), 1, 0),
        build_event(days_on_time, 0, 1),
        build_event(days_in_transit, -1, -1),
    )
    metrics = ("nb_en_route", "nb_en_retard", "valeur_ttc")
    daily_deltas = (
        city_shipments.select("ville", F.inline(events))
        .groupBy("ville", "debut")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    city_window = Window.partitionBy("ville").orderBy("debut")
    running_totals = daily_deltas.withColumns(
        {
            "fin": F.date_sub(F.lead("debut").over(city_window), 1),
            **{name: F.sum(name).over(city_window) for name in metrics},
        }
    )
    return running_totals.filter("nb_en_route > 0").select(
        "ville",
        F.explode(F.sequence("debut", "fin")).alias("jour"),
        "nb_en_route",
        "nb_en_retard",
        total_or_zero("valeur_ttc").alias("valeur_ttc"),
    )


def driver_effects(
    facts: DataFrame, drivers: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Compute each delivery driver's mean delivery time, both raw and adjusted for the cities served.

    Delivery time is modelled as a driver effect plus a city effect, estimated alternately by
    backfitting. Sales are read once; the iterations run on one row per driver and city.
    """
    sales = filter_shipped_with_delivery_time(facts).filter("id_region is not null")
    routes = sales.groupBy("id_livreur", "id_region").agg(
        F.count("*").alias("nb"), F.sum(DELAY).alias("jours")
    )
    route_stats = materialize(routes.join(drivers.select("id_livreur"), "id_livreur"))
    # Size proxies for each iteration's effects, whose size Spark cannot estimate from their query plans.
    size_proxies = {
        key: materialize(route_stats.groupBy(key).agg(F.avg("jours").alias("part")))
        for key in routes.columns[:2]
    }

    def fit_effects(key: str, other_effects: DataFrame) -> DataFrame:
        """Return the mean residual delivery time per `key` after subtracting the other factor's effects."""
        other_key = other_effects.columns[0]
        joined = enrich(
            route_stats,
            Lookup(other_effects, other_key, no_larger_than=size_proxies[other_key]),
        )
        return joined.groupBy(key).agg(
            F.expr("sum(jours - nb * part) / sum(nb)").alias("part")
        )

    driver_stats = route_stats.groupBy("id_livreur").agg(
        F.sum("nb").alias("nb_livraisons"),
        F.expr("sum(jours) / sum(nb)").alias("delai_moyen"),
    )
    # Initialize the driver effects to the global mean so that the city effects do not absorb it.
    global_mean = route_stats.agg(F.try_divide(F.sum("jours"), F.sum("nb"))).first()[0]
    effects = driver_stats.select(
        "id_livreur", F.lit(global_mean).cast("double").alias("part")
    )
    for iteration in range(1, num_iterations + 1):
        effects = fit_effects("id_livreur", fit_effects("id_region", effects))
        if iteration % _ITERATIONS_PER_PLAN == 0:
            effects = materialize(effects)
    return driver_stats.join(
        effects.withColumnRenamed("part", "delai_ajuste"), "id_livreur"
    )
