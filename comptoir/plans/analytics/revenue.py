"""Revenue analytics by location, period and status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.codes import CANCELLED, DELIVERED, RETURNED
from comptoir.functions.numbers import total_or_zero, percentage, safe_divide, total
from comptoir.functions.text import normalise_text
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.plans.star.calendar import build_calendar_days, join_calendar
from comptoir.plans.star.dimensions import dim_status
from comptoir.plans.star.sales import (
    select_customer_attributes,
    filter_delivered,
    filter_delivered_with_amount,
    select_product_attributes,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize

# The attributes by which revenue is sliced: delivery city, customer profile and product category.
SLICE_ATTRIBUTES = ("ville", "segment_client", "tranche_age", "sexe", "categorie")

# Additive measures can be summed over any dimension; non-additive ones are only meaningful as averages.
ADDITIVE_MEASURES = {
    "ca_ttc": "montant_ttc",
    "ca_ht": "montant_ht",
    "quantite": "quantite_vendue",
    "cout_livraison": "cout_livraison",
}
AVERAGED_MEASURES = {
    "delai_moyen": "delai_livraison_jours",
    "remise_moyenne": "remise_pct",
}
_MEASURES = (*ADDITIVE_MEASURES.values(), *AVERAGED_MEASURES.values())


def with_slice_attributes(
    sales: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Enrich sale dates and amounts with `SLICE_ATTRIBUTES`, dropping sales with no matching city, customer or product."""
    return enrich(
        sales.select("id_date", "id_produit", "id_client", "id_region", "montant_ttc"),
        Lookup(select_product_attributes(products, "categorie"), "id_produit", "inner"),
        Lookup(
            select_customer_attributes(
                customers, "segment_client", "tranche_age", "sexe"
            ),
            "id_client",
            "inner",
        ),
        Lookup(regions.select("id_region", "ville"), "id_region", "inner"),
    )


def revenue_by_city_slice(
    facts: DataFrame, products: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate delivered revenue by city, customer profile and category, with each slice's share of the city total."""
    slices = (
        with_slice_attributes(
            filter_delivered_with_amount(facts), products, customers, regions
        )
        .groupBy(*SLICE_ATTRIBUTES)
        .agg(F.count("*").alias("nb_ventes"), total("montant_ttc").alias("ca_ttc"))
    )
    return slices.withColumn(
        "part_ville",
        safe_divide(F.col("ca_ttc"), F.sum("ca_ttc").over(Window.partitionBy("ville"))),
    )


def cube_measures(sales: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Aggregate all measures over every subset of `attributes`. `niveau` is the bitmask of rolled-up attributes.

    Sales are pre-aggregated at the finest grain, so the cube only expands the aggregated rows. Averaged
    measures are carried as a sum and a count to avoid taking an average of averages.
    """
    pre_aggregated = sales.groupBy(*attributes).agg(
        F.count("*").alias("nb"),
        *[F.sum(name).alias(name) for name in _MEASURES],
        *[F.count(name).alias(f"nb_{name}") for name in AVERAGED_MEASURES.values()],
    )

    def sum_measure(name: str) -> Column:
        return (
            F.sum(name)
            if dict(pre_aggregated.dtypes)[name] == "bigint"
            else total(name)
        )

    cube = pre_aggregated.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("niveau"),
        F.sum("nb").alias("nb_ventes"),
        *[sum_measure(name).alias(label) for label, name in ADDITIVE_MEASURES.items()],
        *[
            safe_divide(F.sum(name), F.sum(f"nb_{name}")).alias(label)
            for label, name in AVERAGED_MEASURES.items()
        ],
    )
    return cube.select(
        "niveau", *attributes, "nb_ventes", *ADDITIVE_MEASURES, *AVERAGED_MEASURES
    )


def measure_cube(
    facts: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply `cube_measures` to delivered sales by year, region and category."""
    sales = enrich(
        filter_delivered(facts).select(
            "id_date", "id_produit", "id_region", *_MEASURES
        ),
        Lookup(select_product_attributes(products, "categorie"), "id_produit", "inner"),
        Lookup(regions.select("id_region", "region_admin"), "id_region", "inner"),
    )
    return cube_measures(
        join_calendar(sales, "annee", rules=rules),
        ["annee", "region_admin", "categorie"],
    )


def status_flag_totals(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate monthly sales and amounts by the terminal and positive-outcome status flags."""
    flags = F.broadcast(
        dim_status(facts.sparkSession).select(
            "id_statut", "est_terminal", "est_positif"
        )
    )
    return (
        join_calendar(facts, "annee", "mois", rules=rules)
        .join(flags, "id_statut")
        .groupBy("annee", "mois", "est_terminal", "est_positif")
        .agg(
            F.count("*").alias("nb_ventes"),
            F.sum("quantite_vendue").alias("quantite"),
            total("montant_ht").alias("total_ht"),
            total("montant_ttc").alias("total_ttc"),
        )
    )


def day_type_effect(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute average daily delivered revenue on holidays, weekends and working days for each year with sales."""
    daily = (
        filter_delivered(facts)
        .groupBy("id_date")
        .agg(F.count("*").alias("nb"), F.sum("montant_ttc").alias("ca"))
    )
    day_type = (
        F.when(F.col("est_ferie_maroc"), "ferie")
        .when(F.col("est_weekend"), "weekend")
        .otherwise("ouvre")
    )
    per_day_type = (
        build_calendar_days(facts.sparkSession, rules)
        .join(daily, "id_date", "left")
        .groupBy("annee", day_type.alias("type_jour"))
        .agg(
            F.count("*").cast("int").alias("nb_jours"),
            F.coalesce(F.sum("nb"), F.lit(0)).alias("nb_ventes"),
            total_or_zero(F.sum("ca")).alias("ca_ttc"),
        )
    )
    return (
        per_day_type.withColumn(
            "nb_annee", F.sum("nb_ventes").over(Window.partitionBy("annee"))
        )
        .filter("nb_annee > 0")
        .select(
            *per_day_type.columns,
            safe_divide(F.col("ca_ttc"), F.col("nb_jours")).alias("ca_par_jour"),
        )
    )


def ramadan_effect(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute delivered revenue per day during and outside Ramadan, and their ratio `indice`, by year and category."""
    period_filters = {
        "ramadan": F.col("periode_ramadan"),
        "autres": ~F.col("periode_ramadan"),
    }
    per_product = (
        join_calendar(
            filter_delivered_with_amount(facts), "annee", "periode_ramadan", rules=rules
        )
        .groupBy("id_produit", "annee", "periode_ramadan")
        .agg(F.sum("montant_ttc").alias("ca"))
    )
    revenue = (
        per_product.join(select_product_attributes(products, "categorie"), "id_produit")
        .groupBy("annee", "categorie")
        .agg(
            *[
                total_or_zero(F.sum(F.when(in_period, F.col("ca")))).alias(
                    f"ca_{period}"
                )
                for period, in_period in period_filters.items()
            ]
        )
    )
    day_counts = (
        build_calendar_days(facts.sparkSession, rules)
        .groupBy("annee")
        .agg(
            *[
                F.count_if(in_period).cast("int").alias(f"jours_{period}")
                for period, in_period in period_filters.items()
            ]
        )
    )
    per_day = revenue.join(F.broadcast(day_counts), "annee").select(
        "annee",
        "categorie",
        *[f"jours_{period}" for period in period_filters],
        *[
            safe_divide(F.col(f"ca_{period}"), F.col(f"jours_{period}")).alias(
                f"ca_jour_{period}"
            )
            for period in period_filters
        ],
    )
    return per_day.withColumn(
        "indice", F.try_divide("ca_jour_ramadan", "ca_jour_autres")
    )


def regional_trend(
    facts: DataFrame, regions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily, rolling 28-day and year-to-date delivered revenue by region, zero-filling gaps in the date range."""
    sales = join_calendar(
        filter_delivered_with_amount(facts).select(
            "id_date", "id_region", "montant_ttc"
        ),
        "date",
        rules=rules,
    )
    daily = materialize(
        lookup(sales, regions.select("id_region", "region_admin"), "id_region", "inner")
        .groupBy("region_admin", F.col("date").alias("jour"))
        .agg(total("montant_ttc").alias("ca"))
    )
    date_range = daily.agg(F.sequence(F.min("jour"), F.max("jour"))).scalar()
    region_dates = (
        daily.select("region_admin").distinct().withColumn("jours", date_range)
    )
    gap_filled = (
        daily.unionByName(
            region_dates.select("region_admin", F.explode("jours").alias("jour")),
            allowMissingColumns=True,
        )
        .groupBy("region_admin", "jour")
        .agg(total_or_zero(F.sum("ca")).alias("ca_jour"))
    )
    rolling_window = (
        Window.partitionBy("region_admin").orderBy("jour").rowsBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("region_admin", F.year("jour")).orderBy("jour")
    return gap_filled.withColumns(
        {
            "ca_28j": total_or_zero(F.sum("ca_jour").over(rolling_window)),
            "ca_annee": total_or_zero(F.sum("ca_jour").over(ytd_window)),
        }
    )


def payment_outcomes(orders: DataFrame) -> DataFrame:
    """Compute order count, delivered revenue, and cancellation and return rates by year and payment method.

    Reads the cleaned orders because the star schema does not store the payment method.
    """
    status = F.col("statut")
    order_count = F.count("*")
    return orders.groupBy(
        F.year("date_commande").alias("annee"),
        normalise_text("mode_paiement").alias("mode_paiement"),
    ).agg(
        order_count.alias("nb_commandes"),
        total_or_zero(F.sum(F.when(status == DELIVERED, F.col("montant_ttc")))).alias(
            "ca_livre"
        ),
        percentage(F.count_if(status == CANCELLED), order_count).alias(
            "taux_annulation_pct"
        ),
        percentage(F.count_if(status == RETURNED), order_count).alias(
            "taux_retour_pct"
        ),
    )
