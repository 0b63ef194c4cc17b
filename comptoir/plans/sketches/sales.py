"""Approximate distinct customer counts and basket quantiles for the stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.lookup import lookup
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import (
    filter_delivered,
    filter_delivered_with_amount,
    select_product_attributes,
)
from comptoir.rules import DEFAULT_RULES, Rules

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14

# Maps each rollup level of the active customer report to its grouping columns.
ROLLUP_LEVELS = {
    "mois_region": ["annee", "mois", "region_admin"],
    "annee_region": ["annee", "region_admin"],
    "annee": ["annee"],
    "total": [],
}


def build_customer_sketches(
    facts: DataFrame, regions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the delivered sales count and a mergeable HLL sketch of customers (`clients`) per month and region."""
    sales = (
        filter_delivered(facts)
        .filter("id_client is not null")
        .select("id_date", "id_region", "id_client")
    )
    sales_with_region = lookup(
        sales, regions.select("id_region", "region_admin"), "id_region", "inner"
    )
    return (
        join_calendar(sales_with_region, "annee", "mois", rules=rules)
        .groupBy(*ROLLUP_LEVELS["mois_region"])
        .agg(
            F.count("*").alias("nb_ventes"),
            F.hll_sketch_agg("id_client", SKETCH_PRECISION).alias("clients"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge `build_customer_sketches` output into distinct estimates at all `ROLLUP_LEVELS`, without scanning sales."""
    columns = ROLLUP_LEVELS["mois_region"]
    grouping_ids = {
        level: sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in grouping_columns
        )
        for level, grouping_columns in ROLLUP_LEVELS.items()
    }
    merged = sketches.groupingSets(list(ROLLUP_LEVELS.values()), *columns).agg(
        F.coalesce(
            *[
                F.when(F.grouping_id() == mask, level)
                for level, mask in grouping_ids.items()
            ]
        ).alias("niveau"),
        F.sum("nb_ventes").alias("nb_ventes"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("nb_clients_estime"),
    )
    return merged.select("niveau", *columns, "nb_ventes", "nb_clients_estime")


def estimate_basket_quantiles(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate p50, p90 and p99 of delivered order amounts per year and category, with rank error within 0.02%."""
    percentiles = (50, 90, 99)
    sales = filter_delivered_with_amount(facts).select(
        "id_date", "id_produit", "montant_ttc"
    )
    sales_with_category = lookup(
        sales, select_product_attributes(products, "categorie"), "id_produit", "inner"
    )
    quantiles = F.percentile_approx(
        "montant_ttc", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        join_calendar(sales_with_category, "annee", rules=rules)
        .groupBy("annee", "categorie")
        .agg(F.count("*").alias("nb_ventes"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": F.get("quantiles", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
