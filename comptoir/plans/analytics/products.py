"""Product and category sales analytics. Sales are aggregated by product key before joining the dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.codes import Status, has_status
from comptoir.functions.numbers import (
    TOTAL_TYPE,
    total_or_zero,
    percentage,
    safe_divide,
    total,
)
from comptoir.operators.cooccurrence import find_frequent_pairs
from comptoir.operators.dedup import keep_last
from comptoir.operators.frames import join_null_safe
from comptoir.operators.lookup import lookup
from comptoir.operators.ordering import sort_into_slices, number_sliced_rows, sum_before
from comptoir.plans.history.products import with_product_version_as_of
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.marts import quarterly_product_sales
from comptoir.plans.star.sales import (
    filter_delivered,
    filter_delivered_with_amount,
    get_product_natural_keys,
    deduplicate_sales,
    select_product_attributes,
)
from comptoir.rules import DEFAULT_RULES, Rules

# Composite basket key: sales with the same values in these columns were delivered together.
BASKET = ("id_client", "id_date", "id_region", "id_livreur")


def return_rates(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the return rate and returned amount for each category."""
    is_returned = has_status(Status.RETURNED)
    per_product = facts.groupBy("id_produit").agg(
        F.count("*").alias("ventes"),
        F.count_if(is_returned).alias("retours"),
        F.sum(F.when(is_returned, F.col("montant_ttc"))).alias("montant"),
    )
    return (
        per_product.join(select_product_attributes(products, "categorie"), "id_produit")
        .groupBy("categorie")
        .agg(
            F.sum("ventes").alias("nb_ventes"),
            F.sum("retours").alias("nb_retours"),
            percentage(F.sum("retours"), F.sum("ventes")).alias("taux_retour_pct"),
            total_or_zero(F.sum("montant")).alias("montant_retourne"),
        )
    )


def best_sellers(
    facts: DataFrame, products: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_n` products by revenue per category and quarter, including ties, with their revenue share.

    Filtering on the rank lets each task keep only its local top N before the shuffle.
    """
    group_cols = ["annee", "trimestre", "categorie"]
    sales = quarterly_product_sales(facts, products, rules).filter(
        "ca_total is not null"
    )
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc("ca_total")))
    top_products = sales.withColumn("rang", rank).filter(F.col("rang") <= top_n)
    totals = sales.groupBy(*group_cols).agg(F.sum("ca_total").alias("ca_categorie"))
    return join_null_safe(top_products, totals, group_cols).select(
        *group_cols,
        "nom_produit",
        "marque",
        "ca_total",
        F.col("rang").cast("bigint").alias("rang_dans_categorie"),
        safe_divide(F.col("ca_total"), F.col("ca_categorie")).alias("part_categorie"),
    )


def abc_classes(
    facts: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    per_version = (
        filter_delivered_with_amount(facts)
        .groupBy("id_produit")
        .agg(F.sum("montant_ttc").alias("ca"))
    )
    with_natural_keys = per_version.join(
        get_product_natural_keys(products), "id_produit"
    )
    revenue = (
        with_natural_keys.groupBy("id_produit_nk")
        .agg(total("ca").alias("ca_ttc"))
        .filter("ca_ttc > 0")
    )
    ranked = number_sliced_rows(
        sort_into_slices(revenue, [F.desc("ca_ttc"), "id_produit_nk"]), "rang"
    )
    return sum_before(ranked, "ca_ttc", "ca_avant", [], ["rang"]).select(
        "id_produit_nk",
        "ca_ttc",
        "rang",
        (F.col("ca_avant") + F.col("ca_ttc")).cast(TOTAL_TYPE).alias("ca_cumule"),
        F.when(F.col("ca_avant") * 100 < F.col("ca_ttc_total") * a_percent, "A")
        .when(F.col("ca_avant") * 100 < F.col("ca_ttc_total") * b_percent, "B")
        .otherwise("C")
        .alias("classe"),
    )


def _sales_with_as_of_category(
    facts: DataFrame, products: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate delivered sales by product and day, with the product's category as of that day."""
    sales = deduplicate_sales(
        filter_delivered_with_amount(facts), "id_date", "id_produit", "montant_ttc"
    )
    daily = sales.groupBy("id_date", "id_produit").agg(
        F.count("*").alias("nb"), F.sum("montant_ttc").alias("ca")
    )
    with_dates = join_calendar(daily, "date", "annee", rules=rules).drop("id_date")
    return with_product_version_as_of(with_dates, products, rules).filter(
        "id_produit_valide is not null"
    )


def category_year_over_year(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare delivered revenue year over year by category. Recategorising a product does not affect prior years."""
    sales = _sales_with_as_of_category(facts, products, rules)
    yearly = sales.groupBy("annee", "categorie").agg(total("ca").alias("ca_ttc"))
    prior_year_window = (
        Window.partitionBy("categorie").orderBy("annee").rangeBetween(-1, -1)
    )
    with_prior_year = yearly.withColumn(
        "ca_precedent", F.max("ca_ttc").over(prior_year_window)
    )
    return with_prior_year.withColumn(
        "evolution_pct",
        safe_divide(F.expr("100 * (ca_ttc - ca_precedent)"), F.col("ca_precedent")),
    )


def category_restatement(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the historical revenue that would change category if only each product's latest version were kept."""
    per_product = (
        _sales_with_as_of_category(facts, products, rules)
        .groupBy("id_produit_nk", "annee", F.col("categorie").alias("categorie_vente"))
        .agg(F.sum("nb").alias("nb"), F.sum("ca").alias("ca"))
    )
    latest_versions = keep_last(
        products, ["id_produit_nk"], ["date_debut", "id_produit_sk"]
    )
    return (
        per_product.join(
            latest_versions.selectExpr(
                "id_produit_nk", "categorie as categorie_actuelle"
            ),
            "id_produit_nk",
        )
        .filter("categorie_vente is distinct from categorie_actuelle")
        .groupBy("annee", "categorie_vente", "categorie_actuelle")
        .agg(
            F.count("*").alias("nb_produits"),
            F.sum("nb").alias("nb_ventes"),
            total("ca").alias("ca_ttc"),
        )
    )


def bought_together(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two delivered baskets, with their frequencies and lift."""
    sales = (
        filter_delivered(facts)
        .dropna(subset=BASKET)
        .select(F.concat_ws("/", *BASKET).alias("basket"), "id_produit")
    )
    items = lookup(
        sales, get_product_natural_keys(products), "id_produit", "inner"
    ).selectExpr("basket", "id_produit_nk as item")
    return find_frequent_pairs(items).toDF(
        "produit_a", "produit_b", "nb_paniers", "nb_a", "nb_b", "lift"
    )
