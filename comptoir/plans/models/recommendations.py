"""Recommendations of products that a customer has not yet purchased.

A product's score is proportional to the probability that the customer's next purchase is in its
sub-category, multiplied by the product's share of purchases in that sub-category. The first factor is
the customer's sub-category distribution, smoothed towards the global distribution.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_last
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.operators.ordering import number_rows
from comptoir.plans.star.calendar import day_code, join_calendar
from comptoir.plans.star.sales import (
    filter_delivered,
    get_customer_natural_keys,
    get_product_natural_keys,
)
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

# Smoothing strength: the global sub-category distribution counts as this many of the customer's purchases.
PRIOR_PURCHASES = 15

# Each purchase fans out to several candidates, so limit each scoring task to this many bytes of stored sales.
SALES_BYTES_PER_TASK = 2**20

_GLOBAL_SCOPE = "*"
_RANKS_PER_CHUNK = 4_096


def get_purchases_before(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct (`id_client_nk`, `id_produit_nk`) pairs with a delivered sale before `day`."""
    sales = join_calendar(
        filter_delivered(facts).filter(F.col("id_date") < day_code(day)), rules=rules
    )
    with_natural_keys = enrich(
        sales.select("id_client", "id_produit", "id_date"),
        Lookup(get_customer_natural_keys(customers), "id_client", "inner"),
        Lookup(get_product_natural_keys(products), "id_produit", "inner"),
    )
    return with_natural_keys.select("id_client_nk", "id_produit_nk").distinct()


def recommend(purchases: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Return each customer's `top` highest-scoring unpurchased products, with `rang` and `score`.

    Avoids a customer-product cross join by ranking products by buyer count within each scope (the `shelf`
    column): one per sub-category, plus a global one. If a customer has purchased n products in a scope, their
    best candidates are within its first `top` + n ranks, so pruning the rest still gives the exact result.
    """
    latest_products = keep_last(products, ["id_produit_nk"], ["id_produit_sk"])
    product_scopes = latest_products.selectExpr(
        "id_produit_nk", "to_json(array(categorie, sous_categorie)) as shelf"
    )
    purchased = materialize(
        lookup(purchases, product_scopes, "id_produit_nk", costly=True)
    )
    scoped_purchases = purchased.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_SCOPE)))
    )

    popularity = scoped_purchases.groupBy("shelf", "id_produit_nk").agg(
        F.count("*").alias("buyers")
    )
    product_ranks = number_rows(
        popularity, ["shelf", F.desc("buyers"), "id_produit_nk"], "place"
    )
    scope_stats = product_ranks.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("buyers").alias("purchases"),
    )

    purchase_counts = scoped_purchases.groupBy("id_client_nk", "shelf").agg(
        F.count("*").alias("owns")
    )
    affinity = F.when(F.col("shelf") == _GLOBAL_SCOPE, 0).otherwise(
        F.col("owns") / F.col("purchases")
    )
    rank_ranges = lookup(purchase_counts, scope_stats, "shelf", "inner").select(
        "id_client_nk",
        (affinity + PRIOR_PURCHASES / max(purchased.count(), 1)).alias("taste"),
        "first_place",
        F.expr(f"least(last_place, first_place + owns + {top} - 1)").alias(
            "last_place"
        ),
    )
    candidates = lookup(
        _explode_rank_ranges(rank_ranges),
        product_ranks.drop("shelf"),
        "place",
        "inner",
        costly=True,
    )
    scored = (
        candidates.join(purchased, ["id_client_nk", "id_produit_nk"], "anti")
        .groupBy("id_client_nk", "id_produit_nk")
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
    )
    rank_window = Window.partitionBy("id_client_nk").orderBy(
        F.desc("score"), "id_produit_nk"
    )
    ranked = scored.select(
        "id_client_nk",
        F.row_number().over(rank_window).alias("rang"),
        "id_produit_nk",
        "score",
    )
    return ranked.filter(F.col("rang") <= top)


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Explode each rank range into one row per `place`.

    Ranges are chunked and repartitioned first to avoid skew: the guest account has purchased nearly every product.
    """
    chunk_starts = F.sequence("first_place", "last_place", F.lit(_RANKS_PER_CHUNK))
    chunks = rank_ranges.withColumn("first_place", F.explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rank_ranges.sparkSession), "id_client_nk", "first_place"
    )
    chunk_end = f"least(last_place, first_place + {_RANKS_PER_CHUNK} - 1)"
    return repartitioned.selectExpr(
        "id_client_nk", "taste", f"explode(sequence(first_place, {chunk_end})) as place"
    )
