"""Source data anomalies that cleaning misses or masks and that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import DELIVERED, IN_PROGRESS, UNKNOWN_CITY
from comptoir.functions.numbers import total_or_zero
from comptoir.functions.text import normalise_text, concat_true_condition_names, strip
from comptoir.operators.dedup import keep_first, find_duplicate_keys
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.operators.quantiles import compute_group_medians
from comptoir.operators.similarity import near_matches
from comptoir.plans.cleaning.orders import select_raw_fields, first_failed_rule_from_raw
from comptoir.plans.cleaning.products import get_latest_products
from comptoir.sources.schemas import ORDER_FIELDS
from comptoir.storage.scratch import materialize


def find_resubmission_changes(raw_orders: DataFrame) -> DataFrame:
    """Count each resubmitted order's total and distinct versions, and list the columns changed from first to last.

    `est_perdue` flags orders dropped by cleaning because the latest version is invalid though an earlier one was valid.
    """
    rows = select_raw_fields(raw_orders)
    duplicates = lookup(
        rows,
        find_duplicate_keys(rows, ["id_commande"]).select("id_commande"),
        "id_commande",
        "semi",
    )
    distinct_versions = duplicates.groupBy(*ORDER_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("arrivee").alias("premiere"),
        F.max("arrivee").alias("derniere"),
    )
    validated = distinct_versions.withColumn(
        "valide", first_failed_rule_from_raw().isNull()
    )
    orders = validated.groupBy("id_commande").agg(
        F.sum("copies").alias("nb_copies"),
        F.count("*").alias("nb_variantes"),
        F.min("premiere").alias("premiere_arrivee"),
        F.max("derniere").alias("derniere_arrivee"),
        F.min_by(F.struct(*ORDER_FIELDS), "premiere").alias("debut"),
        F.max_by(F.struct(*ORDER_FIELDS, "valide"), "derniere").alias("fin"),
        F.bool_or("valide").alias("a_ete_valide"),
    )
    changed_cols = concat_true_condition_names(
        {field: F.expr(f"debut.{field} != fin.{field}") for field in ORDER_FIELDS}
    )
    return orders.withColumns(
        {
            "colonnes_modifiees": changed_cols,
            "est_perdue": F.expr("a_ete_valide and not fin.valide"),
        }
    ).drop("debut", "fin", "a_ete_valide")


def suggest_city_matches(city_spellings: DataFrame, cities: DataFrame) -> DataFrame:
    """Suggest the closest reference city for each unmapped spelling, if any is within an edit distance of two."""
    is_unmapped = (F.col("ville") == UNKNOWN_CITY) & (F.col("saisie") != "")
    unmapped = materialize(city_spellings.filter(is_unmapped).drop("ville"))
    city_names = cities.select(
        normalise_text("nom_ville_standard").alias("nom"),
        strip("nom_ville_standard").alias("ville_proposee"),
        "num_ligne",
    )
    candidates = near_matches(
        unmapped.select("saisie").distinct(), city_names, "saisie", "nom"
    )
    best_matches = keep_first(candidates, ["saisie"], ["distance", "num_ligne"])
    return unmapped.join(best_matches, "saisie", "left").select(
        *unmapped.columns, "ville_proposee", "distance"
    )


def find_inactive_products_with_orders(
    raw_products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return inactive products that have cleaned orders, with order statistics including the in-progress count."""
    order_stats = orders.groupBy("id_produit").agg(
        F.count("*").alias("nb_commandes"),
        F.count_if(F.col("statut") == IN_PROGRESS).alias("nb_en_cours"),
        total_or_zero(
            F.sum(F.when(F.col("statut") == DELIVERED, F.col("montant_ttc")))
        ).alias("ca_livre"),
        F.max("date_commande").alias("derniere_commande"),
    )
    inactive = (
        get_latest_products(raw_products)
        .filter("not actif")
        .select("id_produit", "nom", "categorie")
    )
    return inactive.join(order_stats, "id_produit")


def find_price_outliers(
    orders: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Return cleaned orders whose unit price is more than `factor` times above or below the product's median."""
    prices = materialize(
        orders.filter("id_produit != ''").select(
            "id_commande", "id_produit", "prix_unitaire"
        )
    )
    medians = compute_group_medians(prices, ["id_produit"], "prix_unitaire").filter(
        F.col("nb_values") >= min_orders
    )
    price = F.col("prix_unitaire")
    median = F.col("median")
    is_outlier = (price > median * factor) | (price * factor < median)
    outliers = enrich(
        prices,
        Lookup(medians, "id_produit", "inner", is_outlier, no_larger_than=prices),
    )
    return outliers.select(
        *prices.columns,
        median.cast("double").alias("prix_median"),
        (price.cast("double") / median.cast("double")).alias("rapport"),
    )
