"""Rebuild product history from catalogue documents and look up product versions as of a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_last
from comptoir.operators.lookup import enrich, lookup
from comptoir.operators.versions import build_version_lookup, build_versions_from_states
from comptoir.plans.cleaning.products import standardize_categories
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import get_product_natural_keys, deduplicate_sales
from comptoir.rules import DEFAULT_RULES, Rules

# Tracked catalogue attributes: a change to any of them creates a new product version.
STATE_COLUMNS = ("categorie", "sous_categorie", "prix_catalogue", "actif")


def last_of_each_day(records: DataFrame) -> DataFrame:
    """Return the last record received for each product and export date."""
    return keep_last(records, ["id_produit", "date_export"], ["id_fichier", "rang"])


def build_daily_states(records: DataFrame) -> DataFrame:
    """Return each product's standardized `STATE_COLUMNS` for every date on which it has a catalogue record."""
    states = records.select(
        "id_produit", "date_export", "id_fichier", "rang", *STATE_COLUMNS
    )
    return standardize_categories(
        last_of_each_day(states.dropna(subset=["id_produit", "date_export"]))
    )


def build_product_history(states: DataFrame) -> DataFrame:
    """Collapse daily states into SCD Type 2 versions. A product's absence from a document does not close its version."""
    return build_versions_from_states(
        states, "id_produit", "date_export", STATE_COLUMNS
    )


def with_product_version_as_of(
    sales: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each row to the product version valid on its `date`, regardless of which version `id_produit` references.

    Adds `id_produit_nk`, `id_produit_valide` and `categorie`; the last two are null if no version matches.
    Overlapping versions are resolved by latest start date, then by highest surrogate key.
    """
    version_lookup = build_version_lookup(
        products.withColumnRenamed("id_produit_sk", "id_produit_valide"),
        "id_produit_nk",
        day="date",
        period=(rules.calendar_start, rules.calendar_end),
        prefer=["date_debut", "id_produit_valide"],
        take=["id_produit_valide", "categorie"],
    )
    with_natural_keys = lookup(
        sales, get_product_natural_keys(products), "id_produit", costly=True
    )
    return enrich(with_natural_keys, version_lookup, costly=True)


def relink_sales(
    facts: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each sale with the product version valid on its date, flagged `a_corriger` if it references another."""
    sales = join_calendar(
        deduplicate_sales(facts, "id_date", "id_produit"),
        "date",
        rules=rules,
        how="left",
    )
    return with_product_version_as_of(sales.drop("id_date"), products, rules).select(
        "id_vente",
        "id_produit",
        "id_produit_valide",
        "categorie",
        F.expr("coalesce(id_produit_valide != id_produit, false)").alias("a_corriger"),
    )
