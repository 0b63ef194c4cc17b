"""Sales filters and dimension lookups shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import UNKNOWN_CUSTOMER, Status, has_status
from comptoir.rules import Rules


def filter_delivered(facts: DataFrame) -> DataFrame:
    """Return delivered sales, which count as revenue."""
    return facts.filter(has_status(Status.DELIVERED))


def filter_delivered_with_amount(facts: DataFrame) -> DataFrame:
    """Return delivered sales with a non-null amount."""
    return filter_delivered(facts).filter("montant_ttc is not null")


def filter_shipped(facts: DataFrame) -> DataFrame:
    """Return sales that reached the customer (status delivered or returned)."""
    return facts.filter(has_status(Status.DELIVERED, Status.RETURNED))


def filter_shipped_with_delivery_time(facts: DataFrame) -> DataFrame:
    """Return shipped sales with a non-null delivery time."""
    return filter_shipped(facts).filter("delai_livraison_jours is not null")


def deduplicate_sales(facts: DataFrame, *columns: str) -> DataFrame:
    """Return `id_vente` and the given columns, one row per sale. Assumes rows sharing an ID are duplicates."""
    return facts.select("id_vente", *columns).distinct()


def is_late(rules: Rules) -> Column:
    """Return whether the delivery time exceeds `rules.late_after_days`."""
    return F.col("delai_livraison_jours") > rules.late_after_days


def select_product_attributes(products: DataFrame, *attributes: str) -> DataFrame:
    """Select product version attributes, aliasing the surrogate key to the fact table's join key."""
    return products.select(F.col("id_produit_sk").alias("id_produit"), *attributes)


def select_customer_attributes(customers: DataFrame, *attributes: str) -> DataFrame:
    """Select customer version attributes, aliasing the surrogate key to the fact table's join key."""
    return customers.select(F.col("id_client_sk").alias("id_client"), *attributes)


def get_product_natural_keys(products: DataFrame) -> DataFrame:
    """Map each product surrogate key to its natural key `id_produit_nk`, excluding null natural keys."""
    return select_product_attributes(products, "id_produit_nk").filter(
        "id_produit_nk is not null"
    )


def get_customer_natural_keys(customers: DataFrame) -> DataFrame:
    """The customer `id_client_nk` behind each version key, except the unknown member."""
    return select_customer_attributes(customers, "id_client_nk").filter(
        F.col("id_client_nk") != UNKNOWN_CUSTOMER
    )
