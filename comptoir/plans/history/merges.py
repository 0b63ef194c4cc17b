"""Merge incoming members into the stored dimensions. An interrupted merge leaves the dimension unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import UNKNOWN_CUSTOMER, segment
from comptoir.functions.numbers import total_or_zero
from comptoir.operators.lookup import Lookup, enrich
from comptoir.operators.ordering import number_rows
from comptoir.operators.versions import get_max_key, merge_versions
from comptoir.plans.cleaning.customers import is_recent, sign_up_order
from comptoir.plans.star import layout
from comptoir.plans.star.calendar import join_calendar
from comptoir.plans.star.sales import filter_delivered, get_customer_natural_keys
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Warehouse

# SCD Type 2 attributes: a change to any of them creates a new product version.
TRACKED_PRODUCT_COLUMNS = (
    "nom_produit",
    "categorie",
    "sous_categorie",
    "marque",
    "fournisseur",
    "prix_standard",
    "origine_pays",
    "est_actif",
)


def build_merged_products(
    target: DataFrame, source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the product dimension after an SCD Type 2 merge that closes changed versions and inserts new ones."""
    return merge_versions(
        target,
        source,
        key="id_produit_sk",
        natural_key="id_produit_nk",
        order=["num_ligne"],
        effective=rules.run_date,
        tracked=TRACKED_PRODUCT_COLUMNS,
    )


def build_merged_customers(
    target: DataFrame, source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the customer dimension with a new version for each new or relocated customer.

    Segment analysis uses current segments, so the segment is overwritten in all versions (SCD Type 1).
    """
    return merge_versions(
        target,
        source.filter(~F.col("id_client_nk").isin("", UNKNOWN_CUSTOMER)),
        key="id_client_sk",
        natural_key="id_client_nk",
        order=sign_up_order(),
        effective=rules.run_date,
        tracked=["ville", "region_admin"],
        overwritten=["segment_client"],
    )


def build_merged_drivers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the driver dimension with new drivers from `source` appended under new surrogate keys."""
    new_drivers = source.withColumnRenamed("id_livreur", "place").join(
        target, "id_livreur_nk", "anti"
    )
    numbered = number_rows(
        new_drivers, ["place"], "id_livreur", after=get_max_key(target, "id_livreur")
    )
    return target.unionByName(numbered.drop("place"))


def merge_products(
    warehouse: Warehouse, source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the result of `build_merged_products` and return the stored dimension."""
    with warehouse.release() as release:
        release.replace(
            layout.PRODUCTS,
            build_merged_products(release.read(layout.PRODUCTS), source, rules),
        )
    return release.read(layout.PRODUCTS)


def merge_customers(
    warehouse: Warehouse, source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the result of `build_merged_customers` and return the stored dimension."""
    with warehouse.release() as release:
        release.replace(
            layout.CUSTOMERS,
            build_merged_customers(release.read(layout.CUSTOMERS), source, rules),
        )
    return release.read(layout.CUSTOMERS)


def recompute_segments(
    customers: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute customer segments from stored sales, adding the revenue `ca_12m` and the change flag `a_change`."""
    sales = join_calendar(facts, "date", rules=rules)
    recent_sales = filter_delivered(sales).filter(is_recent(sales, "date", rules))
    version_revenue = recent_sales.groupBy("id_client").agg(
        F.sum("montant_ttc").alias("ca")
    )
    natural_keys = get_customer_natural_keys(customers)
    revenue = (
        version_revenue.join(natural_keys, "id_client")
        .groupBy("id_client_nk")
        .agg(F.sum("ca").alias("ca_12m"))
    )
    new_segment = segment(total_or_zero("ca_12m"), rules)
    return enrich(
        customers, Lookup(revenue, "id_client_nk", no_larger_than=natural_keys)
    ).withColumns(
        {
            "ca_12m": total_or_zero("ca_12m"),
            "segment_client": new_segment,
            "a_change": ~new_segment.eqNullSafe(F.col("segment_client")),
        }
    )


def overwrite_segments(
    warehouse: Warehouse, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite every stored customer's segment (SCD Type 1) and return the result of `recompute_segments`."""
    with warehouse.release() as release:
        customers = release.read(layout.CUSTOMERS)
        updated = materialize(recompute_segments(customers, facts, rules))
        release.replace(layout.CUSTOMERS, updated.select(*customers.columns))
    return updated
