"""Cleaning jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans.cleaning import audits, cities, customers, orders, products
from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.sources.tables import Tables
from comptoir.storage.scratch import materialize
from comptoir.storage.warehouse import Warehouse

REJECTED_ORDERS_TABLE = "quarantaine_commandes"


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, parse, validate and standardise orders, adding amounts excluding and including tax."""
    tables = Tables(spark, data_dir)
    return orders.clean_orders(
        tables["src_orders"], tables["src_cities"], tables["city_aliases"]
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by e-mail, standardise gender, add the age band and set invalid values to null."""
    return customers.clean_customers(Tables(spark, data_dir)["src_customers"])


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise product categories, parse the active flag and impute missing prices with a median."""
    return products.clean_products(Tables(spark, data_dir)["src_products"])


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order and delivery dates of each raw row and count the unparseable ones."""
    return orders.parsed_dates(Tables(spark, data_dir)["src_orders"])


def city_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every city spelling in orders and customers with the standard name it maps to."""
    tables = Tables(spark, data_dir)
    return cities.count_city_spellings(
        tables["src_orders"],
        tables["src_customers"],
        tables["src_cities"],
        tables["city_aliases"],
    )


def build_segmented_customers(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned customers with their recent revenue and segment."""
    valid_orders = orders.get_valid_orders(tables["src_orders"], rules)
    sales = materialize(
        valid_orders.select("id_client", "date_commande", "statut", "montant_ttc")
    )
    return customers.with_segments(
        customers.clean_customers(tables["src_customers"], rules), sales, rules
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as Gold, Silver or Bronze by delivered revenue over the last twelve months."""
    return build_segmented_customers(Tables(spark, data_dir)).select(
        "num_ligne", "id_client", "ca_12m", "segment_client"
    )


def rejected_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine every order row that cleaning removes, with the first rule that it fails."""
    with (warehouse or Warehouse.temporary(spark)).release() as release:
        release.replace(
            REJECTED_ORDERS_TABLE,
            orders.get_rejected_orders(Tables(spark, data_dir)["src_orders"]),
        )
    return release.read(REJECTED_ORDERS_TABLE).select(
        "arrivee", "id_commande", "regle", "valeur", "derniere_arrivee"
    )


def order_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, affected and remaining row counts for each order rule."""
    tables = Tables(spark, data_dir)
    raw = tables["src_orders"]
    validated = orders.standardise_and_validate_orders(orders.last_copies(raw))
    return audits.order_rule_audit(
        raw,
        orders.standardize_delivery_city(
            validated, tables["src_cities"], tables["city_aliases"]
        ),
    )


def customer_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of each customer rule and the distribution of customers across segments."""
    tables = Tables(spark, data_dir)
    return audits.customer_rule_audit(
        tables["src_customers"], build_segmented_customers(tables)
    )


def product_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category spellings before and after cleaning, inactive products, and how prices were imputed."""
    raw = Tables(spark, data_dir)["src_products"]
    return audits.product_rule_audit(raw, products.with_price_medians(raw))
