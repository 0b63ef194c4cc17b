"""Builders for all dimensions except the calendar. Surrogate keys are consecutive and deterministic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.codes import (
    UNKNOWN,
    UNKNOWN_CITY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_CUSTOMER_KEY,
    UNKNOWN_DRIVER,
    Status,
)
from comptoir.functions.text import choose_by_hash, strip, title_case
from comptoir.operators.dedup import keep_last, compute_group_modes
from comptoir.operators.frames import create_literal_df
from comptoir.operators.lookup import lookup
from comptoir.operators.ordering import number_rows
from comptoir.plans.cleaning.cities import (
    CUSTOMERS_SCOPE,
    build_city_spellings,
    harmonise_city,
)
from comptoir.plans.cleaning.customers import sign_up_order
from comptoir.plans.star.layout import SCHEMAS, STATUSES
from comptoir.rules import DEFAULT_RULES, OPEN_END, Rules

# Order status dimension rows: key, code, label, category, terminal flag and positive flag.
STATUS_MEMBERS = (
    (Status.DELIVERED, "livré", "Commande livrée avec succès", "Complété", True, True),
    (Status.CANCELLED, "annulé", "Commande annulée", "Annulation", True, False),
    (Status.RETURNED, "retourné", "Retour client", "Retour", True, False),
    (Status.IN_PROGRESS, "en_cours", "En cours de livraison", "Actif", False, True),
    (Status.UNKNOWN, "inconnu", "Statut non renseigné", "Inconnu", False, False),
)

# Delivery vehicle types.
VEHICLES = ("Moto", "Voiture", "Camionnette", "Vélo")

COUNTRY = "Maroc"


def _open_version_columns(rules: Rules, is_active: Column) -> list[Column]:
    return [
        F.lit(rules.run_date).alias("date_debut"),
        F.lit(OPEN_END).alias("date_fin"),
        is_active.alias("est_actif"),
    ]


def dim_status(spark: SparkSession) -> DataFrame:
    """Build the order status dimension."""
    return create_literal_df(spark, STATUS_MEMBERS, SCHEMAS[STATUSES])


def build_region_members(cities: DataFrame) -> DataFrame:
    """Select the region dimension attributes, with the city's `num_ligne` instead of a surrogate key."""
    return cities.select(
        "num_ligne",
        F.col("nom_ville_standard").alias("ville"),
        *[
            F.nullif(name, F.lit("")).alias(name)
            for name in ("province", "region_admin", "zone_geo")
        ],
        F.lit(COUNTRY).alias("pays"),
    )


def dim_region(cities: DataFrame) -> DataFrame:
    """Build the region dimension with one row per official city, assigning surrogate keys in source order."""
    return number_rows(build_region_members(cities), ["num_ligne"], "id_region").drop(
        "num_ligne"
    )


def build_product_members(
    products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert cleaned products to SCD2 rows effective from the run date, with `num_ligne` but no surrogate key."""
    return products.select(
        "num_ligne",
        F.col("id_produit").alias("id_produit_nk"),
        F.col("nom").alias("nom_produit"),
        "categorie",
        "sous_categorie",
        "marque",
        "fournisseur",
        F.col("prix_catalogue").alias("prix_standard"),
        "origine_pays",
        *_open_version_columns(rules, F.col("actif")),
    )


def dim_product(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one open SCD2 row per cleaned product, assigning surrogate keys in catalogue order."""
    return number_rows(
        build_product_members(products, rules), ["num_ligne"], "id_produit_sk"
    ).drop("num_ligne")


def build_customer_members(
    customers: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Convert segmented customers to SCD2 rows effective from the run date, with sign-up order but no surrogate key."""
    return _with_title_case_name(
        _build_base_customer_members(customers, cities, aliases, rules)
    )


def _with_title_case_name(members: DataFrame) -> DataFrame:
    return members.withColumn("nom_complet", title_case("nom_complet"))


def _build_base_customer_members(
    customers: DataFrame, cities: DataFrame, aliases: DataFrame, rules: Rules
) -> DataFrame:
    harmonised_customers = harmonise_city(
        customers, "ville", build_city_spellings(cities, aliases, CUSTOMERS_SCOPE)
    )
    regions = keep_last(build_region_members(cities), ["ville"], ["num_ligne"]).select(
        "ville", "region_admin"
    )
    return lookup(harmonised_customers, regions, "ville").select(
        "date_inscription",
        "num_ligne",
        F.col("id_client").alias("id_client_nk"),
        strip(F.concat_ws(" ", "prenom", "nom")).alias("nom_complet"),
        "tranche_age",
        "sexe",
        "ville",
        F.coalesce("region_admin", F.lit(UNKNOWN_CITY)).alias("region_admin"),
        "segment_client",
        "canal_acquisition",
        *_open_version_columns(rules, F.lit(True)),
    )


def dim_customer(
    customers: DataFrame,
    cities: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one open SCD2 row per segmented customer, keyed in sign-up order, plus an unknown member for unmatched sales."""
    members = number_rows(
        _build_base_customer_members(customers, cities, aliases, rules),
        sign_up_order(),
        "id_client_sk",
    )
    # `number_rows` evaluates its input twice, so apply the expensive title casing afterwards.
    dimension = _with_title_case_name(members).drop("date_inscription", "num_ligne")
    unknown_member = {
        "id_client_sk": UNKNOWN_CUSTOMER_KEY,
        "id_client_nk": UNKNOWN_CUSTOMER,
        "nom_complet": "Client Inconnu",
        "tranche_age": UNKNOWN,
        "ville": UNKNOWN_CITY,
        "region_admin": UNKNOWN_CITY,
        "segment_client": "Bronze",
        "date_debut": rules.calendar_start,
        "date_fin": OPEN_END,
        "est_actif": True,
    }
    unknown_row = [unknown_member.get(name) for name in dimension.columns]
    return dimension.unionByName(
        create_literal_df(dimension.sparkSession, [unknown_row], dimension.schema)
    )


def dim_driver(orders: DataFrame) -> DataFrame:
    """Build the driver dimension from cleaned orders: one row per driver, with their most frequent delivery city.

    No source provides the vehicle type, so `type_transport` is a placeholder derived from the driver ID.
    """
    zones = compute_group_modes(
        orders, ["id_livreur"], "ville_livraison"
    ).withColumnRenamed("id_livreur", "id_livreur_nk")

    def default_if_unknown(value: Column, default: str) -> Column:
        return F.when(F.col("id_livreur_nk") == UNKNOWN_DRIVER, default).otherwise(
            value
        )

    return number_rows(zones, ["id_livreur_nk"], "id_livreur").select(
        "id_livreur",
        "id_livreur_nk",
        default_if_unknown(
            F.concat(F.lit("Livreur "), "id_livreur_nk"), "Livreur Inconnu"
        ).alias("nom_livreur"),
        default_if_unknown(choose_by_hash("id_livreur_nk", VEHICLES), "Inconnu").alias(
            "type_transport"
        ),
        default_if_unknown(F.col("ville_livraison"), "Inconnue").alias(
            "zone_couverture"
        ),
    )
