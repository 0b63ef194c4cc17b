"""Schemas for all inputs. Raw fields are strings, so that malformed values reach the cleaning rules."""

ORDER_FIELDS = (
    "id_commande",
    "id_client",
    "id_produit",
    "date_commande",
    "quantite",
    "prix_unitaire",
    "statut",
    "ville_livraison",
    "mode_paiement",
    "id_livreur",
    "date_livraison",
)

CUSTOMER_FIELDS = (
    "id_client",
    "nom",
    "prenom",
    "email",
    "date_naissance",
    "sexe",
    "ville",
    "telephone",
    "date_inscription",
    "canal_acquisition",
)

PRODUCT_FIELDS = (
    "id_produit",
    "nom",
    "categorie",
    "sous_categorie",
    "marque",
    "fournisseur",
    "prix_catalogue",
    "origine_pays",
    "date_creation",
    "actif",
)

CITY_FIELDS = (
    "code_ville",
    "nom_ville_standard",
    "province",
    "region_admin",
    "zone_geo",
    "population",
    "code_postal",
)

ALIAS_FIELDS = ("alias_ville", "ville", "portee")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_VALIDITY_COLUMNS = {"date_debut": "date", "date_fin": "date", "est_actif": "boolean"}

# Column names and data types for each input table.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "src_orders": {
        "arrivee": "bigint",
        **_string_columns(*ORDER_FIELDS),
        "emis_le": "timestamp_ntz",
    },
    "src_customers": {"num_ligne": "bigint", **_string_columns(*CUSTOMER_FIELDS)},
    "src_products": {
        "num_ligne": "bigint",
        **_string_columns(*PRODUCT_FIELDS),
        "prix_catalogue": "double",
    },
    "src_cities": {"num_ligne": "bigint", **_string_columns(*CITY_FIELDS)},
    "city_aliases": {"num_ligne": "bigint", **_string_columns(*ALIAS_FIELDS)},
    "order_files": {
        "id_fichier": "bigint",
        "depose_le": "timestamp_ntz",
        "contenu": "string",
    },
    "catalog_files": {
        "id_fichier": "bigint",
        "date_export": "date",
        "contenu": "string",
    },
    "dwh_facts": {
        "id_vente": "bigint",
        "id_date": "int",
        "id_produit": "bigint",
        "id_client": "bigint",
        "id_region": "bigint",
        "id_livreur": "bigint",
        "quantite_vendue": "int",
        "montant_ht": "decimal(12,2)",
        "montant_ttc": "decimal(12,2)",
        "cout_livraison": "decimal(8,2)",
        "delai_livraison_jours": "int",
        "remise_pct": "decimal(5,2)",
        "date_chargement": "timestamp_ntz",
        "id_statut": "int",
    },
    "dwh_products": {
        "id_produit_sk": "bigint",
        **_string_columns(
            "id_produit_nk",
            "nom_produit",
            "categorie",
            "sous_categorie",
            "marque",
            "fournisseur",
        ),
        "prix_standard": "decimal(10,2)",
        "origine_pays": "string",
        **_VALIDITY_COLUMNS,
    },
    "dwh_customers": {
        "id_client_sk": "bigint",
        **_string_columns(
            "id_client_nk",
            "nom_complet",
            "tranche_age",
            "sexe",
            "ville",
            "region_admin",
        ),
        **_string_columns("segment_client", "canal_acquisition"),
        **_VALIDITY_COLUMNS,
    },
    "dwh_drivers": {
        "id_livreur": "bigint",
        **_string_columns(
            "id_livreur_nk", "nom_livreur", "type_transport", "zone_couverture"
        ),
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and data types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
