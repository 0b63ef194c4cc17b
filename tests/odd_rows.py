"""Edge-case rows for every rule. All data, including the malformed files, is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from comptoir.rules import OPEN_END
from comptoir.sources.schemas import ORDER_FIELDS, TABLE_COLUMNS
from tests.support import write_tables

# First key of the edge-case rows: exceeds the 32-bit range and every key in the test tables.
FIRST_KEY = 10**15

HEADER = ",".join(ORDER_FIELDS)

DEFAULT_ORDER = {
    "id_client": "C-ODD",
    "id_produit": "P-ODD",
    "date_commande": "2025-03-10",
    "quantite": "2",
    "prix_unitaire": "10.00",
    "statut": "livré",
    "ville_livraison": "ÉTÉVILLE",
    "mode_paiement": "carte",
    "id_livreur": "L-ODD",
    "date_livraison": "2025-03-12",
    "emis_le": datetime(2025, 3, 30, 2, 30),
}
DEFAULT_CUSTOMER = {
    "nom": "d'ève",
    "prenom": "jean-loup",
    "date_naissance": "1990-05-05",
    "date_inscription": "2024-01-01",
}
DEFAULT_PRODUCT = {
    "id_produit": "P-ODD",
    "nom": "Toupie",
    "categorie": "jeux d'éveil",
    "sous_categorie": "3d",
    "actif": "true",
}
DEFAULT_SALE = {
    "id_date": 20230310,
    "id_produit": FIRST_KEY,
    "id_client": FIRST_KEY,
    "id_region": FIRST_KEY,
    "id_livreur": FIRST_KEY,
    "quantite_vendue": 1,
    "montant_ht": Decimal("100.00"),
    "montant_ttc": Decimal("120.00"),
    "delai_livraison_jours": 4,
    "id_statut": 1,
}


def _scd_version(start: date | None, end: date | None, **attributes: object) -> dict:
    return {"date_debut": start, "date_fin": end, "est_actif": True, **attributes}


_ORDER_OVERRIDES = [
    {"id_commande": "lost"},
    {"id_commande": "lost", "prix_unitaire": "0"},
    {"id_commande": None},
    {"id_commande": "", "statut": "\xa0DONE\t"},
    {
        "id_commande": "day first",
        "date_commande": "13/02/2024",
        "date_livraison": "FEBRUARY 9, 2024",
    },
    {"id_commande": "no such day", "date_commande": "2025-02-30"},
    {
        "id_commande": "with time",
        "date_commande": "2025-12-31 23:59:59",
        "date_livraison": "2026-01-01 25:00:00",
    },
    {"id_commande": "too early", "date_commande": "31 dec 2019"},
    {
        "id_commande": "half cent",
        "quantite": "0.125",
        "prix_unitaire": "0.04",
        "id_livreur": " ",
    },
    {
        "id_commande": "largest",
        "quantite": "9999999.9999",
        "prix_unitaire": "+9999999.9999",
        "emis_le": None,
    },
    {"id_commande": "too long", "quantite": "10000000"},
    {"id_commande": "exponent", "prix_unitaire": "1e3"},
    {
        "id_commande": "unknown member",
        "id_client": "UNKNOWN",
        "ville_livraison": "ailleurs",
        "id_livreur": None,
    },
    {
        "id_commande": "plain letters",
        "ville_livraison": "\u2003eteville\n",
        "statut": "Livré",
    },
]

_CUSTOMER_OVERRIDES = [
    {"id_client": "C-OLD", "email": " Same@Odd.example", "telephone": "12 34 56 78 90"},
    {
        "id_client": "C-ODD",
        "email": "same@odd.example",
        "date_inscription": "hier",
        "ville": "étéville",
    },
    {
        "id_client": "C-ODD",
        "email": "newline@odd.example\n",
        "nom": "D'EVES",
        "telephone": "1234567890",
    },
    {
        "id_client": "C-16",
        "email": "a@odd.example",
        "date_naissance": "2010-01-05",
        "ville": "eteville",
    },
    {
        "id_client": "C-15",
        "email": "b@odd.example",
        "date_naissance": "2010-01-06",
        "sexe": " H ",
    },
    {
        "id_client": None,
        "email": "c@odd.example",
        "nom": '"a",\r\n\\b\\',
        "prenom": "NA",
        "telephone": "1111111111",
    },
]

_PRODUCT_OVERRIDES = [
    {"prix_catalogue": 1.005},
    {"prix_catalogue": 1.02, "categorie": "JEUX D'ÉVEIL\xa0"},
    {"prix_catalogue": float("nan"), "id_produit": None},
    {"prix_catalogue": 1e8, "sous_categorie": None, "id_produit": ""},
    {
        "prix_catalogue": float("inf"),
        "sous_categorie": "seule",
        "categorie": None,
        "actif": "oui",
    },
]

_SALE_OVERRIDES = [
    {},
    {"id_date": 20210615},
    {"id_date": 20230229},
    {"id_date": 2**31 - 1},
    {
        "id_date": 20251229,
        "delai_livraison_jours": 2**31 - 1,
        "id_statut": 3,
        "id_livreur": None,
    },
    {"id_statut": -1},
    {"montant_ht": Decimal("9999999999.99"), "montant_ttc": Decimal("0.01")},
    {"montant_ttc": Decimal("120.02"), "delai_livraison_jours": -2},
    {"montant_ttc": Decimal("120.03"), "date_chargement": datetime(2023, 10, 1)},
    {"montant_ttc": None, "quantite_vendue": None, "id_date": 20200101},
    dict.fromkeys(DEFAULT_SALE),
]

EDGE_CASE_ROWS = {
    "src_orders": [DEFAULT_ORDER | overrides for overrides in _ORDER_OVERRIDES],
    "src_customers": [DEFAULT_CUSTOMER | overrides for overrides in _CUSTOMER_OVERRIDES]
    + [{}],
    "src_products": [DEFAULT_PRODUCT | overrides for overrides in _PRODUCT_OVERRIDES]
    + [{}],
    "src_cities": [
        {"code_ville": " ETE ", "nom_ville_standard": "Étéville", "region_admin": ""}
    ],
    "city_aliases": [
        {"alias_ville": "ailleurs", "ville": "Hors Liste", "portee": "commandes"}
    ],
    "order_files": [
        {"depose_le": datetime(2024, 6, 1), "contenu": content}
        for content in (
            f'\ufeff{HEADER}\r\n\r\nF1,,,20240310,1,5,OK,"a,""b""\r\nc\\"\n \nF2,,,,,,,,,,,\n""\nF3,NA',
            f"{HEADER},extra\nF4,,,20240310,1,5\n",
            HEADER,
            "",
            None,
        )
    ],
    "catalog_files": [
        {"date_export": date(2024, 1, day), "contenu": content}
        for day, content in (
            (
                9,
                '{"produits": [7, null, {"id_produit": "P-ODD", "prix_catalogue": 1e3, "actif": " TRUE"}, {}]}',
            ),
            (
                1,
                '{"produits": [{"id_produit": "P-ODD", "prix_catalogue": "1000", "actif": true}]}',
            ),
            (
                5,
                '{"produits": [{"id_produit": "P-ODD", "prix_catalogue": "1e3", "actif": 1}]}',
            ),
            (
                6,
                '{"produits": [{"prix_catalogue": [1]}, {"prix_catalogue": true}, {"prix_catalogue": -0.125}]}',
            ),
            (7, '{"produits": [{"id_produit": "P-ODD"}]} and more'),
            (7, '{"produits": {"id_produit": "P-ODD"}}'),
            (7, '[{"produits": [{"id_produit": "P-ODD"}]}]'),
            (7, '{"produits": [{"id_produit": "P-ODD"}], "cut": '),
        )
    ],
    "dwh_facts": [DEFAULT_SALE | overrides for overrides in _SALE_OVERRIDES]
    + [DEFAULT_SALE | {"id_vente": FIRST_KEY}] * 2,
    "dwh_products": [
        _scd_version(
            date(2020, 1, 1), OPEN_END, id_produit_nk="P-ODD", categorie="Jouets"
        ),
        _scd_version(
            date(2021, 1, 1), date(2021, 12, 31), id_produit_nk="P-ODD", categorie=None
        ),
        _scd_version(
            date(2023, 3, 10),
            date(2023, 3, 9),
            id_produit_nk="P-ODD",
            categorie="Inverse",
        ),
        _scd_version(None, OPEN_END, id_produit_nk="P-ODD", categorie="Sans Début"),
        {},
    ],
    "dwh_customers": [
        _scd_version(
            date(2020, 1, 1),
            date(2020, 1, 1),
            id_client_nk="C-ODD",
            segment_client="gold",
        ),
        _scd_version(
            date(2020, 1, 3), OPEN_END, id_client_nk="C-ODD", sexe="\U0001f600"
        ),
        {},
    ],
    "dwh_drivers": [{"id_livreur_nk": "L-ODD"}, {}],
}


def write_tables_with_edge_cases(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in `data_dir` to `output_dir` with `EDGE_CASE_ROWS` appended."""
    tables = {}
    for name, columns in TABLE_COLUMNS.items():
        edge_rows = [
            {next(iter(columns)): key} | row
            for key, row in enumerate(EDGE_CASE_ROWS[name], FIRST_KEY)
        ]
        tables[name] = (
            pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() + edge_rows
        )
    return write_tables(output_dir, tables)
