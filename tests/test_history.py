"""Test SCD history, corrections and time-based reports against hand-computed results on synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from comptoir.plain_sql import build_statement
from comptoir.plans.analytics.jobs import deliveries_in_transit, segment_migration
from comptoir.plans.history import jobs as history
from comptoir.plans.loading import jobs as loading
from comptoir.rules import OPEN_END
from tests.odd_rows import (
    DEFAULT_CUSTOMER,
    DEFAULT_ORDER,
    DEFAULT_PRODUCT,
    DEFAULT_SALE,
)
from tests.support import (
    assert_declared_columns,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

START, EVE = date(2020, 1, 1), date(2025, 12, 31)


def make_customer_version(surrogate_key, natural_key, start, end, segment):
    validity = {"date_debut": start, "date_fin": end, "est_actif": end == OPEN_END}
    location = {"ville": "Rabat", "region_admin": "Nord"}
    return {
        "id_client_sk": surrogate_key,
        "id_client_nk": natural_key,
        "segment_client": segment,
        **location,
        **validity,
    }


def make_sale(sale_id, date_key, customer_key, amount, delay=None):
    keys = {
        "id_vente": sale_id,
        "id_date": date_key,
        "id_client": customer_key,
        "id_produit": 1,
        "id_region": 1,
        "id_livreur": 1,
    }
    return (
        DEFAULT_SALE
        | keys
        | {"montant_ttc": Decimal(amount), "delai_livraison_jours": delay}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the test tables: customer A stays in Rabat with two versions overlapping by a day, B moves to Safi, C is new."""
    customers = [("A", "Rabat"), ("B", "Safi"), ("C", "Rabat")]
    orders = [
        {"id_client": "A", "quantite": "500"},
        {"id_client": "C", "id_produit": "P-NEW"},
        {"id_produit": "none"},
    ]
    tables = {
        "dwh_customers": [
            make_customer_version(1, "A", START, date(2023, 1, 1), "Gold"),
            make_customer_version(2, "A", date(2023, 1, 1), OPEN_END, "Gold"),
            make_customer_version(5, "B", START, OPEN_END, "Silver"),
        ],
        "dwh_products": [
            {
                "id_produit_sk": 1,
                "id_produit_nk": "P-ODD",
                "date_debut": START,
                "date_fin": date(2022, 12, 21),
            },
            {
                "id_produit_sk": 2,
                "id_produit_nk": "P-ODD",
                "date_debut": date(2023, 1, 1),
                "date_fin": OPEN_END,
            },
            {"id_produit_sk": 3, "id_produit_nk": "P-ODD"},
        ],
        "dwh_drivers": [{"id_livreur": 1, "id_livreur_nk": "L-OLD"}],
        "dwh_facts": [
            make_sale(1, 20220629, 5, 9_000),
            make_sale(2, 20220630, 1, 10_000),
            make_sale(3, 20230630, 1, 5_000, delay=4),
        ],
        "src_cities": [
            {
                "num_ligne": row_num,
                "code_ville": name[:3],
                "nom_ville_standard": name,
                "region_admin": "Nord",
            }
            for row_num, name in enumerate(["Rabat", "Safi"], 1)
        ],
        "src_customers": [
            DEFAULT_CUSTOMER
            | {
                "num_ligne": row_num,
                "id_client": customer_id,
                "email": f"{customer_id}@shop.example",
                "ville": city,
            }
            for row_num, (customer_id, city) in enumerate(customers)
        ],
        "src_products": [
            DEFAULT_PRODUCT | {"num_ligne": 1},
            DEFAULT_PRODUCT | {"num_ligne": 2, "id_produit": "P-NEW"},
        ],
        "src_orders": [
            DEFAULT_ORDER | {"arrivee": n, "id_commande": f"O{n}"} | overrides
            for n, overrides in enumerate(orders)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("history"), tables)


def test_scd2_merge_versions_city_changes_and_overwrites_segment_in_all_versions(
    spark, folder
):
    merged = history.scd2_customer_merge(spark, folder)
    assert collect_sorted_rows(
        merged.select(
            "id_client_sk", "id_client_nk", "ville", "segment_client", "date_fin"
        )
    ) == [
        (1, "A", "Rabat", "Silver", date(2023, 1, 1)),
        (2, "A", "Rabat", "Silver", OPEN_END),
        (5, "B", "Rabat", "Bronze", EVE),
        (6, "B", "Safi", "Bronze", OPEN_END),
        (7, "C", "Rabat", "Bronze", OPEN_END),
    ]


def test_scd1_segment_revenue_includes_cutoff_date_and_all_versions(spark, folder):
    assert collect_sorted_rows(history.scd1_segment_overwrite(spark, folder)) == [
        (1, "A", 15_000, "Gold", False),
        (2, "A", 15_000, "Gold", False),
        (5, "B", 0, "Bronze", True),
    ]


def test_scd2_audit_reports_overlaps_and_gaps(spark, folder):
    assert collect_sorted_rows(history.scd2_interval_audit(spark, folder)) == [
        ("dwh_customers", 2, "A", "chevauchement", 1),
        ("dwh_products", 2, "P-ODD", "trou", 10),
        ("dwh_products", 3, "P-ODD", "date_nulle", None),
    ]


def test_segment_migration_uses_rolling_four_quarter_revenue(spark, folder):
    assert collect_sorted_rows(segment_migration(spark, folder)) == [
        (2022, 2, "Nouveau", "Silver", 2),
        (2022, 3, "Silver", "Silver", 2),
        (2022, 4, "Silver", "Silver", 2),
        (2023, 1, "Silver", "Silver", 2),
        (2023, 2, "Silver", "Bronze", 1),
        (2023, 2, "Silver", "Silver", 1),
    ]


def test_delivery_is_overdue_on_fourth_day(spark, folder):
    days = [date(2023, 6, 30), date(2023, 7, 1), date(2023, 7, 2), date(2023, 7, 3)]
    expected = [
        ("Rabat", day, 1, overdue, 5_000) for day, overdue in zip(days, [0, 0, 0, 1])
    ]
    assert collect_sorted_rows(deliveries_in_transit(spark, folder)) == expected


def test_corrected_sales_match_latest_order_versions(spark, data_dir):
    corrections = loading.fact_order_corrections(spark, data_dir("sf0.001"))
    assert_declared_columns(corrections, "fact_order_corrections")
    rows = collect_sorted_rows(corrections)
    assert {row[1] for row in rows} >= {"inchangee", "remplacee", "supprimee"}
    with connect_duckdb(data_dir("sf0.001")) as connection:
        expected = (
            connection.sql(build_statement("fact_incremental_append"))
            .select("* exclude (id_vente)")
            .fetchall()
        )
    assert_same_rows(
        [(row[0], *row[3:]) for row in rows if row[1] != "supprimee"], expected
    )
