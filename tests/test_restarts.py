"""Test interrupted and restarted full loads on a small synthetic retail dataset."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from comptoir.operators.ordering import number_rows
from comptoir.plans.loading.jobs import load_audit_history
from comptoir.plans.quality.constraints import count_all_violations
from comptoir.plans.quality.jobs import warehouse_constraint_check
from tests.odd_rows import (
    DEFAULT_CUSTOMER,
    EDGE_CASE_ROWS,
    DEFAULT_ORDER,
    DEFAULT_PRODUCT,
)
from tests.support import assert_declared_columns, collect_sorted_rows, write_tables

ORDERS = [
    {"id_client": "UNKNOWN", "emis_le": None},
    {"id_client": "nobody", "quantite": "0.5"},
    {"id_produit": "unlisted"},
    {"date_commande": "2015-01-01"},
    {"prix_unitaire": "0"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "src_orders": [
            DEFAULT_ORDER | {"arrivee": n, "id_commande": f"O{n}"} | overrides
            for n, overrides in enumerate(ORDERS)
        ],
        "src_customers": [
            DEFAULT_CUSTOMER | {"num_ligne": 1, "id_client": "UNKNOWN", "sexe": "f"}
        ],
        "src_products": [DEFAULT_PRODUCT | {"num_ligne": 1}],
        "src_cities": [EDGE_CASE_ROWS["src_cities"][0] | {"num_ligne": 1}],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


def raise_interrupted(*_):
    raise InterruptedError


def test_each_load_records_audit_counts(spark, folder):
    audit_df = load_audit_history(spark, folder)
    assert_declared_columns(audit_df, "load_audit_history")
    counts = {row[:3]: row[3] for row in collect_sorted_rows(audit_df)}
    expected = {
        ("commandes", "lignes_lues"): [1, 5],
        ("commandes", "prix"): [0, 1],
        ("commandes", "lignes_gardees"): [1, 4],
        ("clients", "email_invalide"): [1, 1],
        ("produits", "prix_restes_nuls"): [1, 1],
        ("ventes", "hors_calendrier"): [0, 1],
        ("ventes", "produit_inconnu"): [0, 1],
        ("ventes", "client_inconnu"): [0, 1],
        ("tables", "fait_ventes"): [1, 2],
    }
    assert len(counts) == audit_df.count() == 2 * 44
    assert {
        metric: [counts[(load_id, *metric)] for load_id in (1, 2)]
        for metric in expected
    } == expected
