"""Test full loads, incremental loads and merges into a persisted warehouse, using a small synthetic dataset."""

import json
import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from comptoir import cli
from comptoir.plans.cleaning.orders import get_valid_orders
from comptoir.plans.history import merges
from comptoir.plans.loading.order_state import (
    FILE_ORDERS,
    MERGED_FILES,
    merge_order_files,
)
from comptoir.plans.star.calendar import dim_calendar
from comptoir.storage.warehouse import Warehouse
from tests.odd_rows import HEADER, DEFAULT_PRODUCT
from tests.support import create_dataframe, collect_sorted_rows

EXPORTS = {
    "orders": f"""{HEADER}
O1,C1,P1,03/10/2025,1,100,DONE,casa,carte,L1,Mar 15 2025
O2,C2,P2,2025-03-11,2,50.25,livre,FES,carte,,
O3,C1,P9,2025-03-11,1,10,livré,fez,carte,L1,2025-03-12
O1,C1,P1,03/10/2025,3,5000,DONE,casa,carte,L1,Mar 15 2025
O4,C1,P1,2025-03-12,1,0.00,livré,casa,carte,L1,2025-03-13
""",
    "customers": """email,id_client,nom,prenom,date_naissance,sexe,ville,telephone,date_inscription,canal_acquisition
a@shop.example,C1,el-amri,SARA,2000-12-31,femme,CAS,,2024-05-01,salon
 A@SHOP.EXAMPLE,C2,El Amri,Sara,2000-12-31,0,Casablanca,,2023-01-01,radio
""",
    "products": json.dumps(
        {
            "produits": [
                DEFAULT_PRODUCT
                | {
                    "id_produit": "P1",
                    "prix_catalogue": 120.0,
                    "actif": True,
                    "date_creation": "2024-01-01",
                },
                DEFAULT_PRODUCT
                | {
                    "id_produit": "P2",
                    "marque": "M",
                    "fournisseur": "F",
                    "origine_pays": "Maroc",
                },
            ]
        },
        indent=2,
    ),
    "cities": """code_ville,nom_ville_standard,province,region_admin,zone_geo,population,code_postal
CAS,Casablanca,,Casablanca-Settat,Centre,1,20000
FEZ,Fès,Fès,Fès-Meknès,Centre-Nord,1,30000
""",
}


@pytest.fixture(scope="class")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    cli_args = [
        "load",
        "--check",
        "--run-date=2026-01-01",
        f"--warehouse={folder / 'warehouse'}",
    ]
    for name, content in EXPORTS.items():
        (folder / name).write_text(content, encoding="utf-8")
        cli_args.append(f"--{name}={folder / name}")
    assert cli.main(cli_args) == 0
    yield Warehouse(spark, str(folder / "warehouse"))
    cli.log.setLevel(logging.NOTSET)


def test_dim_calendar_row_count_and_attributes(spark):
    days = {day.id_date: tuple(day)[1:] for day in dim_calendar(spark).collect()}
    assert len(days) == 2_192
    assert days[20210101] == (
        1,
        1,
        1,
        2021,
        53,
        "Friday",
        "January",
        False,
        False,
        False,
    )
    assert days[20220501] == (1, 5, 2, 2022, 17, "Sunday", "May", True, True, True)
    assert [
        sum(day[flag_index] for day in days.values()) for flag_index in (-2, -1)
    ] == [28, 120]


def test_merge_order_files_is_idempotent_and_handles_out_of_order_files(
    spark, warehouse
):
    earlier_file = (
        1,
        f"{HEADER}\nremoved,,,20240101,1,5\nrevived,,,20240101,0,5\nkept,,,20240101,1,5\n",
    )
    later_file = (
        2,
        f"{HEADER}\nremoved,,,20240101,1,0\nrevived,,,20240101,1,5\nrevived,,,20240101,2,5\n",
    )
    lookup_tables = create_dataframe(spark, "src_cities", []), create_dataframe(
        spark, "city_aliases", []
    )
    for batch in ([later_file], [earlier_file, later_file]):
        merge_order_files(
            warehouse,
            create_dataframe(spark, "id_fichier bigint, contenu string", batch),
            *lookup_tables,
        )
    orders = FILE_ORDERS.current(warehouse.snapshot()).select(
        "id_commande", "id_fichier", "rang", "nb_copies"
    )
    assert collect_sorted_rows(orders) == [("kept", 1, 3, 1), ("revived", 2, 3, 3)]
    assert collect_sorted_rows(warehouse.read(MERGED_FILES)) == [(1,), (2,)]
