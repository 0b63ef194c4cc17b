"""Test the CSV and JSON readers on synthetic files, including malformed ones."""

import csv
import io
import json
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from comptoir.session import configured
from comptoir.sources import (
    catalog_json,
    csv_exports,
    csv_files,
    documents,
    order_files,
)
from tests.odd_rows import HEADER
from tests.support import create_dataframe, collect_sorted_rows

CSV_EDGE_CASE_TOKENS = [
    "a",
    "é",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "#",
    "NA",
    "null",
    "0",
    "\U0001f600",
]


def generate_edge_case_rows(num_rows: int, num_columns: int) -> list[list[str]]:
    rng = random.Random(5)
    return [
        [
            "".join(rng.choices(CSV_EDGE_CASE_TOKENS, k=rng.randrange(5)))
            for _ in range(num_columns)
        ]
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "700"], ids=["whole", "in blocks"])
def test_csv_reader_preserves_edge_case_fields_and_row_order(
    spark, tmp_path, block_bytes
):
    rows = generate_edge_case_rows(300, 3)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b", "c"], *rows])
    stray_quotes = '\n\n5" screen,x,y\n"two\n\nlines",7",\n'
    (tmp_path / "large.csv").write_bytes(
        f"\ufeff{buffer.getvalue()}{stray_quotes}".encode()
    )
    (tmp_path / "small.csv").write_text("a,b,c\n1,2\n")
    rows += [['5" screen', "x", "y"], ["two\n\nlines", '7"', ""]]

    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records_df = csv_files.read_records(spark, str(tmp_path))
    valid_df = csv_files.get_valid_records(
        csv_files.validate_records(records_df, ["a", "b", "c"])
    )
    actual = [row[1:] for row in collect_sorted_rows(valid_df)]
    assert actual == [(position, *row) for position, row in enumerate(rows, 1)] + [
        (1, "1", "2", "")
    ]


def test_single_line_records_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "large.csv").write_text("a\n" + "\n\n".join(map(str, range(1, 400))))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = csv_files.read_records(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df.filter("rang > 0").select("rang", "texte")
    ) == [(position, str(position)) for position in range(1, 400)]


def test_unclosed_quote_does_not_merge_records_at_any_block_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 300)
    unquoted_lines = [f"{i},x" for i in range(100)]
    record_texts = [
        "a,b",
        '"closed too late,1',
        *unquoted_lines,
        'here",2',
        '"two\nlines",3',
        '"never closed,4',
        *unquoted_lines[:9],
    ]
    content = "\n".join(record_texts).replace("\n5,x", "\n\n5,x")
    (tmp_path / "orders.csv").write_text(content)
    result_dfs = [
        csv_files.split_records(
            create_dataframe(
                spark, "fichier string, contenu string", [("archived", content)]
            )
        )
    ]
    for block_bytes in ("128m", "200"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
            result_dfs.append(csv_files.read_records(spark, str(tmp_path)))
    assert all(
        collect_sorted_rows(df.select("rang", "texte")) == list(enumerate(record_texts))
        for df in result_dfs
    )


def test_rejected_files_and_records_are_quarantined_with_reason(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "in box"
    archive = [(-1, f"{HEADER}\nA{',' * 11}\nB\n"), (2, "id;client\nC;D\n"), (3, None)]
    documents.restore_documents(
        create_dataframe(spark, "id_fichier bigint, contenu string", archive),
        str(folder),
        "csv",
    )
    (folder / "unnumbered.csv").write_text(f"{HEADER}\nE\n")
    with warehouse.release() as release:
        valid_df = order_files.extract_orders(
            release, csv_files.read_records(spark, str(folder))
        )
    assert collect_sorted_rows(
        valid_df.select("id_fichier", "rang", "id_commande")
    ) == [(-1, 2, "B")]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            warehouse.read(order_files.QUARANTINED_ORDER_RECORDS)
        )
    ] == [
        (1, "trop_de_cellules", f"A{',' * 11}"),
        (0, "entete_invalide", "id;client"),
        (None, "fichier_vide", None),
        (1, "fichier_sans_numero", "E"),
    ]


def test_export_round_trip_preserves_text(spark, tmp_path):
    schema = "place bigint, a string, b string"
    folder = str(tmp_path / "export")
    field_values = [
        *generate_edge_case_rows(1_000, 2),
        [None, ""],
        ["é\n" * 20_000, "\ufeff"],
        ["\0", "a\0b"],
    ]
    rows = [(position, *row) for position, row in enumerate(field_values)]
    csv_exports.write_export(create_dataframe(spark, schema, rows), folder)
    assert collect_sorted_rows(csv_exports.read_export(spark, folder, schema)) == [
        (position, a or "", b) for position, a, b in rows
    ]


@pytest.mark.parametrize(
    "read",
    [
        csv_files.read_records,
        documents.read_documents,
        lambda *args: csv_exports.read_export(*args, "a string"),
    ],
)
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "missing"))


def test_invalid_catalogs_are_rejected_with_reason(spark):
    expected_reasons = {
        '{"produits": []}': None,
        '{"articles": [{}]}': "liste_absente",
        '{"produits": "[]"}': "liste_absente",
        '{"produits": [{}': "json_invalide",
        "{'produits': [{}]}": "json_invalide",
        '{"produits": []}{"produits": []}': "json_invalide",
        " ": "document_vide",
        None: "document_vide",
    }
    parsed_df = catalog_json.parse_catalogs(
        create_dataframe(
            spark, "contenu string", [(text,) for text in expected_reasons]
        )
    )
    assert dict(parsed_df.select("contenu", "motif").collect()) == expected_reasons


@pytest.mark.parametrize("other_item", ['"{}"', '[{"twice": 1, "twice": 2}]'])
def test_edge_case_price_does_not_drop_record(spark, other_item):
    prices = {
        "1.005": "1.01",
        '"-2.5"': "-2.5",
        "2e1": "20",
        "99999999.994": "99999999.99",
        "1e-400": "0",
    }
    prices |= dict.fromkeys(
        [
            '"2e1"',
            '" 2"',
            '"2,5"',
            "99999999.995",
            "1e400",
            "9" * 50,
            "{}",
            "false",
            "null",
        ]
    )
    items = ", ".join(
        f'{{"prix_catalogue": {price}, "nom": "Th\\u00e9 "}}' for price in prices
    )
    parsed_df = catalog_json.parse_catalogs(
        create_dataframe(
            spark, "contenu string", [(f'{{"produits": [{other_item}, {items}]}}',)]
        )
    )
    actual = collect_sorted_rows(
        catalog_json.explode_catalog_products(parsed_df).select(
            "rang", "nom", "prix_catalogue"
        )
    )
    assert actual == [
        (position, "Thé ", price and Decimal(price))
        for position, price in enumerate(prices.values(), 2)
    ]


def test_single_line_records_are_numbered_without_shuffle(spark, tmp_path, monkeypatch):
    lines = [f'"{i}","x"' for i in range(300)]
    (tmp_path / "orders.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    monkeypatch.setattr(
        csv_files, "sum_before", lambda *_: pytest.fail("the lines were shuffled")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = csv_files.read_records(spark, str(tmp_path / "orders.csv"))
    assert collect_sorted_rows(records_df.select("rang", "texte")) == list(
        enumerate(lines)
    )
