"""Test prefiltering rows with a key bitmap, using synthetic orders."""

import pytest

from comptoir.operators import sieve
from comptoir.plans.cleaning import orders
from tests.odd_rows import DEFAULT_ORDER
from tests.support import create_dataframe, collect_sorted_rows


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 100, nullif(id div 2, 0), id) as key", "id"
    )
    candidates_df, unique_df = sieve.split_duplicate_candidates(df, "key")
    assert 100 <= candidates_df.count() == 20_000 - unique_df.count() < 110
    assert unique_df.filter("id < 100").isEmpty()


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_prefiltered_anti_join_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 250, 0) as key", "id")
    excluded_keys_df = spark.range(0, 300, 7).selectExpr("int(nullif(id, 0)) as key")
    assert collect_sorted_rows(
        sieve.anti_join_with_prefilter(df, excluded_keys_df, "key")
    ) == collect_sorted_rows(df.join(excluded_keys_df, "key", "anti"))


def test_prefiltering_preserves_first_and_last_record_per_order(spark, monkeypatch):
    monkeypatch.setattr(orders, "LEAST_BYTES_PER_CORE", 0)
    order_ids = ["a", None, "b", "a", "", "a", "c"]
    raw_df = create_dataframe(
        spark,
        "src_orders",
        [
            DEFAULT_ORDER | {"arrivee": n, "id_commande": order_id}
            for n, order_id in enumerate(order_ids)
        ],
    )
    result_dfs = (*orders.split_duplicate_orders(raw_df), orders.last_copies(raw_df))
    assert [sorted(row.arrivee for row in df.collect()) for df in result_dfs] == [
        [0, 1, 2, 6],
        [3, 4, 5],
        [2, 4, 5, 6],
    ]
