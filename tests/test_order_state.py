"""Test how a batch is applied to the stored order state, using synthetic orders."""

from comptoir.plans.loading.order_state import OrderState
from comptoir.sources.tables import Tables
from comptoir.storage.warehouse import Release
from tests.odd_rows import EDGE_CASE_ROWS, DEFAULT_ORDER
from tests.support import get_executed_plan, write_tables


def test_batch_is_cleaned_only_after_range_partitioning(
    spark, warehouse, tmp_path, monkeypatch
):
    orders = [
        DEFAULT_ORDER | {"arrivee": arrival, "id_commande": order_id}
        for arrival, order_id in enumerate("cabca")
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, {"src_orders": orders, "src_cities": EDGE_CASE_ROWS["src_cities"]}
        ),
    )
    monkeypatch.setattr(Release, "append", lambda _, table, df: df)
    with warehouse.release() as release:
        inputs = tables["src_orders"], tables["src_cities"], tables["city_aliases"]
        written_df = OrderState("orders", ["arrivee"]).apply(release, *inputs)
    assert [(row.id_commande, row.arrivee) for row in written_df.collect()] == [
        ("a", 4),
        ("b", 2),
        ("c", 3),
    ]
    after_shuffle, before_shuffle = (
        get_executed_plan(written_df)
        .partition("== Initial Plan ==")[0]
        .split("Exchange rangepartitioning")
    )
    assert "montant_ttc" in after_shuffle and "montant_ttc" not in before_shuffle
