"""Test corrections, late data and crash recovery across streaming micro-batches, using synthetic feeds."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from comptoir.rules import OPEN_END
from comptoir.session import configured
from comptoir.sources import csv_files
from comptoir.sources.catalog_json import QUARANTINED_CATALOGS
from comptoir.sources.order_files import QUARANTINED_ORDER_RECORDS
from comptoir.sources.tables import stream_table
from comptoir.storage.warehouse import Release
from comptoir.streaming import deliveries, order_files, orders, products
from comptoir.streaming.sink import WarehouseSink
from tests.odd_rows import HEADER, DEFAULT_ORDER, DEFAULT_PRODUCT
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Yield a function that appends rows to an input table and runs a streaming query over the new data."""

    def append_and_process(table, rows, start_stream):
        inbox = str(tmp_path / "inbox")
        create_dataframe(spark, table, rows).coalesce(1).write.parquet(
            inbox, mode="append"
        )
        start_stream(
            stream_table(spark, inbox, table), WarehouseSink(warehouse)
        ).awaitTermination()

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield append_and_process


def inject_publish_failure(monkeypatch, published: bool) -> None:
    original_publish = Release.publish

    def publish_with_failure(release):
        has_batch = bool(release.progress)
        if published or not has_batch:
            original_publish(release)
        if has_batch:
            monkeypatch.undo()
            raise OSError("power cut")

    monkeypatch.setattr(Release, "publish", publish_with_failure)


def test_revenue_retracts_superseded_order_and_ignores_stale_record(
    spark, warehouse, deliver
):
    products_df = create_dataframe(
        spark, "src_products", [DEFAULT_PRODUCT | {"num_ligne": 1}]
    )
    static_dfs = (
        products_df,
        create_dataframe(spark, "src_cities", []),
        create_dataframe(spark, "city_aliases", []),
    )

    def run_revenue_batch(*updates):
        rows = [
            DEFAULT_ORDER | {"id_commande": order_id, "arrivee": arrival} | overrides
            for order_id, arrival, overrides in updates
        ]
        deliver(
            "src_orders",
            rows,
            lambda orders_df, sink: orders.start_revenue_stream(
                orders_df, *static_dfs, sink
            ),
        )
        return collect_sorted_rows(
            warehouse.read(orders.DAILY_REVENUE).select(
                "jour", "nb_commandes", "ca_ttc"
            )
        )

    assert run_revenue_batch(("moved", 5, {}), ("void", 6, {"quantite": "0"})) == [
        (date(2025, 3, 10), 1, 24)
    ]
    correction = {"date_commande": "2025-03-11", "quantite": "1"}
    assert run_revenue_batch(("moved", 7, correction), ("void", 1, {})) == [
        (date(2025, 3, 11), 1, 12)
    ]
    march_folders = warehouse.snapshot().folders(orders.DAILY_REVENUE)
    assert run_revenue_batch(("later", 8, {"date_commande": "2025-04-01"}))[1:] == [
        (date(2025, 4, 1), 1, 24)
    ]
    assert (
        warehouse.snapshot().partition_folders(orders.DAILY_REVENUE, [202503])
        == march_folders
    )


@pytest.mark.parametrize("published", [False, True])
def test_crash_before_or_after_publish_does_not_double_count(
    warehouse, deliver, monkeypatch, published
):
    inject_publish_failure(monkeypatch, published)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver("src_orders", [DEFAULT_ORDER | {"arrivee": 1}], orders.watch_quality)
    deliver(
        "src_orders",
        [DEFAULT_ORDER | {"arrivee": 2, "quantite": "deux", "id_livreur": " "}],
        orders.watch_quality,
    )
    assert collect_sorted_rows(warehouse.read(orders.HOURLY_QUALITY)) == [
        (datetime(2025, 3, 30, 2), 2, 0, 1, 0, 0, 1)
    ]


def test_file_is_ingested_exactly_once_after_crash(warehouse, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "orders-2.csv").write_text(f"{HEADER}\nA\nA\n")
    inject_publish_failure(monkeypatch, published=True)
    with pytest.raises(StreamingQueryException, match="power cut"):
        order_files.ingest_order_files(
            str(inbox), WarehouseSink(warehouse)
        ).awaitTermination()
    (inbox / "orders-1.csv").write_text(f"{HEADER}\nA\nA\n")
    order_files.ingest_order_files(
        str(inbox), WarehouseSink(warehouse)
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(order_files.FILE_LEDGER)) == [
        (1, 2, 2, 1, 2),
        (2, 2, 2, 1, 2),
    ]
    assert warehouse.read(order_files.RAW_ORDERS).count() == 4


def test_zero_byte_file_is_quarantined_once(spark, warehouse, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    with configured(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        for filename in ("orders-1.csv", "orders-2.csv"):
            (inbox / filename).touch()
            order_files.ingest_order_files(
                str(inbox), WarehouseSink(warehouse)
            ).awaitTermination()
    quarantined_df = warehouse.read(QUARANTINED_ORDER_RECORDS).selectExpr(
        "right(fichier, 5)", "motif"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("1.csv", "fichier_vide"),
        ("2.csv", "fichier_vide"),
    ]


def test_large_file_is_streamed_in_blocks(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "large.csv").write_text("\n".join(map(str, range(200))))
    (inbox / "small.csv").write_text("0\n1")

    sink = WarehouseSink(warehouse)

    def write_batch(lines_df, release):
        records_df = csv_files.assemble_records(
            lines_df, sink.batch_files("records", release)
        )
        release.append("records", records_df.select("rang", "texte"))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        sink.start(
            "records", csv_files.stream_lines(spark, str(inbox)), write_batch
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("records")) == [
        (position, str(position)) for position in sorted([0, 1, *range(200)])
    ]


def test_alert_is_retracted_and_duplicate_sale_counts_once(spark, warehouse, deliver):
    drivers_df = create_dataframe(spark, "dwh_drivers", [{"id_livreur": 1}])

    def run_lateness_batch(delivery_days_by_sale):
        base_sale = {"id_date": 20230102, "id_livreur": 1, "id_statut": 1}
        rows = [
            base_sale | {"id_vente": sale_id, "delai_livraison_jours": days}
            for sale_id, days in delivery_days_by_sale.items()
        ]
        deliver(
            "dwh_facts",
            rows,
            lambda sales_df, sink: deliveries.start_lateness_stream(
                sales_df, drivers_df, sink
            ),
        )
        return collect_sorted_rows(
            deliveries.get_lateness_alerts(warehouse.snapshot()).select(
                "debut", "nb_livraisons", "nb_retards"
            )
        )

    mondays = [
        date(2022, 12, 12),
        date(2022, 12, 19),
        date(2022, 12, 26),
        date(2023, 1, 2),
    ]
    assert run_lateness_batch({1: 4, 2: 4, 3: 4, 4: 3, 5: 3}) == [
        (monday, 5, 3) for monday in mondays
    ]
    assert run_lateness_batch({1: 4, 6: 0}) == []


def test_late_arriving_catalog_splits_product_version(warehouse, deliver):
    def make_document(file_id, day, price):
        return (
            file_id,
            date(2024, 1, day),
            f'{{"produits": [{{"id_produit": "P", "prix_catalogue": {price}}}]}}',
        )

    def run_catalog_batch(*documents):
        deliver("catalog_files", documents, products.follow_catalogs)
        history_df = products.read_product_history(warehouse.snapshot())
        return collect_sorted_rows(
            history_df.select("version", "prix_catalogue", "date_fin")
        )

    assert run_catalog_batch(make_document(1, 1, 10), make_document(2, 20, 10)) == [
        (1, 10, OPEN_END)
    ]
    assert run_catalog_batch(make_document(3, 10, 12), (4, None, "{")) == [
        (1, 10, date(2024, 1, 9)),
        (2, 12, date(2024, 1, 19)),
        (3, 10, OPEN_END),
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_CATALOGS).select("id_fichier", "motif")
    ) == [(4, "json_invalide")]
