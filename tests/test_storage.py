"""Test warehouse releases, merged tables, scratch storage, the catalog and database loads."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from comptoir.parallel import run_in_parallel
from comptoir.storage import catalog, scratch
from comptoir.storage.database import DERBY_TEXT_LENGTH, Database
from comptoir.storage.merged import MergedTable, build_key_range_filter
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture
def numbers(spark):
    return lambda *bounds: spark.range(*bounds, numPartitions=1)


def test_failed_release_publishes_no_changes(warehouse, numbers):
    with warehouse.release() as release:
        release.replace("one", numbers(1))
    with pytest.raises(Exception, match="disk full"), warehouse.release() as release:
        release.replace("one", numbers(5))
        release.replace(
            "other", numbers(5).filter(F.raise_error(F.lit("disk full")).isNull())
        )
    assert list(warehouse.snapshot().tables) == ["one"]
    assert collect_sorted_rows(warehouse.read("one")) == [(0,)]


def test_snapshot_is_isolated_from_later_releases(warehouse, numbers):
    with warehouse.release() as release:
        release.replace("numbers", numbers(1))
    old_snapshot = warehouse.snapshot()
    with warehouse.release() as release:
        release.replace("numbers", numbers(2))
    assert (
        old_snapshot.read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (1, 2)
    assert warehouse.superseded_folders(keep_releases=1) == [
        f"{warehouse.folder.uri}/{old_snapshot.folders('numbers')[0]}"
    ]
    assert warehouse.superseded_folders(keep_releases=2) == []


def test_second_concurrent_commit_is_rejected(warehouse, numbers):
    with pytest.raises(FileExistsError), warehouse.release() as slow_release:
        slow_release.replace("numbers", numbers(1))
        with warehouse.release() as fast_release:
            fast_release.replace("numbers", numbers(2))
    assert warehouse.read("numbers").count() == 2


def test_empty_reload_keeps_existing_rows_and_warns(warehouse, numbers, caplog):
    with warehouse.release() as release:
        assert not release.reload("numbers", numbers(0), F.col("id"))
        assert release.read("numbers").columns == ["id"]
        assert release.reload("numbers", numbers(2))
        assert not release.reload("numbers", numbers(0))
        with pytest.raises(ValueError, match="other columns or types"):
            release.reload("numbers", numbers(1).toDF("renamed"))
    assert warehouse.read("numbers").count() == 2
    assert "the input is empty" in caplog.text


def test_partition_overwrite_preserves_other_partitions(warehouse, numbers):
    partition_expr = F.expr("id div 10")
    with warehouse.release() as release:
        release.replace("numbers", numbers(9, 12), partition_expr)
        untouched_folders = release.partition_folders("numbers", [0])
        release.append(
            "numbers",
            numbers(15, 16),
            partition_expr,
            instead_of=release.partition_folders("numbers", [1]),
        )
        with pytest.raises(ValueError, match="other columns or types"):
            release.append("numbers", numbers(1).selectExpr("string(id) as id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(9,), (15,)]
    assert untouched_folders[0] in warehouse.snapshot().folders("numbers")


def test_merged_table_compacts_folders_and_preserves_data(warehouse, numbers):
    table = MergedTable(
        "totals",
        lambda df: df.groupBy("id").agg(F.sum("value").alias("value")),
        fan_in=2,
    )
    folder_counts = []
    for batch_id in range(1, 6):
        with warehouse.release() as release:
            table.apply(
                release,
                numbers(batch_id).withColumn("value", F.lit(batch_id).cast("bigint")),
            )
        folder_counts.append(len(release.folders("totals")))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert collect_sorted_rows(table.read(warehouse.snapshot())) == [
        (0, 15),
        (1, 14),
        (2, 12),
        (3, 9),
        (4, 5),
    ]


def test_scan_for_batch_with_one_old_key_stays_bounded_as_history_grows(
    spark, warehouse
):
    def count_scanned_rows(history_size):
        table = MergedTable(f"orders_{history_size}", lambda df: df, key="id")
        ids_df = spark.range(history_size + 300).selectExpr(
            "printf('CMD%09d', id) as id", "id as number"
        )
        with warehouse.release() as release:
            table.apply(
                release,
                ids_df.filter(F.col("number") < history_size).repartition(4, "id"),
            )
        batch_df = ids_df.filter(f"number = 7 or number >= {history_size}").select("id")
        assert collect_sorted_rows(table.rows_of(release, batch_df)) == [
            ("CMD000000007", 7)
        ]
        scan_df = release.read(table.name).filter(build_key_range_filter(batch_df))
        scan_df.collect()
        return (
            scan_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(400_000) <= 20_000 >= count_scanned_rows(40_000)


def test_materialize_writes_to_checkpoint_directory(spark, numbers):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.materialize(numbers(3)).inputFiles()[0]
    )


def test_only_short_lived_stages_are_deleted_on_exit(spark, numbers):
    retained_df = scratch.materialize(numbers(3))
    with scratch.short_lived_stages(spark):
        (temp_df,) = run_in_parallel(spark, lambda: scratch.materialize(retained_df))
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_cluster_session_has_no_local_storage_fallback():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="database"):
        Database.of_session(cluster_session)


def test_registered_catalog_tables_reflect_latest_release(spark, warehouse, numbers):
    schemas = {"empty": (), "shop": ("numbers",)}
    with warehouse.release() as release:
        release.declare("numbers", numbers(0).schema)
    catalog.register_tables(release, schemas, "test_")
    assert collect_sorted_rows(
        catalog.build_table_inventory(spark, list(schemas), "test_")
    ) == [("shop", "numbers", 0)]
    with warehouse.release() as release:
        release.append("numbers", numbers(2), F.col("id"))
        release.append("numbers", numbers(2, 3), F.col("id"))
    catalog.register_tables(release, schemas, "test_")
    assert collect_sorted_rows(spark.sql("select * from test_shop.numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_database_load_is_atomic_and_idempotent_on_task_retry(spark, monkeypatch):
    schema = "id bigint, nom string, prix decimal(10,2), vu timestamp_ntz"
    rows = [
        (1, "Thé " * 1_000, Decimal("1.50"), datetime(2026, 1, 1)),
        (2, None, None, None),
    ]
    database = Database.of_session(spark)
    original_insert = Database._insert

    def insert_twice(self, df, table, mode):
        original_insert(self, df, table, mode)
        original_insert(self, df, table, "append")

    with monkeypatch.context() as patch:
        patch.setattr(Database, "_insert", insert_twice)
        database.replace_tables(
            {"articles": create_dataframe(spark, schema, rows)}, {"articles": "id"}
        )
    with pytest.raises(Py4JJavaError):
        database.replace_tables(
            {"articles": create_dataframe(spark, schema, rows[:1])},
            {},
            then=["not a statement"],
        )

    stored_rows = collect_sorted_rows(
        database.query(
            "select id, nom, prix, cast(vu as varchar(30)) as vu from articles"
        )
    )
    assert stored_rows == [(*rows[0][:3], "2026-01-01 00:00:00.0"), rows[1]]
    assert collect_sorted_rows(
        database.query("select tablename from sys.systables where tabletype = 'T'")
    ) == [("ARTICLES",)]


def test_database_load_rejects_text_that_would_be_truncated(spark):
    database = Database.of_session(spark)
    max_length_text = "é" * DERBY_TEXT_LENGTH
    database.replace_tables(
        {"shop.notes": create_dataframe(spark, "texte string", [(max_length_text,)])},
        {},
    )
    with pytest.raises(ValueError, match="would cut"):
        database.replace_tables(
            {
                "shop.notes": create_dataframe(
                    spark, "texte string", [(f"{max_length_text}!",)]
                )
            },
            {},
        )
    assert collect_sorted_rows(database.query("select texte from shop.notes")) == [
        (max_length_text,)
    ]
