"""Tests for the Feistel permutation and the sharding built on it."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comptoir.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 16, 17, 10_001])
def test_permutation_is_a_bijection_with_an_inverse(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    rows = collect_sorted_rows(
        spark.range(size).select(
            "id", permutation.position(F.col("id")), permutation.number(F.col("id"))
        )
    )
    assert sorted(position for _, position, _ in rows) == list(range(size))
    assert [rows[position][2] for _, position, _ in rows] == list(range(size))


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    docs_df = spark.range(0, 15_021, 3).toDF("doc_id")
    sharded_df = assign_shards(docs_df, 40)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assignments = np.array(collect_sorted_rows(sharded_df))
    positions = assignments[:, 2] * 40 + assignments[:, 1]
    assert sorted(positions) == list(range(5007))
    assert abs(np.corrcoef(assignments[:, 0], positions)[0, 1]) < 0.05
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    assert np.array_equal(
        collect_sorted_rows(assign_shards(docs_df.repartition(5, "doc_id"), 40)),
        assignments,
    )
    assert (
        np.array(collect_sorted_rows(assign_shards(docs_df, 40, seed=1)))[:, 1]
        == assignments[:, 1]
    ).mean() < 0.05


def test_edge_case_and_duplicate_rows_get_unique_shard_slots(spark):
    duplicates_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(None, None), (None, "x"), *[(1, "again")] * 20],
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS).union(duplicates_df), "shard", "slot"
    )
    sharded_df = assign_shards(docs_df, 50)
    assert sharded_df.columns == docs_df.columns
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(len(EDGE_CASE_TEXTS) + 22)
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
