"""Test that memory-intensive jobs scale their task count with input size, using synthetic data."""

import uuid

from comptoir.plans.models import recommendations
from comptoir.plans.models.jobs import product_recommendations
from comptoir.plans.quality import profiling
from comptoir.session import configured, get_shuffle_partitions
from comptoir.sources.tables import Tables
from tests.odd_rows import DEFAULT_ORDER, DEFAULT_SALE
from tests.support import write_tables


def get_max_stage_task_count(spark, build_df):
    """Collect `build_df()` with the session set to two shuffle partitions and return the max task count of any stage."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with configured(spark, settings):
            build_df().collect()
            assert get_shuffle_partitions(spark) == 2
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_profiling_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    orders_df = Tables(
        spark, write_tables(tmp_path, {"src_orders": [DEFAULT_ORDER | {"arrivee": 1}]})
    )["src_orders"]
    monkeypatch.setattr(
        profiling,
        "BYTES_PER_TASK",
        (tmp_path / "src_orders.parquet").stat().st_size // 20,
    )
    assert (
        get_max_stage_task_count(
            spark, lambda: profiling.profile_text_columns({"orders": orders_df})
        )
        == 20
    )


def test_recommendations_task_count_scales_with_sales_table_size(
    spark, tmp_path, monkeypatch
):
    tables = {
        "dwh_facts": [
            DEFAULT_SALE
            | {"id_vente": n, "id_date": 20210101, "id_client": n, "id_produit": n}
            for n in (1, 2)
        ],
        "dwh_customers": [{"id_client_sk": n, "id_client_nk": f"C{n}"} for n in (1, 2)],
        "dwh_products": [
            {"id_produit_sk": n, "id_produit_nk": f"P{n}"} for n in (1, 2)
        ],
    }
    folder = write_tables(tmp_path, tables)
    monkeypatch.setattr(
        recommendations,
        "SALES_BYTES_PER_TASK",
        (tmp_path / "dwh_facts.parquet").stat().st_size // 20,
    )
    assert (
        get_max_stage_task_count(spark, lambda: product_recommendations(spark, folder))
        == 20
    )
