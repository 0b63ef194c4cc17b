"""Test the generic operators against brute-force Python results, using skewed data that spans multiple tasks."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comptoir.operators import (
    components,
    cooccurrence,
    dedup,
    ordering,
    quantiles,
    versions,
)
from comptoir.operators.lookup import Lookup, enrich, lookup
from comptoir.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    create_dataframe,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def dice():
    return random.Random(7)


def test_keep_last_drops_duplicates_before_shuffle(spark):
    df = create_dataframe(
        spark,
        "key string, place int",
        [("a", 1), ("a", 3), ("a", None), (None, 2), (None, 5)],
    )
    latest_df = dedup.keep_last(df, ["key"], ["place"])
    assert collect_sorted_rows(latest_df) == [(None, 5), ("a", 3)]
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


def test_drop_local_duplicates_keeps_distinct_rows_and_removes_most_duplicates(spark):
    df = spark.range(50_000, numPartitions=2).selectExpr(
        "if(id < 3, id, null) as key", "date'2024-01-01' as day"
    )
    deduplicated_rows = collect_sorted_rows(dedup.drop_local_duplicates(df))
    assert set(deduplicated_rows) == set(collect_sorted_rows(df.distinct()))
    assert len(deduplicated_rows) < 20


def test_group_modes_break_ties_by_smallest_value_and_ignore_nulls(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (2, "z"),
        (3, None),
    ]
    modes_df = dedup.compute_group_modes(
        create_dataframe(spark, "key int, value string", rows), ["key"], "value"
    )
    assert collect_sorted_rows(modes_df) == [(1, "a"), (2, "z"), (3, None)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(900).selectExpr(
        "case when id < 400 then 3 when id < 700 then id - 400 end as key", "id"
    )
    lookup_df = spark.range(0, 200, 3).selectExpr("id as key", "id * 2 as value")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = lookup(df, lookup_df, "key", how)
        assert "_salt" in get_executed_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("room", "join"), [(2**20, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_unique_lookup_uses_hash_join_when_partitions_fit_in_memory(
    spark, monkeypatch, room, join
):
    monkeypatch.setattr("comptoir.operators.lookup.MOST_HASHED_BYTES", room)
    df = spark.range(900).selectExpr(
        "if(id < 400, 3, nullif(id - 400, 6)) as key", "id"
    )
    lookup_df = spark.range(0, 200, 3).selectExpr("id as key", "id * 2 as value")
    with configured(spark, NO_BROADCAST_CONF):
        enriched_df = enrich(df, Lookup(lookup_df, "key", unique=True))
        assert join in get_executed_plan(enriched_df)
        assert collect_sorted_rows(enriched_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id < 15000, 0, id) as key", "id")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = lookup(
            df, spark.range(30_000).selectExpr("id as key", "id as value"), "key"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_aqe_skew_join_splits_partition_of_identical_rows(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "if(id < 399000, 0, id) as key"
    )
    lookup_df = spark.range(2_000).groupBy(F.col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            lookup(df, lookup_df, "key").agg(F.sum("count"))
        )


def test_only_tables_within_threshold_are_broadcast(spark):
    df = spark.range(100_000).selectExpr("id as small_key", "id as large_key")
    small_df = spark.range(10).toDF("small_key")
    large_df = spark.range(50_000).toDF("large_key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = get_executed_plan(
            enrich(
                df, Lookup(small_df, "small_key"), Lookup(large_df, "large_key")
            ).agg(F.count("*"))
        )
    assert "BroadcastHashJoin [small_key" in plan
    assert "SortMergeJoin [large_key" in plan


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_are_dense_and_ordered(spark, dice, size):
    rows = [
        (dice.choice([None, "a", "é", "Z"]), key * 2**33)
        for key in dice.sample(range(10_000), size)
    ]
    order_by = [F.asc_nulls_last("name"), F.desc("key")]
    numbered_df = ordering.number_rows(
        create_dataframe(spark, "name string, key bigint", rows),
        order_by,
        "number",
        after=2**40,
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, 2**40 + 1)
    ]


def test_running_aggregates_carry_across_slices(spark, dice):
    names = ["hot", "hot", "cold", None]
    values = [None, *range(-9, 99)]
    rows = [
        (dice.choice(names), position, dice.choice(values)) for position in range(300)
    ]
    sliced_df = ordering.sort_into_slices(
        create_dataframe(spark, "name string, place int, value int", rows),
        ["name", "place"],
    )
    running_sum_df = ordering.sum_before(sliced_df, "value", "sum", ["name"], ["place"])
    result_df = ordering.with_preceding_max(
        running_sum_df, "value", "max", ["name"], ["place"]
    )
    expected = []
    for name, position, _ in rows:
        preceding = [
            value
            for other_name, _, value in rows[:position]
            if other_name == name and value is not None
        ]
        expected.append((position, sum(preceding), max(preceding, default=None)))
    assert sliced_df.select(ordering.SLICE_COLUMN).distinct().count() > 4
    assert collect_sorted_rows(result_df.select("place", "sum", "max")) == expected


@pytest.fixture
def amounts(dice):
    values = [
        None,
        Decimal(0),
        *[Decimal(dice.randrange(-(10**7), 10**7)) / 100 for _ in range(40)],
    ]
    rows = [
        (dice.choice(["hot", "hot", "cold", None]), dice.choice(values))
        for _ in range(300)
    ]
    return rows + [
        ("pair", Decimal("1.01")),
        ("pair", Decimal("1.02")),
        ("empty", None),
    ]


def test_medians_are_exact(spark, amounts):
    groups = defaultdict(list)
    for name, value in amounts:
        groups[name] += [] if value is None else [value]
    medians_df = quantiles.compute_group_medians(
        create_dataframe(spark, "name string, value decimal(12,2)", amounts),
        ["name"],
        "value",
    )
    expected = [
        (name, statistics.median(values), len(values))
        for name, values in groups.items()
        if values
    ]
    assert_same_rows(collect_sorted_rows(medians_df), expected)


def test_ranks_match_window_function(spark, amounts):
    df = create_dataframe(spark, "name string, value decimal(12,2)", amounts)
    expected_df = df.selectExpr(
        "*", "rank() over (partition by name order by value desc nulls last)"
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            quantiles.rank_descending(df, ["name"], "value", "rank")
        ) == collect_sorted_rows(expected_df)


def test_connected_components_handles_long_chains_and_large_stars(
    spark, dice, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 20)
    nodes = dice.sample(range(-(2**40), 2**40), 500)
    chain = nodes[:300]
    star = nodes[300:490]
    ring = nodes[490:]
    edges = [
        *itertools.pairwise(chain),
        *[(max(star), node) for node in star],
        *itertools.pairwise(ring + ring),
    ]
    dice.shuffle(edges)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        components_df = components.connected_components(
            create_dataframe(spark, "one bigint, other bigint", edges)
        )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_frequent_pairs_match_brute_force_counts(spark, dice, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_CHUNK", 8)
    baskets = [
        sorted(dice.sample(range(60), size))
        for size in [50, 30, 30, *dice.choices(range(1, 6), k=80)]
    ]
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_same_rows(
        collect_sorted_rows(
            cooccurrence.find_frequent_pairs(
                create_dataframe(spark, "basket string, item int", rows * 2)
            )
        ),
        expected,
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("'huge' as basket", "id as item")
    df = large_basket_df.unionByName(
        create_dataframe(
            spark, "basket string, item bigint", [("small", 5), ("small", 9)]
        )
    )
    assert collect_sorted_rows(cooccurrence.find_frequent_pairs(df)) == [
        (5, 9, 2, 2, 2, 1.0)
    ]


def test_point_in_time_lookup_resolves_overlapping_versions(spark, dice):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(30)]
    history = [
        (
            key,
            dice.choice(["a", "b", None]),
            dice.choice([None, *days]),
            dice.choice(days),
        )
        for key in range(40)
    ]
    lookup_keys = list(itertools.product(["a", "b", "c", None], days[3:-3]))

    def get_expected_version(member: str | None, day: date) -> int | None:
        valid = [
            (start, key)
            for key, name, start, end in history
            if name == member and start and start <= day <= end
        ]
        return max(valid)[1] if valid and member else None

    with configured(spark, NO_BROADCAST_CONF):
        version_lookup = versions.build_version_lookup(
            create_dataframe(
                spark, "key int, member string, date_debut date, date_fin date", history
            ),
            "member",
            day="day",
            period=(days[3], days[-4]),
            prefer=["date_debut", "key"],
            take=["key"],
        )
        enriched_df = enrich(
            create_dataframe(spark, "member string, day date", lookup_keys),
            version_lookup,
        ).select("member", "day", "key")
        assert_same_rows(
            collect_sorted_rows(enriched_df),
            [
                (*lookup_key, get_expected_version(*lookup_key))
                for lookup_key in lookup_keys
            ],
        )
