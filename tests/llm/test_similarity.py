"""Tests for near-duplicate detection and vector search, checked against brute-force results."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from comptoir.llm import embedding_dedup, search, simhash, sorted_blocks
from comptoir.llm.embedding_dedup import (
    find_candidate_interval_pairs,
    cluster_embeddings,
)
from comptoir.llm.gray_index import find_close_pairs, with_gray_rank
from comptoir.llm.links import UnionFind
from comptoir.llm.search import quantise, compute_segment_statistics, search_top_k
from comptoir.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    build_key_masks,
    with_fingerprints,
)
from comptoir.operators import components
from comptoir.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, create_dataframe, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def reference_simhash(text, shingle_size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def generate_near_duplicate_fingerprints(count, seed):
    """Generate fingerprint chains and a dense cluster, with Hamming distances above and below any small threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(
            [
                fingerprints[1],
                rng.choice(fingerprints),
                rng.choice(fingerprints),
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(fingerprints, np.uint64)


@pytest.fixture
def deep_tree(monkeypatch):
    monkeypatch.setattr(sorted_blocks, "FAN_OUT", 4)
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 500)


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_simhash(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b\x0bc D e",
        generate_prose("él", 200_000, random.Random(1)),
        "y" * (1 << 21) + " z",
    ]
    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "fingerprint"), size
    )
    actual = [
        fingerprint % 2**64
        for _, fingerprint in collect_sorted_rows(
            result_df.select("doc_id", "fingerprint")
        )
    ]
    assert actual == [reference_simhash(text, size) for text in texts]


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ranked_df = with_gray_rank(
        spark.range(256).selectExpr("shiftleft(id, 50) as rank", "id"), "rank"
    )
    values = np.array([value for _, value in collect_sorted_rows(ranked_df)])
    assert set(np.bitwise_count(values[1:] ^ values[:-1])) == {1}


@pytest.mark.parametrize(
    ("distance", "equal_bits"), [(0, 0), (4, 0), (4, 0xFF << 56), (7, 0xF0F)]
)
def test_close_pairs_match_brute_force(distance, equal_bits):
    fingerprints = np.sort(generate_near_duplicate_fingerprints(700, distance))
    for left, right in (
        (fingerprints, None),
        (fingerprints[::7], fingerprints[1::2]),
        (fingerprints[:1], fingerprints),
    ):
        differing_bits = left[:, None] ^ (left if right is None else right)
        is_close = (np.bitwise_count(differing_bits) <= distance) & (
            differing_bits & np.uint64(equal_bits) == 0
        )
        actual = [
            pair
            for batch in find_close_pairs(left, right, distance, equal_bits)
            for pair in zip(*batch)
        ]
        assert sorted(actual) == list(
            zip(*np.nonzero(np.triu(is_close) if right is None else is_close))
        )


@pytest.mark.parametrize("within", [True, False])
def test_pruning_skips_most_pairs_in_a_dense_cluster_and_preserves_components(within):
    fingerprints = np.sort(
        np.concatenate(
            [
                np.arange(1 << 15, dtype=np.uint64),
                generate_near_duplicate_fingerprints(500, 6),
            ]
        )
    )
    ids = np.arange(len(fingerprints))
    left_ids, right_ids = (
        (ids, ids) if within else (ids[ids % 3 == 0], ids[ids % 3 > 0])
    )

    def find_components(prune):
        union_find = UnionFind(len(fingerprints))
        pair_count = 0
        get_roots = (
            (lambda: (union_find.roots()[left_ids], union_find.roots()[right_ids]))
            if prune
            else None
        )
        for left, right in find_close_pairs(
            fingerprints[left_ids],
            None if within else fingerprints[right_ids],
            4,
            0,
            get_roots,
        ):
            union_find.link(left_ids[left], right_ids[right])
            pair_count += len(left)
        return union_find.roots().tolist(), pair_count

    (expected, total_pairs), (actual, emitted_pairs) = find_components(
        False
    ), find_components(True)
    assert actual == expected and 1 < len(set(actual)) < 500
    assert emitted_pairs < total_pairs / 5


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_close_fingerprints_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = build_key_masks(count, 4)
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_fingerprint_clusters_match_brute_force_across_many_blocks(
    spark, deep_tree, monkeypatch
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 60)
    fingerprints = np.concatenate(
        [generate_near_duplicate_fingerprints(800, 2), np.full(400, 7, np.uint64)]
    )
    rows = list(enumerate(fingerprints.view(np.int64).tolist(), -5))
    edges = np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) - 5
    component_ids = reference_connected_components(dict(rows), edges.tolist())
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            cluster_fingerprints(
                create_dataframe(
                    spark, "id bigint, fingerprint bigint", [(None, 7), *rows]
                ),
                4,
            )
        )
    assert actual == [
        (None, 7, None),
        *((row_id, fingerprint, component_ids[row_id]) for row_id, fingerprint in rows),
    ]


def test_deduplication_keeps_one_document_per_cluster(spark):
    rng = random.Random(3)
    text_a = generate_prose("ka", 4000, rng)
    text_b = generate_prose("ka", 4000, rng)
    rows = [
        (5, text_a),
        (3, text_a.upper() + " more"),
        (4, text_b),
        (4, text_b),
        (8, None),
        (9, " "),
        (None, text_a),
    ]
    rows += [(5, "a key used twice"), (6, "a key used twice")]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows),
        "fingerprint",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, text_a),
        rows[1],
        (4, text_b),
        rows[-2],
        (8, None),
    ]


def test_distant_intervals_are_skipped():
    points = np.linspace(0, 100, 16_384)[:, None]
    comparison_count = sum(
        len(a) * len(b)
        for a, b in find_candidate_interval_pairs(
            points, range(16_384), range(16_384), 0.2
        )
    )
    assert comparison_count < 16_384**2 / 25


def test_embedding_clusters_match_brute_force_across_many_blocks(
    spark, deep_tree, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_COMPONENTS", 5 * 50)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 8)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 5))
    labels = rng.choice(3, 1500, p=[0.8, 0.15, 0.05])
    vectors[1000:1200] = vectors[0] + rng.normal(0, 0.1, (200, 5))
    vectors[1200:] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_close = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(1500), np.argwhere(is_close).tolist()
    )
    rows = zip(range(1500), vectors.tolist(), labels.tolist())
    with configured(spark, NO_BROADCAST_CONF):
        embeddings_df = create_dataframe(
            spark, "vec_id bigint, embedding array<double>, label int", rows
        )
        actual = collect_sorted_rows(
            cluster_embeddings(embeddings_df, 0.98, within="label", grid_dimensions=3)
        )
    assert actual == [
        (n, is_close[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(1500)
    ]


def test_invalid_and_zero_vectors_form_singleton_clusters(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0], "a"),
        (1, [1.0, 0.0], "a"),
        (2, [1e200], "a"),
        (3, [1e-200, -0.0], "a"),
        (None, [1.0], "a"),
    ]
    rows += [(4, [1.0], "b"), (5, [1.0], None), (6, [1.0], None)]
    rows += [
        (vec_id, vector, "a") for vec_id, vector in enumerate(edge_case_vectors, 7)
    ]
    embeddings_df = with_conflicting_columns(
        create_dataframe(
            spark, "vec_id int, embedding array<double>, label string", rows
        ),
        "kept",
        "vector",
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((n, 0, n, True) for n in range(4, 19)),
    ]
    assert (
        collect_sorted_rows(cluster_embeddings(embeddings_df, 0.98, within="label"))
        == expected
    )


@pytest.mark.parametrize("width", [1, 7, 64])
def test_segment_statistics_give_distance_lower_bounds(width):
    vectors = np.random.default_rng(width).integers(-99, 99, (50, width))
    distances = [
        np.linalg.norm(level[:, None] - level, axis=2)
        for level in [*compute_segment_statistics(vectors), vectors]
    ]
    assert all(
        (coarse <= fine + 1e-9).all() for coarse, fine in zip(distances, distances[1:])
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_search_matches_brute_force_with_ties(spark, monkeypatch, metric):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 20 * 400)
    vectors = np.random.default_rng(5).integers(-2, 3, (1800, 20)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    inner_products = vectors @ vectors.T
    squared_norms = inner_products.diagonal()
    scores = (
        inner_products
        if metric == "inner_product"
        else 2 * inner_products - squared_norms - squared_norms[:, None]
    )
    expected = []
    for query_id in range(0, 1800, 4):
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query_id], kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[query_id, vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    embeddings_df = create_dataframe(
        spark, "vec_id bigint, embedding array<int>", enumerate(vectors.tolist())
    )
    assert (
        collect_sorted_rows(
            search_top_k(
                embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, 5, metric
            )
        )
        == expected
    )


def test_vector_components_saturate_on_bigint_overflow(spark):
    embeddings_df = create_dataframe(
        spark,
        "vec_id int, embedding array<float>",
        [(0, [-3e38]), (1, [3e38]), (2, [-3e38]), (3, [0.0])],
    )
    embeddings_df = embeddings_df.withColumn("embedding", quantise("embedding", 256))
    actual = collect_sorted_rows(
        search_top_k(embeddings_df.filter("vec_id = 0"), embeddings_df, 5)
    )
    assert actual == [(0, 1, 2, 2**63 - 1), (0, 2, 3, 0), (0, 3, 1, 1 - 2**63)]


def test_search_skips_invalid_vectors_and_is_exact_for_large_values(spark):
    large_value = 2**30 + 1
    rows = [
        (0, [large_value, -0.5]),
        (1, [large_value, 1.5]),
        (1, [large_value, 1.5]),
        (2, []),
        (3, [1e18]),
        (None, [9.0, 9.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [NAN, 1.0]), (7, [-INFINITY, 1.0])]
    embeddings_df = with_conflicting_columns(
        create_dataframe(spark, "vec_id int, embedding array<double>", rows),
        "score",
        "rank",
    )
    embeddings_df = embeddings_df.withColumn("embedding", quantise("embedding", 1))
    actual = collect_sorted_rows(
        search_top_k(embeddings_df.filter("vec_id in (0, 6)"), embeddings_df, 5)
    )
    assert actual == [(0, 1, 3, 2**63 - 1), (0, 2, 1, large_value**2 - 1), (0, 3, 2, 0)]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # The cosine similarities to the first vector fall on either side of the threshold, too close for float32 to resolve.
    inside = np.float32(0.2)
    outside = np.nextafter(inside, np.float32(1))
    threshold = float(np.mean(1 / np.hypot(1, np.array([inside, outside], float))))
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, float(inside)]),
        (3, [1.0, -float(outside)]),
        (4, [1.0, -0.0]),
    ]
    clusters_df = cluster_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), threshold
    )
    assert sorted(clusters_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 2, 1, False),
    ]
