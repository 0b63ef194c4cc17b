"""Exact co-occurrence counts for item pairs that share at least two baskets, for any basket size.

Prefix filtering avoids exploding very large baskets into pairs. The smaller of two shared baskets
cannot be either item's largest, so each item is first removed from its largest basket. Every
qualifying pair still co-occurs at least once, while the largest basket is emptied and the others keep
only items that also occur in a larger one. At most one co-occurrence per pair is lost, in the smaller
of the two items' largest baskets, and it is recovered with a lookup for each candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.dedup import find_duplicate_keys
from comptoir.operators.lookup import Lookup, enrich, lookup, build_exists_lookup
from comptoir.session import get_shuffle_partitions
from comptoir.storage.scratch import materialize

# Baskets are self-joined in chunks of about this many items to spread the work across tasks.
ITEMS_PER_CHUNK = 256


def find_frequent_pairs(df: DataFrame) -> DataFrame:
    """Return pairs `item_a` < `item_b` from (`basket`, `item`) rows, with joint and per-item counts and `lift`."""
    basket_items = materialize(df.select("basket", "item").distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    items_with_size = lookup(basket_items, basket_sizes, "basket", "inner")
    item_stats = materialize(
        items_with_size.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
    )
    is_not_largest = F.col("basket") != F.col("largest.basket")
    prefixes = materialize(
        enrich(
            items_with_size.filter("size > 1"),
            Lookup(item_stats, "item", "semi", is_not_largest),
        )
    )

    stats_lookups = [
        Lookup(
            item_stats.toDF(*[f"{name}_{side}" for name in item_stats.columns]),
            f"item_{side}",
        )
        for side in "ab"
    ]
    candidates = enrich(
        _count_cooccurrences(prefixes), *stats_lookups, costly=True
    ).select(
        "item_a",
        "item_b",
        "meetings",
        "baskets_a",
        "baskets_b",
        F.least("largest_a", "largest_b")["basket"].alias("basket"),
        F.expr("if(largest_a < largest_b, item_b, item_a)").alias("item"),
    )
    flagged_candidates = enrich(
        candidates, build_exists_lookup(basket_items, "meet_there"), costly=True
    )
    pair_count_expr = "meetings + if(meet_there, 1, 0) as baskets"
    pairs = flagged_candidates.selectExpr(
        "item_a", "item_b", pair_count_expr, "baskets_a", "baskets_b"
    )
    total_baskets = basket_sizes.agg(F.count("*")).scalar()
    lift = (
        F.expr("double(baskets)")
        * total_baskets
        / F.expr("double(baskets_a) * baskets_b")
    )
    return pairs.filter("baskets >= 2").withColumn("lift", lift)


def _count_cooccurrences(prefixes: DataFrame) -> DataFrame:
    """Count the co-occurrences of each item pair in the prefix-filtered baskets."""
    basket_items = lookup(
        prefixes, find_duplicate_keys(prefixes, ["basket"]), "basket", "inner"
    )
    num_chunks_expr = f"ceil(nb_copies / {ITEMS_PER_CHUNK})"
    salted = basket_items.selectExpr(
        "basket", f"pmod(xxhash64(item), {num_chunks_expr}) as chunk", "item as item_a"
    )
    replicated = basket_items.selectExpr(
        "basket",
        f"explode(sequence(0, {num_chunks_expr} - 1)) as chunk",
        "item as item_b",
    )
    # The join fans out, so prevent partition coalescing and a broadcast join.
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    left, right = (
        side.repartition(num_partitions, "basket", "chunk")
        for side in (salted, replicated)
    )
    pairs = left.join(right.hint("merge"), ["basket", "chunk"]).filter(
        "item_a < item_b"
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("meetings"))
