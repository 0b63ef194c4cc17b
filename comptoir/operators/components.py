"""Connected components for graphs of any diameter and component size.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate
until every component is a star rooted at its minimum node. The large-star step is an aggregation and
a lookup, so high-degree nodes do not become hot keys. The small-star step runs within each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.dedup import find_duplicate_keys
from comptoir.operators.lookup import Lookup, enrich
from comptoir.storage.scratch import materialize

# Approximate maximum number of edges a task holds in memory at once.
LINKS_PER_CHUNK = 1_000_000


def connected_components_by_key(node_keys: DataFrame) -> DataFrame:
    """Run `connected_components`, treating nodes that share a key as connected.

    `node_keys` has the columns `node` and `key`. Nodes that share a key are linked to its
    minimum node rather than pairwise, so there are fewer edges than input rows.
    """
    key_roots = find_duplicate_keys(
        node_keys, ["key"], F.min("node").alias("root")
    ).drop("nb_copies")
    links = enrich(
        node_keys, Lookup(key_roots, "key", "inner", F.col("node") > F.col("root"))
    )
    return connected_components(links.select("node", "root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a bigint edge list to `root`, the minimum node of its component. Roots get no row."""
    stars = materialize(_contract_locally(links))
    while not _has_converged(stars):
        relinked = (
            _large_star(stars).hint("rebalance", "node").sortWithinPartitions("node")
        )
        stars = materialize(_contract_locally(relinked))
    return stars


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return enrich(links, Lookup(min_neighbours, "root")).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every `node` points to a root exactly once and is not itself a root."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        find_duplicate_keys(endpoints, ["end"], F.max("points").alias("points"))
        .filter("points = 1")
        .isEmpty()
    )


def _contract_locally(links: DataFrame) -> DataFrame:
    """Contract each chunk of edges into stars with the same connectivity."""
    chunk_size = LINKS_PER_CHUNK

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (src != dst).any():
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        is_leaf = nodes[parent] != nodes
        return pa.record_batch(
            [nodes[is_leaf], nodes[parent][is_leaf]], names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return links.mapInArrow(contract_partition, "node bigint, root bigint")
