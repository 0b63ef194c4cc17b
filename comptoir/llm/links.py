"""Group linked rows into connected components without enumerating every edge of a dense component."""

import math

import numpy as np
from pyspark.sql import DataFrame

from comptoir.operators import components


class UnionFind:
    """Disjoint sets over the integers in `range(size)`. Stores one entry per element, regardless of the edge count."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each i."""
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return each element's root, which is the smallest member of its set."""
        return self._root


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a materialised edge list to `root`, the smallest node in its component. Roots are omitted.

    Larger partitions need fewer passes, so the edges are coalesced into as few partitions as the chunk size allows.
    """
    num_partitions = math.ceil(edges_df.count() / components.LINKS_PER_CHUNK)
    return (
        components.connected_components(edges_df.coalesce(num_partitions))
        if num_partitions
        else edges_df
    )
