"""A hierarchical index of 64-bit fingerprints for Hamming distance joins.

Follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). In Gray code order, adjacent fingerprints share most of their leading bits. Each node of a binary tree over
that order stores the bit pattern common to its subtree. The distance between two patterns is a lower bound for the
fingerprints below them and never decreases with depth, so entire subtrees can be pruned.

Distance pruning does not help inside a dense cluster of near-duplicates. There, a node pair is skipped once all its
fingerprints are in the same connected component, which avoids enumerating every pair in the cluster.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIRS_PER_BATCH = 1 << 13
_MIXED_COMPONENT = -1


def with_gray_rank(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a bigint column with its 64-bit rank in Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            col_name, F.col(col_name).bitwiseXOR(F.shiftrightunsigned(col_name, shift))
        )
    return df


class GrayIndex:
    """A binary tree over fingerprints sorted by Gray rank. Any other order gives the same matches, but is slower.

    Attributes:
        levels: one (masks, patterns) pair per level, leaves first, giving each node's shared bits and their values.
    """

    def __init__(self, fingerprints: np.ndarray, height: int) -> None:
        patterns = fingerprints.view(np.uint64)
        self.levels = [(~np.zeros_like(patterns), patterns)]
        for _ in range(height):
            masks, patterns = self.levels[-1]
            left, right = _child_indices(len(masks))
            shared_masks = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self.levels.append((shared_masks, patterns[left] & shared_masks))


def find_close_pairs(
    left: np.ndarray,
    right: np.ndarray | None,
    max_distance: int,
    match_mask: int = 0,
    get_components: Callable[[], tuple[np.ndarray, np.ndarray]] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose fingerprints are within `max_distance` bits and agree on `match_mask`.

    If `right` is None, `left` is self-joined and each pair is yielded once, including each fingerprint with itself.
    `get_components` returns the current component ids of the fingerprints on both sides. If it is provided, pairs
    already in the same component may be skipped.
    """
    is_self_join = right is None
    height = max(len(left), 0 if is_self_join else len(right)).bit_length()
    left_tree = GrayIndex(left, height)
    right_tree = left_tree if is_self_join else GrayIndex(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    subtree_components, pairs_since_refresh = None, 0
    while stack:
        # Refreshing the components scans every fingerprint, so amortise it over the pairs found since the last one.
        if get_components and pairs_since_refresh > len(left) // 4:
            subtree_components = [
                _compute_subtree_components(side, height) for side in get_components()
            ]
            pairs_since_refresh = 0
        level, left_idx, right_idx = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_tree.levels[level],
            right_tree.levels[level],
        )
        is_valid = (
            (left_idx < len(left_patterns))
            & (right_idx < len(right_patterns))
            & ((left_idx <= right_idx) | (not is_self_join))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = (
            (left_patterns[left_idx] ^ right_patterns[right_idx])
            & left_masks[left_idx]
            & right_masks[right_idx]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(match_mask) == 0
        )
        if subtree_components:
            left_component = subtree_components[0][level][left_idx]
            right_component = subtree_components[1][level][right_idx]
            is_candidate &= (left_component != right_component) | (
                left_component == _MIXED_COMPONENT
            )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            pairs_since_refresh += len(left_idx)
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
            a = 2 * left_idx[start : start + _PAIRS_PER_BATCH]
            b = 2 * right_idx[start : start + _PAIRS_PER_BATCH]
            stack.append(
                (
                    level - 1,
                    np.concatenate([a, a, a + 1, a + 1]),
                    np.concatenate([b, b + 1, b, b + 1]),
                )
            )


def _child_indices(num_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return left and right child indices for the parents of `num_nodes` nodes. An unpaired node is used as both."""
    left = np.arange(0, num_nodes, 2)
    return left, np.minimum(left + 1, num_nodes - 1)


def _compute_subtree_components(
    component_ids: np.ndarray, height: int
) -> list[np.ndarray]:
    """Return each subtree's component id by level, leaves first, or `_MIXED_COMPONENT` if it spans several."""
    levels = [component_ids]
    for _ in range(height):
        left, right = (
            levels[-1][child_idx] for child_idx in _child_indices(len(levels[-1]))
        )
        levels.append(np.where(left == right, left, _MIXED_COMPONENT))
    return levels
