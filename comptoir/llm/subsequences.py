"""The gap-weighted subsequence kernel between words, evaluated against a set of landmark words.

Follows Lodhi et al., "Text Classification using String Kernels" (2002). Word similarity is based on shared
subsequences, each down-weighted by the number of characters it skips, so an inserted character lowers the
similarity without reducing it to zero.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from comptoir.llm.texts import (
    texts_to_code_points,
    extend_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# A subsequence has SUBSEQUENCE_LENGTH characters, including word boundary markers, and skips up to MAX_GAPS others.
SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
GAP_WEIGHT = 0.8

# The normalised kernel is raised to this power, and treated as zero when the cosine is below MIN_COSINE_SIMILARITY.
KERNEL_DEGREE = 2
MIN_COSINE_SIMILARITY = 0.3

_WORDS_PER_BATCH = 1024
_HASH_BITS = 48
_GAP_BITS = 4
_CEILING_BITS = 20


class SimilarityMatrix(NamedTuple):
    """A sparse matrix of kernel values, ordered by word."""

    word: np.ndarray
    landmark: np.ndarray
    value: np.ndarray


def encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in `<` and `>`, and return the code points with the word index of each."""
    codes, offsets = texts_to_code_points(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    return codes, offsets_to_parent_indices(offsets)


class LandmarkIndex:
    """An inverted index of landmark words, so a word is compared only with landmarks that share a subsequence."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        landmark, subsequence, weight = _build_subsequence_vectors(words)
        order = np.argsort(subsequence, kind="stable")
        distinct, counts = np.unique(subsequence, return_counts=True)
        self._subsequences = pd.Index(distinct)
        self._bounds = lengths_to_offsets(counts)
        self._landmark = landmark[order]
        self._weight = weight[order]

    def __len__(self) -> int:
        return len(self.words)

    def similarities(self, words: pa.Array) -> SimilarityMatrix:
        """Compute the sparse kernel matrix between the words and the landmarks."""
        batches = [
            (np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))
        ]
        for start in range(0, len(words) if len(self) else 0, _WORDS_PER_BATCH):
            cosines = self._cosines(words[start : start + _WORDS_PER_BATCH]).ravel()
            cells = np.flatnonzero(cosines >= MIN_COSINE_SIMILARITY).astype(np.int32)
            batches.append(
                (
                    start + cells // len(self),
                    cells % len(self),
                    cosines[cells].astype(np.float32) ** KERNEL_DEGREE,
                )
            )
        return SimilarityMatrix(*map(np.concatenate, zip(*batches)))

    def within_reach(self, words: pa.Array) -> np.ndarray:
        """Return candidate word indices: a superset of the words with a non-zero kernel value for any landmark.

        This prefilter is much cheaper than `similarities`. It uses each subsequence's maximum weight across landmarks,
        and computes a word's norm as if no subsequence occurred twice; both can only overestimate a cosine.
        """
        max_weights = np.zeros(1 << _CEILING_BITS, np.float32)
        buckets = self._subsequences.to_numpy() >> (
            _HASH_BITS - _GAP_BITS - _CEILING_BITS
        )
        np.maximum.at(
            max_weights,
            buckets[offsets_to_parent_indices(self._bounds)],
            self._weight.astype(np.float32),
        )
        is_candidate = np.zeros(len(words), bool)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            codes, word_indices = encode_with_boundary_markers(
                words[start : start + _WORDS_PER_BATCH]
            )
            products, squares = np.zeros((2, len(codes)), np.float32)
            for hashes, within_word, gaps in _subsequences(codes, word_indices):
                weights = within_word * np.float32(GAP_WEIGHT**gaps)
                products += weights * max_weights.take(
                    (hashes >> np.uint64(64 - _CEILING_BITS)).view(np.int64)
                )
                squares += weights * weights
            threshold = (
                0.999
                * MIN_COSINE_SIMILARITY
                * np.sqrt(np.bincount(word_indices, squares))
            )
            is_candidate[start : start + _WORDS_PER_BATCH] = (
                np.bincount(word_indices, products) > threshold
            )
        return np.flatnonzero(is_candidate)

    def whitening(self) -> np.ndarray:
        """Return the Nyström matrix, which projects similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._cosines(self.words) ** KERNEL_DEGREE
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def _cosines(self, words: pa.Array) -> np.ndarray:
        word, subsequence, weight = _build_subsequence_vectors(words)
        entry = self._subsequences.get_indexer(subsequence)
        matched = np.flatnonzero(entry >= 0)
        starts = self._bounds[entry[matched]]
        counts = self._bounds[entry[matched] + 1] - starts
        postings = np.arange(counts.sum()) + np.repeat(
            starts - lengths_to_offsets(counts)[:-1], counts
        )
        cells = np.repeat(word[matched] * len(self), counts) + self._landmark[postings]
        products = np.repeat(weight[matched], counts) * self._weight[postings]
        return np.bincount(cells, products, len(words) * len(self)).reshape(
            len(words), len(self)
        )


def _subsequences(
    codes: np.ndarray, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield, for each gap pattern, the subsequence hash at each position, a within-word mask and the gap count."""
    span = SUBSEQUENCE_LENGTH + MAX_GAPS
    size = len(codes)
    codes = np.concatenate([codes, np.zeros(span, np.uint64)])
    padded_indices = np.concatenate(
        [word_indices, np.full(span, -1, word_indices.dtype)]
    )
    within_word = [
        word_indices == padded_indices[offset : offset + size] for offset in range(span)
    ]
    hashes = {(): extend_hashes(np.uint64(0), codes[:size])}
    for length in range(1, SUBSEQUENCE_LENGTH):
        hashes = {
            offsets: extend_hashes(
                hashes[offsets[:-1]], codes[offsets[-1] : offsets[-1] + size]
            )
            for offsets in combinations(range(1, length + MAX_GAPS + 1), length)
        }
    for offsets, pattern_hashes in hashes.items():
        yield pattern_hashes, within_word[offsets[-1]], offsets[
            -1
        ] + 1 - SUBSEQUENCE_LENGTH


def _build_subsequence_vectors(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each word's L2-normalised sparse vector, as arrays of word index, subsequence hash and weight."""
    codes, word_indices = encode_with_boundary_markers(words)
    # Pack the word index, hash and gap count into one integer so that a single sort groups equal subsequences.
    word_bits = word_indices.astype(np.uint64) << np.uint64(_HASH_BITS)
    keys = []
    for hashes, within_word, gaps in _subsequences(codes, word_indices):
        hash_bits = (
            hashes >> np.uint64(64 - _HASH_BITS + _GAP_BITS) << np.uint64(_GAP_BITS)
        )
        keys.append((word_bits | hash_bits | np.uint64(gaps))[within_word])
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    weights = (GAP_WEIGHT ** np.arange(MAX_GAPS + 1))[keys & ((1 << _GAP_BITS) - 1)]
    keys >>= _GAP_BITS
    is_new = np.diff(keys, prepend=-1) != 0
    keys = keys[is_new]
    weights = np.bincount(np.cumsum(is_new) - 1, weights)
    word = keys >> (_HASH_BITS - _GAP_BITS)
    subsequence = keys & ((1 << (_HASH_BITS - _GAP_BITS)) - 1)
    return word, subsequence, weights / np.sqrt(np.bincount(word, weights**2))[word]
