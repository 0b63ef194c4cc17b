"""Detection of target words obfuscated with inserted spaces, inserted letters, or both.

Ordinary text such as `worth less` or `mormon` can match by accident, so detection uses a noisy channel model
(Kernighan et al., 1990): a span matches only if it is more likely to be an obfuscated target than ordinary text.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from comptoir.llm.subsequences import encode_with_boundary_markers
from comptoir.llm.texts import (
    extend_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Prior probability that a word is obfuscated, and the size of the alphabet that inserted letters are drawn from.
_OBFUSCATION_PRIOR = 1e-5
_ALPHABET_SIZE = 26

# Prior probability that a word is a random string, such as a key, which could contain any short word by chance.
_RANDOM_PROBABILITY = 1e-3

# Maximum n-gram order, and the pseudo-count given to the next lower order when smoothing.
_NGRAM_ORDER = 4
_SMOOTHING = 5


class CharNgramModel:
    """A character n-gram model fitted on distinct words and their frequencies."""

    def __init__(self, words: pa.Array, word_counts: np.ndarray) -> None:
        codes, word_indices = encode_with_boundary_markers(words)
        weights = word_counts[word_indices]
        counts = [
            pd.Series(weights[within_word]).groupby(hashes[within_word]).sum()
            for hashes, within_word in _iter_ngram_hashes(codes, word_indices)
        ]
        self._counts = pd.concat(counts).groupby(level=0).sum()
        self._total = weights.sum()

    def surprise(self, words: pa.Array) -> np.ndarray:
        """Return the surprisal (negative log probability) of each word."""
        codes, word_indices = encode_with_boundary_markers(words)
        probs = np.full(len(codes), 1 / _ALPHABET_SIZE)
        context_counts = self._total
        for hashes, within_word in _iter_ngram_hashes(codes, word_indices):
            counts = self._counts.reindex(hashes, fill_value=0).to_numpy()
            probs = np.where(
                within_word,
                (counts + _SMOOTHING * probs) / (context_counts + _SMOOTHING),
                probs,
            )
            context_counts = np.roll(counts, 1)
        is_predicted = np.diff(word_indices, prepend=-1) == 0
        ngram_log_probs = np.bincount(
            word_indices, np.log(probs) * is_predicted, len(words)
        )
        random_log_probs = math.log(_RANDOM_PROBABILITY) - np.bincount(
            word_indices, is_predicted, len(words)
        ) * math.log(_ALPHABET_SIZE)
        return -np.logaddexp(ngram_log_probs, random_log_probs)


class _Shapes(NamedTuple):
    """Per-word features: first and last letter, length with and without consecutive repeats, and hashed letter bitmask."""

    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    unrepeated: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Shapes":
        codes, word_indices = encode_with_boundary_markers(words)
        codes = codes.astype(np.int64)
        offsets = lengths_to_offsets(np.bincount(word_indices))
        collapsed_lengths = (
            np.add.reduceat(np.diff(codes, prepend=-1) != 0, offsets[:-1]) - 2
        )
        letter_masks = np.bitwise_or.reduceat(1 << codes % 63, offsets[:-1])
        return cls(
            codes[offsets[:-1] + 1],
            codes[offsets[1:] - 2],
            np.diff(offsets) - 2,
            collapsed_lengths,
            letter_masks,
        )


class ObfuscationDetector:
    """Detects obfuscated forms of the non-empty words in `targets`, using `ngram_model` to score ordinary text."""

    def __init__(self, targets: pa.Array, ngram_model: CharNgramModel) -> None:
        self._targets = targets.to_pylist()
        self._shapes = _Shapes.of(targets)
        self._spelling = ngram_model

    def find(
        self, words: pa.Array, word_indices: np.ndarray, sentence_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, inclusive end, target index) for each span of words that matches a target, shortest first.

        `word_indices` and `sentence_indices` map each position to a non-empty word and its sentence. A match shares its
        target's first and last letter, contains it as a subsequence, and has no more words than the target has letters.
        """
        for start, end, target_index in self._likely_runs(
            words, word_indices, sentence_indices
        ):
            letters = iter(
                "".join(words[index].as_py() for index in word_indices[start : end + 1])
            )
            if all(letter in letters for letter in self._targets[target_index]):
                yield start, end, target_index

    def _likely_runs(
        self, words: pa.Array, word_indices: np.ndarray, sentence_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidate spans for `find` without checking the order of the inner letters."""
        target_features = self._shapes
        word_features = _Shapes.of(words)
        word_surprisals = self._spelling.surprise(words)
        bucket_keys, bucket_sizes = np.unique(
            target_features.first << 32 | target_features.last, return_counts=True
        )
        bucket_keys = pd.Index(bucket_keys)
        target_order = np.lexsort((target_features.last, target_features.first))
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        first_chars = word_features.first[word_indices]
        last_chars = word_features.last[word_indices]
        next_sentence_indices = np.append(sentence_indices[1:], -1)
        repeats_prev_char = first_chars == np.roll(last_chars, 1)
        char_offsets = lengths_to_offsets(word_features.length[word_indices])
        collapsed_offsets = lengths_to_offsets(
            word_features.unrepeated[word_indices] - repeats_prev_char
        )

        starts = np.flatnonzero(np.isin(first_chars, target_features.first))
        span_surprisals = np.zeros(len(starts))
        letter_masks = np.zeros(len(starts), np.int64)
        for num_spaces in range(target_features.length.max()):
            ends = starts + num_spaces
            span_surprisals = span_surprisals + word_surprisals[word_indices[ends]]
            letter_masks = letter_masks | word_features.letters[word_indices[ends]]
            bucket_indices = bucket_keys.get_indexer(
                first_chars[starts] << 32 | last_chars[ends]
            )
            matched_spans = np.flatnonzero(bucket_indices >= 0)
            candidate_targets = pa.LargeListArray.from_arrays(
                bucket_offsets, target_order
            ).take(bucket_indices[matched_spans])
            span_indices = matched_spans[
                offsets_to_parent_indices(candidate_targets.offsets.to_numpy())
            ]
            target_indices = candidate_targets.flatten().to_numpy()
            is_candidate = (
                target_features.letters[target_indices] & ~letter_masks[span_indices]
                == 0
            ) & (num_spaces < target_features.length[target_indices])
            span_indices = span_indices[is_candidate]
            target_indices = target_indices[is_candidate]

            # Each insertion costs log(target length) for its position, plus log(alphabet size) unless it is a space or a repeat.
            candidate_starts = starts[span_indices]
            candidate_ends = ends[span_indices]
            num_insertions = (
                num_spaces
                + char_offsets[candidate_ends + 1]
                - char_offsets[candidate_starts]
                - target_features.length[target_indices]
            )
            num_new_letters = (
                collapsed_offsets[candidate_ends + 1]
                - collapsed_offsets[candidate_starts]
                + repeats_prev_char[candidate_starts]
                - target_features.unrepeated[target_indices]
            )
            cost = num_insertions * np.log(
                target_features.length[target_indices]
            ) + num_new_letters * math.log(_ALPHABET_SIZE)
            is_likely = span_surprisals[span_indices] > cost + math.log(
                len(self._targets) / _OBFUSCATION_PRIOR
            )
            yield from zip(
                candidate_starts[is_likely],
                candidate_ends[is_likely],
                target_indices[is_likely],
            )
            can_extend = sentence_indices[ends] == next_sentence_indices[ends]
            starts = starts[can_extend]
            span_surprisals = span_surprisals[can_extend]
            letter_masks = letter_masks[can_extend]


def _iter_ngram_hashes(
    codes: np.ndarray, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hashes of the n-grams ending at each character and a mask of those within one word."""
    hashes = np.zeros(len(codes), np.uint64)
    pos_in_word = np.arange(len(codes)) - np.searchsorted(word_indices, word_indices)
    for context_length in range(_NGRAM_ORDER):
        hashes = extend_hashes(np.roll(hashes, 1), codes)
        yield hashes, pos_in_word >= context_length
