"""Token counting with Arrow UDFs that batch-encode texts and return only the lengths.

Batches are sized by bytes, and texts are split at word boundaries, which common tokenizers do not merge across.
This keeps memory usage independent of the longest text, even one without spaces, and lets repeated segments be
encoded once per batch. If word boundaries are unsafe for a tokenizer, texts are split only at spaces. If spaces
are also unsafe, texts are encoded whole.
"""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from comptoir.llm.boundaries import (
    PUNCTUATION,
    BoundaryFinder,
    splits_any_token,
    spaces,
    word_ends,
)
from comptoir.llm.texts import (
    batch_texts_by_size,
    split_at_offsets,
    lengths_to_offsets,
    utf8_view,
    with_text_fields,
)
from comptoir.llm.vocabularies import resolve_vocabulary_path

SPLIT_BYTES = 16 << 20

# The tokenizer libraries use about 100 bytes of memory per input byte.
ENCODE_BYTES = 128 << 10

_PROBE_TEXTS = [
    "One word,  then\ttwo's \n 12 345 ΟΔΟΣ e\u0301 \u0301 漢字 !? ",
    " a b",
    "a\n\nb c   d",
]
_PROBE_TEXTS += map(
    "".join,
    product(
        ["the", "x" * 120, "19", "漢字", "so."],
        [*PUNCTUATION, *"\t\n", "20"],
        ["", "s", "\n"],
    ),
)
# Matches a token with a space after a non-whitespace character, as common vocabularies encode them.
_CROSS_WORD_PATTERN = re.compile(r"[^ ▁ĠĊĉčÂł][ ▁Ġ]")


class TokenCounter(ABC):
    """Counts tokens as a tokenizer's own library does, without added special tokens, truncation or padding.

    Attributes:
        boundaries: the most granular boundary finder that splits no token and preserves the token counts of the
            probe texts, or None if none qualifies.
    """

    @staticmethod
    def from_file(file: str | Path) -> "TokenCounter":
        """Load a counter from a SentencePiece `.model` file or a `tokenizers` JSON file."""
        path = resolve_vocabulary_path(file)
        return (
            _SentencePieceCounter(path)
            if path.suffix == ".model"
            else _TokenizersCounter(path)
        )

    def __init__(self, vocab: list[str], lead_in: str) -> None:
        """Select a safe boundary finder for `vocab`. `lead_in` is the prefix the tokenizer adds to each text."""
        self._lead_in = lead_in
        finders = (
            () if any(map(_CROSS_WORD_PATTERN.search, vocab)) else (word_ends, spaces)
        )
        self.boundaries = next(
            (finder for finder in finders if self._is_safe(finder, vocab)), None
        )

    @property
    def splits_safely(self) -> bool:
        """Whether long texts can be split without changing their token counts."""
        return self.boundaries is not None

    @abstractmethod
    def _whole_lengths(self, texts: list[str]) -> list[int]:
        """Return the token count of each text, encoded without splitting."""

    def _stretch_lengths(self, segments: list[str]) -> list[int]:
        """Return the token count of each segment when encoded as part of a longer text."""
        return self._whole_lengths(segments)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        if self.splits_safely:
            return self._count_split(texts, self.boundaries)
        return self._in_batches(texts, self._whole_lengths)

    def _is_safe(self, finder: BoundaryFinder, vocab: list[str]) -> bool:
        counts_match = self._count_split(
            pa.array(_PROBE_TEXTS), finder
        ).tolist() == self._whole_lengths(_PROBE_TEXTS)
        return counts_match and not splits_any_token(finder, vocab)

    def _count_split(self, texts: pa.Array, finder: BoundaryFinder) -> np.ndarray:
        if self._lead_in:
            texts = pc.if_else(
                pc.equal(texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, self._lead_in),
            )
        counts = np.zeros(len(texts), np.int64)
        for row_slice, batch in batch_texts_by_size(texts, SPLIT_BYTES, [finder]):
            data, offsets = utf8_view(batch)
            split_offsets = np.sort(
                np.concatenate([offsets, finder(data)]), kind="stable"
            )
            segments = split_at_offsets(data, split_offsets).dictionary_encode()
            lengths = self._in_batches(segments.dictionary, self._stretch_lengths)
            counts[row_slice] += np.diff(
                lengths_to_offsets(lengths[segments.indices.to_numpy()])[
                    np.searchsorted(split_offsets, offsets)
                ]
            )
        return counts

    @staticmethod
    def _in_batches(
        texts: pa.Array, lengths_of: Callable[[list[str]], list[int]]
    ) -> np.ndarray:
        lengths = np.zeros(len(texts), np.int64)
        for row_slice, batch in batch_texts_by_size(texts, ENCODE_BYTES, cuts=()):
            lengths[row_slice] = lengths_of(batch.to_pylist())
        return lengths


class _TokenizersCounter(TokenCounter):
    def __init__(self, path: Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(list(self._tokenizer.get_vocab()), lead_in="")

    def _whole_lengths(self, texts: list[str]) -> list[int]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceCounter(TokenCounter):
    def __init__(self, path: Path) -> None:
        self._processor = SentencePieceProcessor(model_proto=path.read_bytes())
        non_byte_ids = [
            piece_id
            for piece_id in range(len(self._processor))
            if not self._processor.is_byte(piece_id)
        ]
        super().__init__(self._processor.id_to_piece(non_byte_ids), lead_in=" ")

    def _whole_lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def _stretch_lengths(self, segments: list[str]) -> list[int]:
        # Prepend a dummy word to absorb the leading space that SentencePiece adds to every input.
        prefix_length, *lengths = self._whole_lengths(
            [f"a{segment}" for segment in ["", *segments]]
        )
        return [length - prefix_length for length in lengths]


def count_tokens(
    docs: DataFrame, counter: TokenCounter, *, text: str = "text"
) -> DataFrame:
    """Add or replace `n_bytes` (UTF-8) and `n_tokens`, computed over each full text without a shuffle.

    Both are 0 for null or empty text. Special token strings are counted as the tokenizer's library counts them.
    """

    def compute_counts(texts: pa.Array) -> list[pa.Array]:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(counter.count(texts)),
        ]

    return with_text_fields(
        docs, text, compute_counts, "n_bytes bigint, n_tokens bigint"
    )
