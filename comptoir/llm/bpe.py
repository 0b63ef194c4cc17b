"""Byte-level BPE encoding and decoding, producing the same token ids as the `tokenizers` library.

Short words are merged using contiguous arrays of token offsets and adjacent-pair ranks. Each step scans for
the lowest rank, removes the boundary within that pair, and recomputes the two neighbouring ranks.
This is vectorised over the distinct words of a batch, with one matrix row per word. Scanning is quadratic in word
length, so long words use a heap instead, with the same result.
"""

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.boundaries import splits_any_token, spaces, word_ends
from comptoir.llm.pretokens import build_character_class_table, find_word_starts
from comptoir.llm.texts import (
    PART_BYTES,
    batch_texts_by_size,
    split_at_offsets,
    lengths_to_offsets,
    utf8_view,
    with_text_fields,
)
from comptoir.llm.vocabularies import resolve_vocabulary_path

SHORT_WORD_BYTES = 128

# Token files store ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1
_IDS_PER_BATCH = 1 << 20


class ByteBpe:
    """A byte-level BPE tokenizer that loads its vocabulary and merges from a `tokenizers` JSON file.

    Raises ValueError if the file configures any text processing beyond standard byte-level pre-tokenization.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(resolve_vocabulary_path(path).read_bytes())
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        symbol_to_byte = _build_symbol_to_byte_map()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._kinds = build_character_class_table()
        self._byte_ids = np.array(
            [
                vocabulary[symbol]
                for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)
            ],
            np.int32,
        )
        self._pairs_by_rank = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._cuts = [
            finder
            for finder in (word_ends, spaces)
            if not splits_any_token(finder, map(bytes.decode, self._added))
        ]
        id_to_bytes = {token_id: text for text, token_id in self._added.items()}
        id_to_bytes |= {
            i: bytes(map(symbol_to_byte.get, token))
            for token, i in vocabulary.items()
            if i not in id_to_bytes
        }
        # Unknown ids map to an empty sentinel entry after the highest id.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special-token strings are encoded as the corresponding token."""
        token_counts = np.zeros(len(texts), np.int64)
        ids = [pa.array([], pa.int32())]
        for rows, batch in batch_texts_by_size(texts, PART_BYTES, self._cuts):
            data, offsets = utf8_view(batch)
            added_spans = np.array(
                list(self._added_spans(data, offsets)), np.int64
            ).reshape(-1, 2)
            starts = find_word_starts(data, offsets, added_spans, self._kinds)
            words = split_at_offsets(
                data, np.append(starts, len(data))
            ).dictionary_encode()
            ids_per_word = self._encode_words(words.dictionary).take(words.indices)
            token_counts[rows] += np.diff(
                ids_per_word.offsets.to_numpy()[np.searchsorted(starts, offsets)]
            )
            ids.append(ids_per_word.flatten())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), pa.concat_arrays(ids)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids. Unknown and null ids are skipped, and incomplete characters become U+FFFD."""
        unknown_id = len(self._spellings) - 1
        texts = [pa.array([], pa.string())]
        id_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        batch_starts = np.flatnonzero(
            np.diff(id_offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(ids)]):
            flat_ids = ids[start:end].flatten().fill_null(unknown_id).to_numpy()
            data, offsets = utf8_view(
                self._spellings.take(
                    np.where(
                        (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
                    )
                )
            )
            text_offsets = offsets[id_offsets[start : end + 1] - id_offsets[start]]
            texts.append(
                pa.array(
                    [
                        str(data[a:b], "utf-8", "replace")
                        for a, b in zip(text_offsets, text_offsets[1:])
                    ],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    def _added_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        if self._added and pattern.search(data):
            for start, end in zip(offsets, offsets[1:]):
                yield from (
                    match.span() for match in pattern.finditer(data, start, end)
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to distinct words. `ids` holds each token's id at its first byte and `_DELETED` elsewhere."""
        data, offsets = utf8_view(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1].astype(np.int32)
        lengths = np.diff(offsets)
        for text, token_id in self._added.items():
            if (word_index := words.index(text.decode()).as_py()) >= 0:
                ids[offsets[word_index] : offsets[word_index + 1]] = _DELETED
                ids[offsets[word_index]], lengths[word_index] = token_id, 1
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short_words(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            ids[start : start + length] = self._merge_long_word(
                ids[start : start + length]
            )
        token_starts = np.flatnonzero(ids != _DELETED)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids[token_starts]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs_by_rank.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place. Each iteration applies one merge to every mergeable word of `num_tokens` tokens."""
        max_length = lengths.max(initial=1)
        offsets, ranks = np.empty((0, max_length), np.int32), np.empty(
            (0, max_length - 1), np.int32
        )
        for num_tokens in range(max_length, 1, -1):
            columns = np.arange(num_tokens, dtype=np.int32)
            new_offsets = starts[lengths == num_tokens, None] + columns
            offsets = np.concatenate([offsets, new_offsets])
            ranks = np.concatenate(
                [ranks, self._ranks(ids[new_offsets[:, :-1]], ids[new_offsets[:, 1:]])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            offsets, ranks, merge_pos, min_ranks = (
                values[min_ranks != _NO_MERGE]
                for values in (offsets, ranks, merge_pos, min_ranks)
            )
            rows = np.arange(len(merge_pos))
            ids[offsets[rows, merge_pos]], ids[offsets[rows, merge_pos + 1]] = (
                self._merged_ids[min_ranks],
                _DELETED,
            )
            keep_mask = columns != merge_pos[:, None] + 1
            offsets, ranks = offsets[keep_mask].reshape(
                len(merge_pos), num_tokens - 1
            ), ranks[keep_mask[:, 1:]].reshape(len(merge_pos), num_tokens - 2)

            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < num_tokens - 2))
                pair_pos = pair_pos[rows]
                ranks[rows, pair_pos] = self._ranks(
                    ids[offsets[rows, pair_pos]], ids[offsets[rows, pair_pos + 1]]
                )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs_by_rank.tolist())}

    def _merge_long_word(self, byte_ids: np.ndarray) -> array:
        size = len(byte_ids)
        ids = array("i", byte_ids.tobytes())
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))

        def get_pair_rank(start: int) -> int:
            if next_pos[start] == size:
                return _NO_MERGE
            return self._rank_of_pair.get(
                ids[start] << 32 | ids[next_pos[start]], _NO_MERGE
            )

        ranks = array("i", self._ranks(byte_ids[:-1], byte_ids[1:]).tobytes())
        ranks.append(_NO_MERGE)
        heap = [
            rank << 32 | start for start, rank in enumerate(ranks) if rank != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 1 << 32)
            if rank == ranks[start]:
                right_pos = next_pos[start]
                ids[start], ids[right_pos], ranks[right_pos] = (
                    int(self._merged_ids[rank]),
                    _DELETED,
                    _NO_MERGE,
                )
                next_pos[start], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    start,
                )
                for pair_pos in {max(prev_pos[start], 0), start}:
                    ranks[pair_pos] = get_pair_rank(pair_pos)
                    if ranks[pair_pos] != _NO_MERGE:
                        heapq.heappush(heap, ranks[pair_pos] << 32 | pair_pos)
        return ids


def encode_texts(
    docs_df: DataFrame, tokenizer: ByteBpe, *, text: str = "text"
) -> DataFrame:
    """Add or replace the `ids` column with each text's token ids. Null and empty texts produce an empty array.

    Does not add special tokens, truncate or pad. No shuffle is required.
    """
    return with_text_fields(
        docs_df, text, lambda texts: [tokenizer.encode(texts)], "ids array<int>"
    )


def decode_ids(df: DataFrame, tokenizer: ByteBpe, *, ids: str = "ids") -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from each array of token ids.

    Special tokens are kept in the output. A null array decodes to an empty string; unknown and null ids are skipped.
    """

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return df.withColumn("decoded", decode(ids))


def encode_and_decode(
    docs_df: DataFrame, tokenizer: ByteBpe, *, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding `ids` (packed `ID_TYPE` bytes, as in a token file) and `decoded`.

    Handles rows like `encode_texts` followed by `decode_ids`, but needs one Python worker per task instead of two.
    """

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        packed = [pa.array([], pa.binary())]
        decoded = [pa.array([], pa.string())]
        for _, batch in batch_texts_by_size(texts, cuts=()):
            ids = tokenizer.encode(batch)
            packed.append(
                pa.array(
                    [row.astype(ID_TYPE).tobytes() for row in ids.to_numpy(False)],
                    pa.binary(),
                )
            )
            decoded.append(tokenizer.decode(ids))
        return [pa.concat_arrays(packed), pa.concat_arrays(decoded)]

    return with_text_fields(docs_df, text, round_trip, "ids binary, decoded string")


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable non-space bytes use their own character; the rest use U+0100 onwards."""
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
    return {chr(byte): byte for byte in printable_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("the file does not describe a plain byte-level BPE tokenizer")
