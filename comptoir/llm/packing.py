"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A chunk of more than capacity / (k + 1) and at most capacity / k tokens belongs to size class k, and a sequence of that
class holds exactly k chunks. This avoids searching or sorting by length: each task packs its own partition in a
streaming pass, with one open sequence per class. No tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.bpe import ID_TYPE, ByteBpe
from comptoir.llm.texts import batch_texts_by_size, sanitise_text

_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_TOKENS_PER_BATCH = 1 << 20


class DocumentChunk(NamedTuple):
    """A contiguous span of tokens from one document."""

    document: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs_df: DataFrame,
    tokenizer: ByteBpe,
    capacity: int,
    end_id: int,
    *,
    slack: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each full text, append the EOS token `end_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per chunk: the document's integer `key`; the chunk's `start` and `length` within the document's
    `doc_tokens` tokens; its `sequence_id` and `offset` in that sequence, with no gaps between chunks; and `ids`, the
    token ids as little-endian uint32. Every token belongs to exactly one chunk. Other columns are dropped.

    A document is split if it exceeds the capacity, or if it would leave more than `slack` tokens of its slot
    unused (default `capacity // 32`). With `slack=capacity`, only documents that exceed the capacity are split.

    A null or empty text produces only the EOS token. Duplicate rows are packed separately, and null keys are
    preserved. Sequence ids are unique but not consecutive. They depend on the input partitioning, but not on row
    order within a partition, so task retries produce identical output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    slack = capacity // 32 if slack is None else max(slack, 0)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for batch in batches:
            for rows, texts in batch_texts_by_size(batch["text"], cuts=()):
                for doc_id, token_ids in zip(
                    batch["key"][rows].to_pylist(),
                    tokenizer.encode(texts).to_numpy(False),
                ):
                    doc_bytes = token_ids.astype(ID_TYPE).tobytes() + eos_bytes
                    num_tokens = len(token_ids) + 1
                    for start, end in iter_chunk_spans(num_tokens, capacity, slack):
                        chunk_bytes = doc_bytes[
                            start * ID_TYPE.itemsize : end * ID_TYPE.itemsize
                        ]
                        yield DocumentChunk(
                            doc_id, start, end - start, num_tokens, chunk_bytes
                        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            harmonic_bin_pack(iter_chunks(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        while sequence_batch := list(
            islice(sequences, 1 + _TOKENS_PER_BATCH // capacity)
        ):
            yield _to_record_batch(sequence_batch)

    texts_df = docs_df.select(F.col(key).cast("bigint"), sanitise_text(text)).toDF(
        "key", "text"
    )
    schema = ", ".join(
        ["key bigint", *(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
    )
    return (
        texts_df.sortWithinPartitions("key", "text")
        .mapInArrow(pack_partition, schema)
        .withColumnRenamed("key", key)
    )


def assemble_sequences(chunks_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id`, returning `n_tokens` and `ids` padded to `capacity`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded_ids.alias("ids")
    )


def iter_chunk_spans(
    num_tokens: int, capacity: int, slack: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) spans of a document's chunks. All but the last exactly fill a slot of their size class."""
    start = 0
    while start < num_tokens:
        length = num_tokens - start
        chunks_per_sequence = capacity // length
        if chunks_per_sequence == 0 or capacity // chunks_per_sequence - length > slack:
            length = capacity // (chunks_per_sequence + 1)
        yield start, start + length
        start += length


def harmonic_bin_pack(
    chunks: Iterable[DocumentChunk], capacity: int
) -> Iterator[list[DocumentChunk]]:
    """Pack chunks into sequences by size class, yielding a sequence of class k once it holds k chunks.

    Each class may end with an incomplete sequence. The leftover chunks are packed together using first-fit decreasing.
    """
    open_sequences: dict[int, list[DocumentChunk]] = defaultdict(list)
    for chunk in chunks:
        chunks_per_sequence = capacity // chunk.length
        open_sequences[chunks_per_sequence].append(chunk)
        if len(open_sequences[chunks_per_sequence]) == chunks_per_sequence:
            yield open_sequences.pop(chunks_per_sequence)

    remaining = sorted(
        (chunk for seq in open_sequences.values() for chunk in seq),
        key=lambda chunk: -chunk.length,
    )
    while remaining:
        sequence = []
        deferred = []
        free_capacity = capacity
        for chunk in remaining:
            if chunk.length <= free_capacity:
                sequence.append(chunk)
                free_capacity -= chunk.length
            else:
                deferred.append(chunk)
        yield sequence
        remaining = deferred


def _to_record_batch(
    sequences: list[tuple[int, list[DocumentChunk]]],
) -> pa.RecordBatch:
    rows = []
    for sequence_id, chunks in sequences:
        offset = 0
        for chunk in chunks:
            rows.append(
                (
                    chunk.document,
                    chunk.start,
                    chunk.length,
                    chunk.doc_tokens,
                    sequence_id,
                    offset,
                    chunk.ids,
                )
            )
            offset += chunk.length
    *numeric_columns, token_ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in numeric_columns),
        pa.array(token_ids, pa.binary()),
    ]
    return pa.record_batch(columns, names=["key", *_NUMERIC_COLUMNS, "ids"])
