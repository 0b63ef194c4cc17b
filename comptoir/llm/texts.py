"""Helpers for processing text columns in Arrow UDFs, in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.llm.boundaries import BoundaryFinder, any_character, word_ends

PART_BYTES = 4 << 20

_SEARCH_WINDOW_BYTES = 64 << 10


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def with_text_fields(
    df: DataFrame,
    text: Column | str,
    compute: Callable[[pa.Array], list[pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by applying `compute` to each batch of texts."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @F.arrow_udf(schema)
    def text_fields(texts: pa.Array) -> pa.Array:
        columns = compute(texts)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(columns, names)

    struct_col = text_fields(sanitise_text(text))
    return df.withColumns({name: struct_col[name] for name in names})


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the UTF-8 bytes between consecutive offsets."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    return np.frombuffer(
        str(data, "utf-8").encode("utf-32-le"), np.uint32
    ), any_character(data)


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit each text."""
    data, offsets = utf8_view(texts)
    code_points, char_starts = decode_code_points(data)
    return code_points, np.searchsorted(char_starts, offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert list offsets to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to list offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one code point. Only the high bits of the result are well mixed."""
    return (hashes + code_points) * np.uint64(0x9E3779B97F4A7C15)


def batch_texts_by_size(
    texts: pa.Array,
    target_bytes: int = PART_BYTES,
    cuts: Sequence[BoundaryFinder] = (word_ends,),
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield batches of about `target_bytes`, each paired with the slice of input rows it covers.

    An oversized text is yielded as consecutive single-row batches. It is split using the first finder in `cuts` that
    matches shortly after the target size. A segment with no boundary is left unsplit.
    """
    data, offsets = utf8_view(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + target_bytes, "right") - 1,
        )
        bounds = offsets[start : stop + 1].copy()
        while split_offset := _find_next_boundary(
            data[bounds[0] : bounds[-1]], target_bytes, cuts
        ):
            yield slice(start, stop), split_at_offsets(
                data, np.array([bounds[0], bounds[0] + split_offset])
            )
            bounds[0] += split_offset
        yield slice(start, stop), split_at_offsets(data, bounds)
        start = stop


def _find_next_boundary(
    data: np.ndarray, min_offset: int, cuts: Sequence[BoundaryFinder]
) -> int | None:
    for start in range(min_offset, len(data), _SEARCH_WINDOW_BYTES):
        window = data[start : start + _SEARCH_WINDOW_BYTES]
        # In the final partial window, prefer the end of the text to any fallback boundary.
        for find_boundaries in (
            cuts if len(window) == _SEARCH_WINDOW_BYTES else cuts[:1]
        ):
            if len(boundaries := find_boundaries(window)):
                return start + boundaries[0]
    return None
