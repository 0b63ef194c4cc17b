"""Helpers for validating and deduplicating vectors and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.dedup import keep_first


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and contains only finite values."""
    components = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # Unlike higher-order functions, arrays_overlap supports codegen. A null element yields null rather than false.
    return F.arrays_overlap(components, F.lit([np.nan, np.inf, -np.inf])).eqNullSafe(
        False
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the first row per non-null `id`, ordered by the remaining columns ascending with nulls last."""
    order_by = [F.asc_nulls_last(name) for name in df.columns if name != "id"]
    return keep_first(df.dropna(subset="id"), ["id"], order_by)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
