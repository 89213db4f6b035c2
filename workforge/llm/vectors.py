"""Embedding vectors as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and each component is a finite number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(whole, F.lit(False))


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def as_matrix(column: pa.Array, width: int, dtype: type = np.int64) -> np.ndarray:
    """A list column as a matrix of ``width`` columns; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), dtype=dtype)
    out[np.arange(width) < lengths.reshape(-1, 1)] = column.flatten().to_numpy(zero_copy_only=False)
    return out
