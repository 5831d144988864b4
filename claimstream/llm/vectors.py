"""Tables of vectors: the rows that can be compared, and their components as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: A larger component would not leave room for exact sums of squares in 64-bit integers.
LARGEST = 16_384.0


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers of at most ``LARGEST``; null counts as false."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, for lists of equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)


def of_length(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.where(F.size("embedding") == length)
