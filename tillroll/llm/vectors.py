"""Vectors of a table column as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_vector(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def size_of(vectors: DataFrame, vector: str) -> tuple[int, int]:
    """The number of rows, and of components of the longest vector."""
    return tuple(vectors.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(0))).first())


def whole_numbers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """The floor of ``scale`` times every component, one row per vector. Short vectors end in zeros.

    The numbers are kept as doubles, which are exact up to 2**53.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    numbers = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if (sizes == width).all():
        return numbers.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = numbers
    return out
