"""Columns of vectors: which rows can be used, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def widest(vectors: DataFrame, vector: str) -> int:
    """Components of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(vector))).first()[0] or 0)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per vector; shorter vectors are filled up with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows
