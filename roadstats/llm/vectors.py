"""Embedding columns as vectors of whole numbers.

Sums and products of whole numbers come out the same in any order, so results do
not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(vector: str | Column, steps: int) -> Column:
    """Each entry as floor(entry * steps); NULL for a vector that is NULL or holds
    an entry that is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("bigint")))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row for each vector; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out
