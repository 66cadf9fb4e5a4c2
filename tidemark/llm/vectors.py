"""Reading columns of vectors, checking them, and handing them to numpy.

Vectors of a column should have one length. A shorter one counts as if zeros followed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` as doubles. It is NULL where the vector is, or where it holds NULLs or anything not finite."""
    v = F.col(vector).cast("array<double>")
    return df.select(key, F.when(F.forall(v, _finite), v).alias("vector"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)


def longest(df: DataFrame) -> int:
    """The greatest length in column ``vector``, 0 if there is none."""
    return df.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Vectors as the rows of a matrix."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == length).all():
        return values.reshape(len(vectors), length)
    out = np.zeros((len(vectors), length), values.dtype)
    out[np.arange(length) < sizes[:, None]] = values
    return out
