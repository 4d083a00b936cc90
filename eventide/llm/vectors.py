"""Vectors as whole numbers, so that products and distances are exact in any order of summation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components are cut to this size, so that sums of products fit 64 bits.
LARGEST = 1 << 28


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *also: str) -> DataFrame:
    """``vec_id``, ``vector`` and the columns ``also``; components are multiplied by ``scale`` and rounded down.

    Rows whose vector is null or holds a null, infinite or NaN component are left out.
    """
    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")

    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(usable).select(F.col(id_col).alias("vec_id"), F.transform(vector_col, whole).alias("vector"),
                                     *also)


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each vector; components that a vector lacks are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return filled


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, both whole numbers held as doubles."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = "f8" if largest < 1 << 53 else "i8"
    return (a.astype(kind, copy=False) @ b.astype(kind, copy=False).T).astype("i8")
