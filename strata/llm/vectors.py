"""Embedding vectors as whole numbers, so that distances and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from strata.workspace import Lakehouse

#: Scaled components are held to this size, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector_column: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if a component is null or not finite."""
    vector = F.transform(vector_column, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-LARGEST)), F.lit(LARGEST))).cast("int"))
    return F.when(F.forall(vector_column, lambda x: F.abs(x) < float("inf")), vector)


def store_vectors(vectors: DataFrame, store: Lakehouse, name: str) -> tuple[DataFrame, int]:
    """Write the rows whose ``values`` are not null, and tell the length of the longest of them."""
    rows = store.save(vectors.where("values IS NOT NULL"), name)
    return rows, rows.agg(F.max(F.size("values"))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < pc.list_value_length(column).to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy()
    return rows
