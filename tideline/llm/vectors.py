"""Embeddings as vectors of whole numbers, for operators that must give exact results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, vector: Column, scale: int, largest: int) -> DataFrame:
    """``df`` with ``vector``: each component times ``scale``, rounded down.

    Rows go whose vector is null or empty, holds null or non-finite components, or has another
    length than most. Scaled components are held within ``largest``, so that what is computed
    from them fits 64 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.filter(finite & (F.size(vector) > 0))
    common = usable.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    bound = F.lit(float(largest))
    whole = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, -bound), bound)).cast("int"))
    return usable.filter(F.size(vector) == (common["d"] if common else 0)).withColumn("vector", whole)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of whole-number lists of one length as rows of 64-bit numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
