"""Which embeddings an operator can use, and how tasks see them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not NULL, holds neither NULL nor non-finite numbers, and has the commonest length."""
    ok = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    rows = vectors.where(ok & (F.size(column) > 0))
    sizes = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(column) == (sizes["size"] if sizes else 0))


def steps(column: str, per_unit: int) -> Column:
    """Every component rounded down to a whole number of steps, of which `per_unit` make 1."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * per_unit).cast("long"))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """One row per vector."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
