"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(vector: str) -> Column:
    """True for vectors that aren't null and hold neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def shape(rows: DataFrame, vector: str) -> tuple[int, float, int]:
    """(width, largest magnitude of a component, rows) of the commonest vector length, ties to the shorter; zeros without rows."""
    size = F.size(vector).alias("width")
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x).cast("double")))
    found = rows.groupBy(size).agg(F.count("*").alias("n"), F.max(largest).alias("largest")).where("width > 0")
    first = found.orderBy(F.desc("n"), "width").first()
    return (first["width"], first["largest"], first["n"]) if first else (0, 0.0, 0)


def scaled(column: pa.Array | pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row for each vector, as whole numbers in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(-1, width)
