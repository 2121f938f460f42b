"""Embedding vectors as tables and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` is filled with finite numbers and as long as most such vectors are.

    Of lengths that are equally frequent, the largest counts.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = rows.where(finite & (F.size(vector) > 0))
    usual = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(vector) == (usual["size"] if usual else 0))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays without nulls, one row each."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1) if len(whole) else np.empty((0, 0))
