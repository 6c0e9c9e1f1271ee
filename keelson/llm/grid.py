"""Embedding vectors on a grid of whole numbers, so that sums and distances are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid_points(vectors: DataFrame, scale: int = 64, offset: int = 0) -> DataFrame:
    """``vec_id, x`` of the rows of ``vectors`` (``vec_id``, ``embedding``) with a finite vector.

    Each entry ``c`` becomes the long ``floor(scale * c) + offset``. Rows whose vector is null or
    empty, or holds null or non-finite entries, are left out; other rows stay, repeated ones too.
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    return usable.select("vec_id", F.transform(entries, lambda c: F.floor(c * float(scale)) + offset).alias("x"))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a batch as rows of one matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, 0), np.int64)
