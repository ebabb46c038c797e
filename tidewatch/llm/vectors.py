"""Embedding vectors as whole numbers, so that scores and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27
"""Components must stay below this in size, so that scores and squared distances fit into 64 bits."""


def whole_vectors(rows: DataFrame, factor: int) -> DataFrame:
    """``vec_id, label, vector``: each component of ``embedding`` times ``factor``, rounded down.

    Left out are rows whose vector is null, is empty, or holds a component that
    is null, not finite, or not below ``LARGEST`` after scaling.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * factor) < LARGEST, F.lit(False)))
    return rows.where(usable & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("int")).alias("vector"))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a matrix of 64-bit numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)
