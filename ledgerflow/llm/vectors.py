"""Reading embedding vectors: which take part, and how their bytes become arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array of double) of the vectors that have a direction.

    Null and zero vectors, those that hold null or non-finite components, and rows without an
    id are left out. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & some, F.lit(False))
    )


def stacked(column) -> np.ndarray:
    """The vectors of an Arrow list column as the rows of one array. All must have the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
