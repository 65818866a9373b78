"""Embedding vectors as whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that 1 is divided into.
SCALE = 256


def whole_vectors(table: DataFrame) -> DataFrame:
    """``table`` with ``x``, the whole numbers ``floor(256 * component)``, in place of ``embedding``.

    Rows whose vector is null, empty or holds a null or non-finite component are left out,
    and so are vectors of another length than most have; on a tie the longer ones stay.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = table.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    length = F.size("embedding")
    usual = kept.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return kept.where(length == (usual["length"] if usual else 0)).withColumn("x", x).drop("embedding")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
