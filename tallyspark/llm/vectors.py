"""Columns of vectors: which rows have usable ones, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and holds only numbers: no null, NaN or infinity. An empty one does."""
    number = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def scaled(vector: Column, scale: int, shift: int = 0) -> Column:
    """Every component ``c`` as the whole number ``floor(scale * c) + shift``, computed in double precision."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def matrix(vectors: pd.Series, width: int, fill: int = 0) -> np.ndarray:
    """Vectors of whole numbers as the rows of a matrix; shorter ones are filled up."""
    out = np.full((len(vectors), width), fill, np.int64)
    sizes = np.array([len(v) for v in vectors], np.int64)
    if sizes.sum():
        out[np.arange(width) < sizes[:, None]] = np.concatenate(vectors.to_list())
    return out
