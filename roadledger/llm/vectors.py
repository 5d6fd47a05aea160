"""Helpers for columns of numeric arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False))


def dimension(df: DataFrame, vector: str) -> int:
    """Length of the longest vector; shorter ones are read as ending in zeros."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of doubles."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out
