"""Vectors in array columns: which ones can be compared, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether the array is there and holds numbers only: no null, NaN or infinite component."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def stacked(vectors: pd.Series) -> np.ndarray:
    """Arrays of one length as the rows of a matrix in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components; none may be zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
