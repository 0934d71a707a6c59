"""Shared steps for operators on embedding vectors."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: finite components, none null, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=64)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.default_rng([dims, seed]).normal(size=(dims, dims)))[0]


def matrix(column) -> np.ndarray:
    """A pandas column of equally long vectors as a matrix of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64)
