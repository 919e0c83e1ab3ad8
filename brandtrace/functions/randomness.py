"""Reproducible random numbers keyed on row content.

``uniform`` hashes a purpose string, a seed and key columns into a number in
[0, 1). The same seed and keys give the same draw in every run and under any
partitioning; different purposes (sampling, splitting, ranking) give
independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(purpose: str, seed: int, *keys) -> Column:
    """A uniform draw in [0, 1) from xxhash64(purpose, seed, keys...)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
