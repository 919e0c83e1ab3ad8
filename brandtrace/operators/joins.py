"""Joining a large table to a small per-key lookup table.

The lookup side (per-merchant rates, per-class counts, ...) is materialised
first with ``checkpoint()`` in the shared checkpoint folder, and its row count
is checked. Below the limit it is broadcast, so the large side is never
shuffled and a merchant holding a third of all rows costs nothing extra.
Above the limit the join falls back to a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.session import checkpoint_root, freed_shuffles

# At ~100 bytes per row this keeps a broadcast table well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                null_safe: bool = False, materialised: bool = False) -> DataFrame:
    """Join ``big`` to the per-key table ``small``; broadcast only after a size check.

    With ``null_safe`` a NULL key matches a NULL key (NULL is a group of its
    own); the key columns of the result are those of ``big``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not materialised:
        small = materialise(small)
    side = F.broadcast(small) if small.count() <= max_broadcast_rows else small
    if not null_safe:
        return big.join(side, keys, how)
    renamed = side
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_lookup_{k}")
    cond = reduce(lambda a, b: a & b,
                  [big[k].eqNullSafe(renamed[f"_lookup_{k}"]) for k in keys])
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_lookup_{k}" for k in keys])
