"""Stratified sampling without replacement.

A row is kept when its keyed uniform draw is below its class's rate. The rate
table has one row per class and is joined with a size-checked broadcast, so
rates never pass through the driver as a Python dict and the large side is
not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.functions.randomness import uniform
from brandtrace.operators import classes
from brandtrace.operators.joins import lookup_join

_RATE = "_sample_rate"


def stratified_sample(df: DataFrame, rates: DataFrame, key_cols: list[str],
                      class_col: str = classes.CLASS, seed: int = 42) -> DataFrame:
    """Keep each row with probability equal to its class's ``sample_rate``.

    Rows of classes without a rate (and NULL classes) are dropped. The draw
    is keyed on ``key_cols``, so the same seed keeps the same rows under any
    partitioning.
    """
    lookup = rates.select(F.col(class_col), F.col("sample_rate").alias(_RATE))
    joined = lookup_join(df.where(F.col(class_col).isNotNull()), lookup, class_col)
    u = uniform("sample", seed, *key_cols)
    return joined.where(u < F.col(_RATE)).drop(_RATE).select(*df.columns)


def sample_capped(df: DataFrame, key_cols: list[str], sample_size: int = 5000,
                  count_threshold: int = 100, class_col: str = classes.CLASS,
                  seed: int = 42) -> DataFrame:
    """Drop classes below ``count_threshold`` and thin the rest to about ``sample_size``."""
    rates = classes.cap_rates(df, sample_size, count_threshold, class_col)
    return stratified_sample(df, rates, key_cols, class_col, seed)


def sample_with_floor(df: DataFrame, key_cols: list[str], sample_rate: float = 0.1,
                      min_count: int = 100, class_col: str = classes.CLASS,
                      seed: int = 42) -> DataFrame:
    """Sample at one rate, lifting small classes toward ``min_count`` rows."""
    rates = classes.floor_rates(df, sample_rate, min_count, class_col)
    return stratified_sample(df, rates, key_cols, class_col, seed)
