"""Per-class statistics: counts, minimum support and sampling rates.

All are aggregations with a map-side partial count, so a merchant that holds
a large share of the rows is reduced to one row per input partition before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASS = "tr_merchant"


def class_counts(df: DataFrame, class_col: str = CLASS) -> DataFrame:
    """Rows per class value; NULL is a group of its own."""
    return df.groupBy(class_col).agg(F.count(F.lit(1)).alias("count"))


def filter_min_support(counts: DataFrame, count_threshold: int = 100) -> DataFrame:
    """Keep classes with at least ``count_threshold`` rows."""
    return counts.where(F.col("count") >= count_threshold)


def cap_rates(df: DataFrame, sample_size: int = 5000, count_threshold: int = 100,
              class_col: str = CLASS) -> DataFrame:
    """Rates min(1, sample_size / count) for classes with enough support.

    NULL classes get no rate (they cannot be sampled by class).
    """
    counts = filter_min_support(
        class_counts(df.where(F.col(class_col).isNotNull()), class_col), count_threshold)
    rate = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("count"))
    return counts.withColumn("sample_rate", rate)


def floor_rates(df: DataFrame, sample_rate: float = 0.1, min_count: int = 100,
                class_col: str = CLASS) -> DataFrame:
    """One rate for all, raised for classes that would fall below ``min_count``.

    The raised rate is min_count / count + 0.05, clamped to 1 so no row is
    ever duplicated; the comparison count * rate < min_count is strict.
    """
    counts = class_counts(df.where(F.col(class_col).isNotNull()), class_col)
    raised = F.least(F.lit(1.0), F.lit(float(min_count)) / F.col("count") + F.lit(0.05))
    rate = (F.when(F.col("count") * F.lit(float(sample_rate)) < F.lit(float(min_count)), raised)
             .otherwise(F.lit(float(sample_rate))))
    return counts.withColumn("sample_rate", rate)
