"""Per-class random-order percentiles, train/validation split and fixed-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.functions.randomness import uniform
from brandtrace.operators.classes import CLASS
from brandtrace.operators.ranking import CHUNK_ROWS, rank_within_groups, rounded_percentile

TRAIN_SHARE = 0.9


def class_percentile(df: DataFrame, key_cols: list[str], class_col: str = CLASS,
                     seed: int = 42, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``class_percentile``: random-order (rank-1)/(n-1) within the class.

    Rounded half-even to 4 decimals; 0 for a class of one row; NULL classes
    are ranked as one class.
    """
    ranked = rank_within_groups(df, [class_col], uniform("split", seed, *key_cols),
                                key_cols, chunk_rows)
    return (ranked.withColumn("class_percentile", rounded_percentile("_rank", "_n"))
                  .drop("_rank", "_n"))


def split_label(percentile_col: str = "class_percentile", share: float = TRAIN_SHARE):
    """'train' below the share, else 'valid'."""
    return F.when(F.col(percentile_col) < F.lit(share), "train").otherwise("valid")


def stratified_split(df: DataFrame, key_cols: list[str], class_col: str = CLASS,
                     seed: int = 42, share: float = TRAIN_SHARE,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``class_percentile`` and ``split`` ('train' / 'valid') per row."""
    ranked = class_percentile(df, key_cols, class_col, seed, chunk_rows)
    return ranked.withColumn("split", split_label("class_percentile", share))


def sample_fixed(df: DataFrame, k: int, key_cols: list[str], class_col: str = CLASS,
                 seed: int = 42, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exactly min(n, k) random rows per class (NULL is a class)."""
    ranked = rank_within_groups(df, [class_col], uniform("fixed", seed, *key_cols),
                                key_cols, chunk_rows, limit=k)
    return ranked.drop("_rank", "_n")


def valid_count(rows_col: str = "rows", share: float = TRAIN_SHARE) -> F.Column:
    """Validation rows a class of ``rows`` rows gets under the rounded-percentile cut.

    Rank i is valid when round_half_even(10000 (i-1)/(m-1)) >= 10000 * share,
    i.e. when 20000 (i-1) >= (20000 * share - 1) (m-1); a one-row class has none.
    """
    cut = int(round(20000 * share)) - 1
    m = f"CAST({rows_col} AS BIGINT)"
    first_valid = f"(({cut} * ({m} - 1) + 19999) div 20000)"
    return F.expr(f"CASE WHEN {m} <= 1 THEN 0L ELSE {m} - {first_valid} END")
