"""Jobs that build the training data: rebalanced, split tables and labelled text files."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.functions import labels as L
from brandtrace.functions import text as X
from brandtrace.operators import sampling, splits
from brandtrace.session import work_dir
from brandtrace.sources import sinks, tables
from brandtrace.sources.schemas import TRANSACTION_COLUMNS
from brandtrace.sources.tables import ROW_KEY

PREPARED_COLUMNS = TRANSACTION_COLUMNS + ["tr_description_clean", "fasttext",
                                          "class_percentile", "split"]


def with_training_line(df: DataFrame, prefix: str = L.LABEL_PREFIX, class_col: str = "tr_merchant",
                       text_col: str = "tr_description") -> DataFrame:
    """Add the cleaned narrative and the labelled training line."""
    return (df.withColumn("tr_description_clean", X.clean_description(text_col))
              .withColumn("fasttext", L.training_line(class_col, "tr_description_clean", prefix)))


def prepare(labelled: DataFrame, key_cols: list[str], sample_size: int = 5000,
            count_threshold: int = 100, seed: int = 42) -> DataFrame:
    """Capped sample of labelled rows, cleaned, labelled and split per merchant.

    Sampling comes first, so the regular expressions only run on kept rows,
    and every class is at most about ``sample_size`` rows when it is ranked.
    """
    sampled = sampling.sample_capped(labelled, key_cols, sample_size, count_threshold, seed=seed)
    split = splits.stratified_split(with_training_line(sampled), key_cols, seed=seed)
    return split


def prepare_datasets(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     seed: int = 42) -> DataFrame:
    """Write training and validation tables in one write partitioned by ``split``.

    ``<out>/split=train`` is the training table and ``<out>/split=valid`` the
    validation table. Returns both, read back from storage.
    """
    path = out_path or work_dir(spark, "datasets")
    labelled = (tables.transactions(spark, data_dir, with_row_key=True)
                      .where(F.col("tr_merchant").isNotNull()))
    prepared = prepare(labelled, [ROW_KEY], seed=seed).select(*PREPARED_COLUMNS)
    sinks.overwrite_path(prepared, path, partition_by=["split"])
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def export_fixed(labelled: DataFrame, out_root: str, count: int, key_cols: list[str],
                 seed: int = 42, class_col: str = "tr_merchant", text_col: str = "tr_description") -> str:
    """Write min(n, count) random training lines per merchant; return the new location.

    The location is ``<out_root>/final/<unique>-n-<count>.txt``, a folder of
    text shards.
    """
    chosen = splits.sample_fixed(labelled.where(F.col(class_col).isNotNull()),
                                 count, key_cols, class_col, seed)
    path = f"{out_root.rstrip('/')}/final/{uuid.uuid4().hex}-n-{int(count)}.txt"
    return sinks.write_text_lines(with_training_line(chosen, class_col=class_col, text_col=text_col), "fasttext", path)


def export_sampled(labelled: DataFrame, out_root: str, sample_rate: float, min_count: int,
                   key_cols: list[str], seed: int = 42, class_col: str = "tr_merchant",
                   text_col: str = "tr_description") -> str:
    """Write training lines sampled at ``sample_rate`` (raised for small merchants).

    The location is ``<out_root>/final/<unique>-<floor(100 * rate)>.txt``.
    """
    kept = sampling.sample_with_floor(labelled, key_cols, sample_rate, min_count, class_col, seed)
    percent = int(math.floor(100 * sample_rate))
    path = f"{out_root.rstrip('/')}/final/{uuid.uuid4().hex}-{percent}.txt"
    return sinks.write_text_lines(with_training_line(kept, class_col=class_col, text_col=text_col), "fasttext", path)


def export_fixed_training_file(spark: SparkSession, data_dir: str, count: int = 5000,
                               out_root: str | None = None, seed: int = 42) -> DataFrame:
    """Export a fixed-size training file and return its lines as read back."""
    root = out_root or work_dir(spark, "training-files")
    feed = tables.transactions(spark, data_dir, with_row_key=True)
    path = export_fixed(feed, root, count, [ROW_KEY], seed)
    return sinks.read_text_lines(spark, path)


def export_sampled_training_file(spark: SparkSession, data_dir: str, sample_rate: float = 0.1,
                                 min_count: int = 100, out_root: str | None = None,
                                 seed: int = 42) -> DataFrame:
    """Export a rate-sampled training file and return its lines as read back."""
    root = out_root or work_dir(spark, "training-files")
    feed = tables.transactions(spark, data_dir, with_row_key=True)
    path = export_sampled(feed.where(F.col("tr_merchant").isNotNull()), root, sample_rate,
                          min_count, [ROW_KEY], seed)
    return sinks.read_text_lines(spark, path)
