"""Jobs that rebalance and split merchant classes.

Random draws are keyed on each row's values, so the same seed picks the same
rows however the input is stored, and exact copies of a row are decided
independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.operators import classes, sampling, splits
from brandtrace.session import work_dir
from brandtrace.sources import sinks, tables
from brandtrace.sources.schemas import RAW_COLUMNS
from brandtrace.sources.tables import ROW_KEY

KEY = [ROW_KEY]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transactions(spark, data_dir, with_row_key=True)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).where(F.col("tr_merchant").isNotNull())


def stratified_sample(spark: SparkSession, data_dir: str, sample_size: int = 5000,
                      count_threshold: int = 100, seed: int = 42) -> DataFrame:
    """Keep each row with its merchant's capped rate; merchants without a rate vanish."""
    feed = _feed(spark, data_dir)
    rates = classes.cap_rates(feed, sample_size, count_threshold)
    return sampling.stratified_sample(feed, rates, KEY, seed=seed).select(*RAW_COLUMNS)


def sample_capped(spark: SparkSession, data_dir: str, sample_size: int = 5000,
                  count_threshold: int = 100, seed: int = 42) -> DataFrame:
    return (sampling.sample_capped(_labelled(spark, data_dir), KEY, sample_size,
                                   count_threshold, seed=seed)
                    .select(*RAW_COLUMNS))


def sample_with_floor(spark: SparkSession, data_dir: str, sample_rate: float = 0.1,
                      min_count: int = 100, seed: int = 42) -> DataFrame:
    return (sampling.sample_with_floor(_labelled(spark, data_dir), KEY, sample_rate,
                                       min_count, seed=seed)
                    .select(*RAW_COLUMNS))


def class_distribution(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Merchant sizes after capped sampling, smallest first."""
    sampled = sampling.sample_capped(_labelled(spark, data_dir), KEY, seed=seed)
    return (classes.class_counts(sampled)
                   .orderBy(F.asc("count"), F.asc("tr_merchant")))


def class_percentile(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random-order percentile of every row within its merchant (NULL is a merchant)."""
    ranked = splits.class_percentile(_feed(spark, data_dir), KEY, seed=seed)
    return ranked.select("tr_id", "tr_received", "tr_merchant", "class_percentile")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     out_path: str | None = None) -> DataFrame:
    """Train / valid label for every labelled row, written once partitioned by split.

    ``<out>/split=train`` and ``<out>/split=valid`` are the two parts; the
    rows are returned as read back from them.
    """
    path = out_path or work_dir(spark, "split")
    split = splits.stratified_split(_labelled(spark, data_dir), KEY, seed=seed)
    sinks.overwrite_path(split.select("tr_id", "tr_received", "tr_merchant", "split"), path,
                         partition_by=["split"])
    return spark.read.parquet(path).select("tr_id", "tr_received", "tr_merchant", "split")


def sample_fixed(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, k) random rows per merchant (NULL is a merchant)."""
    return splits.sample_fixed(_feed(spark, data_dir), k, KEY, seed=seed).select(*RAW_COLUMNS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, training rows and validation rows per merchant; they follow from its row count alone."""
    sizes = (tables.transactions(spark, data_dir).where(F.col("tr_merchant").isNotNull())
                   .groupBy("tr_merchant").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("valid_rows", splits.valid_count("rows")))
    return sizes.select("tr_merchant", "rows", (F.col("rows") - F.col("valid_rows")).alias("train_rows"),
                        "valid_rows")


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of always predicting the merchant with the most training rows."""
    counts = split_summary(spark, data_dir)
    summary = counts.agg(
        F.min(F.struct(-F.col("train_rows"), F.col("tr_merchant"))).alias("_top"),
        F.sum("train_rows").alias("train_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.sum(F.when(F.col("valid_rows") > 0, 1).otherwise(0)).alias("_classes"))
    top_valid = counts.select(F.col("tr_merchant").alias("_m"), F.col("valid_rows").alias("_mv"))
    joined = summary.join(top_valid, F.col("_top.tr_merchant") == F.col("_m"), "left")
    return joined.select(
        F.col("_top.tr_merchant").alias("majority_label"),
        F.col("train_rows").cast("long"), F.col("valid_rows").cast("long"),
        (F.coalesce(F.col("_mv"), F.lit(0)) / F.col("valid_rows")).alias("accuracy"),
        (F.lit(1.0) / F.col("_classes")).alias("avg__acc"))


# Reference SQL (DuckDB): split counts follow from the class size alone.
SPLIT_SUMMARY_SQL = """
WITH sizes AS (
  SELECT tr_merchant, count(*) AS rows FROM card_transactions
  WHERE tr_merchant IS NOT NULL GROUP BY tr_merchant),
counted AS (
  SELECT tr_merchant, rows,
         CASE WHEN rows <= 1 THEN 0 ELSE rows - (17999 * (rows - 1) + 19999) // 20000 END AS valid_rows
  FROM sizes)
SELECT tr_merchant, rows, rows - valid_rows AS train_rows, valid_rows FROM counted
"""

MAJORITY_CLASS_BASELINE_SQL = """
WITH sizes AS (
  SELECT tr_merchant, count(*) AS rows FROM card_transactions
  WHERE tr_merchant IS NOT NULL GROUP BY tr_merchant),
counted AS (
  SELECT tr_merchant,
         CASE WHEN rows <= 1 THEN 0 ELSE rows - (17999 * (rows - 1) + 19999) // 20000 END AS valid_rows,
         rows FROM sizes),
split AS (SELECT tr_merchant, rows - valid_rows AS train_rows, valid_rows FROM counted),
top AS (SELECT tr_merchant, valid_rows FROM split ORDER BY train_rows DESC, tr_merchant ASC LIMIT 1),
totals AS (
  SELECT sum(train_rows)::BIGINT AS train_rows, sum(valid_rows)::BIGINT AS valid_rows,
         count(*) FILTER (WHERE valid_rows > 0) AS classes FROM split)
SELECT top.tr_merchant AS majority_label, totals.train_rows, totals.valid_rows,
       top.valid_rows::DOUBLE / totals.valid_rows AS accuracy, 1.0::DOUBLE / totals.classes AS avg__acc
FROM top, totals
"""
