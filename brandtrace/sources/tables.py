"""Readers for the stored tables.

Every reader applies the table's declared schema. ``with_row_key`` adds a key
for random draws, built from the row's values and its number among exact copies.
Draws keyed on it are the same however the rows are stored, and each copy of a
row is still sampled on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.sources.schemas import SCHEMAS

ROW_KEY = "_row_key"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet",
              schema=None) -> DataFrame:
    """Read a stored table by path and format, with a declared schema if given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def with_row_key_column(df: DataFrame) -> DataFrame:
    """``df`` with ``_row_key``, a hash of the row's values and its number among exact copies.

    Two rows may share a key by chance, so it serves for draws, not for joins.
    Copies are counted before the shuffle and numbered a thousand at a time.
    """
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = copies.withColumn("_part", F.explode(F.expr("sequence(0L, (_n - 1) div 1000)")))
    number = F.explode(F.expr("sequence(_part * 1000 + 1, least(_n, _part * 1000 + 1000))"))
    return parts.select(*columns, number.alias("_copy")).select(
        *columns, F.xxhash64(*columns, "_copy").alias(ROW_KEY))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when its files give fewer splits than that.

    This costs one shuffle of the table. Cleaning narratives takes far longer than
    moving them, so it pays wherever slots would otherwise stay idle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               with_row_key: bool = False, spread_small: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    df = scan_path(spark, table_path(data_dir, name), "parquet", SCHEMAS.get(name))
    if with_row_key:
        return with_row_key_column(df)
    return spread(df) if spread_small else df


def transactions(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions", with_row_key)


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_lines")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def merchant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_registry")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")
