"""Jobs over the card feed that clean narratives and report on the cleaning.

Each job takes the session and the folder holding the tables, and returns a
DataFrame; nothing is computed until the caller acts on it (jobs that must
write something say so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.functions import text as X
from brandtrace.operators import profiles
from brandtrace.session import work_dir
from brandtrace.sources import sinks, tables

_KEEP = ["tr_id", "tr_received", "tr_description"]


def _step(spark: SparkSession, data_dir: str, expr) -> DataFrame:
    tx = tables.transactions(spark, data_dir)
    return tx.select(*_KEEP, expr(F.col("tr_description")).alias("out"))


def strip_numeric_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_numeric_dates)


def strip_wordy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_wordy_dates)


def strip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_times)


def strip_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_datetimes)


def strip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_prices)


def strip_parentheses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_parentheses)


def expand_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.expand_ampersand)


def keep_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.keep_alphanumeric)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.collapse_whitespace)


def strip_card_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.strip_card_masks)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _step(spark, data_dir, X.trim_text)


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned narrative of every transaction row."""
    tx = tables.transactions(spark, data_dir)
    return tx.select(*_KEEP, X.clean_description("tr_description").alias("tr_description_clean"))


def clean_transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant, raw narrative and cleaned narrative of each labelled transaction."""
    tx = tables.transactions(spark, data_dir).where(F.col("tr_merchant").isNotNull())
    return tx.select("tr_merchant", "tr_description",
                     X.clean_description("tr_description").alias("tr_description_clean"))


def empty_clean_narratives(spark: SparkSession, data_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Rows whose narrative cleans to nothing, written to a quarantine table.

    Returns the quarantined rows as read back from that table.
    """
    tx = tables.transactions(spark, data_dir)
    rows = profiles.empty_clean_narratives(
        tx, ["tr_id", "tr_received", "tr_merchant", "tr_description"])
    path = quarantine_path or work_dir(spark, "empty-narratives")
    sinks.overwrite_path(rows, path)
    return spark.read.parquet(path)


def merchant_narrative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.merchant_narrative_profile(tables.transactions(spark, data_dir))


def cleaning_impact_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cleaning_impact_by_merchant(tables.transactions(spark, data_dir))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.token_frequencies(tables.transactions(spark, data_dir))


def class_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_top_tokens(tables.transactions(spark, data_dir))


# Reference SQL (DuckDB) for the single ASCII cleaning steps.
def _step_sql(expr: str) -> str:
    return f"SELECT tr_id, tr_received, tr_description, {expr} AS out FROM card_transactions"


STRIP_PARENTHESES_SQL = _step_sql("replace(replace(tr_description, '(', ''), ')', '')")
EXPAND_AMPERSAND_SQL = _step_sql("replace(tr_description, '&', ' and ')")
KEEP_ALPHANUMERIC_SQL = _step_sql("regexp_replace(tr_description, '[^a-zA-Z0-9]+', ' ', 'g')")
COLLAPSE_WHITESPACE_SQL = _step_sql(r"regexp_replace(tr_description, '[\t\n\v\f\r ]+', ' ', 'g')")
STRIP_CARD_MASKS_SQL = _step_sql(
    r"regexp_replace(tr_description, '[\t\n\v\f\r ]+x{2,}[\t\n\v\f\r ]+', ' ', 'g')")
TRIM_TEXT_SQL = _step_sql("trim(tr_description, ' ')")
STRIP_PRICES_SQL = _step_sql(
    r"regexp_replace(tr_description, "
    r"'(?:(?:[0-9]+\.)*[0-9]+,[0-9]+|[0-9]+\.[0-9]+)[/\t\n\v\f\r ]*(?:gbp|%)', '', 'g')")
