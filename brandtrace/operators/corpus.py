"""Labelled training text: parse lines into labels and text, and check the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.functions import labels as L


def with_tokens(lines: DataFrame, prefix: str = L.LABEL_PREFIX, value: str = "value") -> DataFrame:
    """Add ``_tokens``, ``labels`` and ``_text_tokens`` for each line."""
    return (lines.withColumn("_tokens", L.tokens(value))
                 .withColumn("labels", F.filter("_tokens", lambda t: t.startswith(prefix)))
                 .withColumn("_text_tokens", F.filter("_tokens", lambda t: ~t.startswith(prefix))))


def parse_lines(lines: DataFrame, prefix: str = L.LABEL_PREFIX,
                keys: tuple[str, ...] = ("corpus", "line_no")) -> DataFrame:
    """Lines with at least one label -> keys, labels (in order, repeats kept), text.

    Blank lines and lines without a label are left out.
    """
    parsed = with_tokens(lines, prefix)
    return (parsed.where(F.size("labels") >= 1)
                  .select(*keys, "labels", F.array_join("_text_tokens", " ").alias("text")))


def quarantined_lines(lines: DataFrame, prefix: str = L.LABEL_PREFIX) -> DataFrame:
    """Blank and unlabelled lines, which training skips."""
    parsed = with_tokens(lines, prefix)
    return (parsed.where(F.size("labels") == 0)
                  .select(*lines.columns,
                          F.when(F.size("_tokens") == 0, "blank").otherwise("unlabelled")
                           .alias("reason")))


def corpus_label_stats(lines: DataFrame, prefix: str = L.LABEL_PREFIX) -> DataFrame:
    """Per corpus file: line counts by kind and the number of distinct labels."""
    parsed = with_tokens(lines, prefix)
    n_tokens, n_labels = F.size("_tokens"), F.size("labels")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per_file = parsed.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(n_tokens == 0).alias("blank_lines"),
        count_if((n_tokens > 0) & (n_labels == 0)).alias("unlabelled_lines"),
        count_if(n_labels >= 2).alias("multi_label_lines"),
        count_if((n_labels >= 1) & (F.size("_text_tokens") == 0)).alias("label_only_lines"))
    distinct = (parsed.select("corpus", F.explode("labels").alias("_label"))
                      .groupBy("corpus").agg(F.countDistinct("_label").alias("distinct_labels")))
    return (per_file.join(distinct, "corpus", "left")
                    .withColumn("distinct_labels", F.coalesce("distinct_labels", F.lit(0)).cast("long")))
