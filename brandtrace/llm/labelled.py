"""Labelled texts to fit a classifier on, and scoring of every document."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.llm import common

SAMPLE_ROWS = 8_000  # labelled documents a classifier is fitted on, at most


def sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
           rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Texts and labels (0 or 1) of ``rows`` labelled documents outside the held-out fold.

    They are those with the smallest hash of their id, so the same ones each time.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & ~common.held_out(F.col("doc_id"), folds, fold))
              .select("doc_id", F.col(label).alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample is bounded, so it can be sent to every task.
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True)


def score(docs: DataFrame, model: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``docs`` with ``score`` in place of ``text``; a missing text is scored as an empty one."""
    others = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(shared.value(texts).astype(np.float64))],
                [*others, "score"])

    schema = docs.select(*others).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)


def report(docs: DataFrame, model: Callable, folds: int, fold: int, threshold: float) -> DataFrame:
    """Every document's score, whether it was held out, and the decision at ``threshold``."""
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", common.held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
