"""Multinomial naive Bayes over word n-grams, stored as sparse Spark tables.

Training is two aggregations: ``(label, feature) -> count`` and
``label -> lines, total``. Features stay readable strings, so the model is
sparse (only pairs that occur are stored) and scales with the data rather
than with features x classes.

Scoring a document with K known feature occurrences:

    score(c) = ln(n_c / N) - K * ln(T_c + V) + sum over its known features f of ln(count(c, f) + 1)

Documents are scored in blocks. A block fetches each feature that its documents
have once, with all classes that know it, however many documents share the
feature; scores are then added up in one vector per document, so rows of
documents times classes never exist. The winner is the best score rounded to 9
decimals, ties to the smallest label; a document with no known feature gets the
largest class.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandtrace.classify import features as FT
from brandtrace.functions import labels as L
from brandtrace.functions import text as X
from brandtrace.operators.joins import lookup_join, materialise
from brandtrace.session import Stored

MAX_CLASSES = 1_000_000
BLOCK_DOCS = 10_000  # documents scored together


@dataclass
class NaiveBayesModel:
    classes: DataFrame          # label, n_lines, total, log_prior, log_denom
    features: DataFrame         # feature, label, count, log_num
    settings: dict = field(default_factory=dict)
    class_arrays: object = None           # broadcast (labels, log priors, log denominators)
    by_feature: DataFrame | None = None   # feature, class_ids, log_nums
    stored: list[Stored] = field(default_factory=list)  # the large tables it reads

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        self.stored.append(Stored(rows.sparkSession, purpose, rows.schema).add(rows))
        return self.stored[-1].read()

    def remove(self) -> None:
        """Free the disk space of a model that nothing will be predicted with any more."""
        while self.stored:
            self.stored.pop().remove()

    def feature_rows(self) -> DataFrame:
        """One row per feature with all its classes, numbered in label order; computed once."""
        if self.by_feature is None:
            ids = self.classes.select(
                "label", (F.row_number().over(Window.orderBy("label")) - 1).alias("class_id"))
            entries = F.collect_list(F.struct("class_id", "log_num"))
            self.by_feature = self.keep(
                lookup_join(self.features, ids, "label").groupBy("feature").agg(entries.alias("_entries"))
                .select("feature", F.col("_entries.class_id").alias("class_ids"),
                        F.col("_entries.log_num").alias("log_nums")), "features")
        return self.by_feature

    @property
    def word_ngrams(self) -> int:
        return int(self.settings.get("word_ngrams", 5))


def default_settings(**overrides) -> dict:
    base = {"word_ngrams": 5, "min_count": 1, "minn": 0, "maxn": 0,
            "label": L.LABEL_PREFIX, "min_count_label": 1}
    base.update({k: v for k, v in overrides.items() if v is not None})
    return base


def count_tables(lines: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """(label, feature, count) and (label, n_lines) from lines with ``labels`` and ``features``.

    A line carrying several labels counts once for each of them. Lines that differ in
    the columns ``by`` are counted apart.
    """
    per_label = lines.select(*by, F.explode(F.array_distinct("labels")).alias("label"), "features")
    counts = (per_label.select(*by, "label", F.explode_outer("features").alias("feature"))
                       .where(F.col("feature").isNotNull())
                       .groupBy(*by, "label", "feature").agg(F.count(F.lit(1)).alias("count")))
    n_lines = per_label.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts, n_lines


def train(lines: DataFrame, settings: dict | None = None) -> NaiveBayesModel:
    """Fit the model on parsed lines that already carry ``labels`` and ``features``."""
    return fit(*count_tables(lines), settings)


def fit(counts: DataFrame, n_lines: DataFrame, settings: dict | None = None) -> NaiveBayesModel:
    """The model for lines that ``count_tables`` has counted."""
    settings = default_settings(**(settings or {}))
    model = NaiveBayesModel(n_lines, counts, settings)
    min_label = int(settings.get("min_count_label", 1))
    if min_label > 1:
        n_lines = n_lines.where(F.col("n_lines") >= min_label)
        counts = counts.join(n_lines.select("label"), "label", "left_semi")
    counts = model.keep(counts, "counts")
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    vocab_size = counts.select("feature").distinct().count()
    classes = materialise(n_lines.join(totals, "label", "left")
                                 .withColumn("total", F.coalesce("total", F.lit(0)).cast("long")))
    n_total = classes.agg(F.sum("n_lines")).first()[0] or 0
    classes = materialise(classes.select(
        "label", "n_lines", "total",
        F.log(F.col("n_lines") / F.lit(float(max(n_total, 1)))).alias("log_prior"),
        F.log(F.col("total") + F.lit(float(vocab_size))).alias("log_denom")))
    model.classes, model.features = classes, counts.withColumn("log_num", F.log(F.col("count") + F.lit(1.0)))
    settings.update({"vocab_size": int(vocab_size), "n_lines": int(n_total),
                     "n_classes": int(classes.count())})
    return model


def featurise_text(model: NaiveBayesModel, docs: DataFrame, text_col: str,
                   cleaned: bool = False) -> DataFrame:
    """Add ``features`` for narratives: clean (unless ``cleaned``), split, n-grams; no pruning."""
    clean = F.col(text_col) if cleaned else X.clean_description(text_col)
    with_clean = docs.withColumn("_clean", clean)
    out = FT.add_features(with_clean, X.words("_clean"), model.word_ngrams,
                          int(model.settings.get("minn", 0)), int(model.settings.get("maxn", 0)))
    return out.drop("_clean")


def _shared_classes(model: NaiveBayesModel):
    """Labels in order with their log priors and denominators, broadcast once per model."""
    if model.class_arrays is None:
        n_classes = model.classes.count()
        if n_classes > MAX_CLASSES:
            raise ValueError(f"{n_classes} classes exceed the limit of {MAX_CLASSES}")
        table = model.classes.select("label", "log_prior", "log_denom").orderBy("label").toPandas()
        model.class_arrays = model.classes.sparkSession.sparkContext.broadcast(
            (table["label"].tolist(), table["log_prior"].to_numpy("float64"),
             table["log_denom"].to_numpy("float64")))
    return model.class_arrays


def list_column(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The values of a column of lists in one array, and where each list starts in it."""
    lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.append(0, np.cumsum(lengths, dtype=np.int64))


def _best_classes(docs: pa.Table, known: pa.Table, prior: np.ndarray, denom: np.ndarray) -> np.ndarray:
    """Number of the best class for each document of a block."""
    features, doc_starts = list_column(docs.column("features"))
    names = known.column("feature").combine_chunks() if known.num_rows else pa.array([], features.type)
    row = pc.fill_null(pc.index_in(features, value_set=names), -1).to_numpy(zero_copy_only=False)
    class_ids, starts = list_column(known.column("class_ids"))
    class_ids, log_nums = class_ids.to_numpy(), list_column(known.column("log_nums"))[0].to_numpy()
    best = np.zeros(docs.num_rows, np.int64)

    @cache
    def without(known: int) -> tuple[float, int]:
        """The best score, and its class, if none of a document's known features belong to the class."""
        score = np.round(prior - known * denom, 9)
        return score.max(), int(score.argmax())

    for i, (first, last) in enumerate(zip(doc_starts[:-1], doc_starts[1:])):
        found = row[first:last]
        found = found[found >= 0]
        least, best[i] = without(len(found))
        if len(found):
            parts = [slice(starts[r], starts[r + 1]) for r in found]
            gain = np.bincount(np.concatenate([class_ids[p] for p in parts]), np.concatenate([log_nums[p] for p in parts]))
            some = np.flatnonzero(gain)
            score = np.round(prior[some] - len(found) * denom[some] + gain[some], 9)
            top = score.argmax()
            if (-score[top], some[top]) < (-least, best[i]):
                best[i] = some[top]
    return best


def predict(model: NaiveBayesModel, docs: DataFrame, id_cols: list[str]) -> DataFrame:
    """Top label per document of ``docs`` (columns ``id_cols`` + ``features``).

    The number of blocks grows with the documents, so a task's memory doesn't.
    """
    shared = _shared_classes(model)
    blocks = max(-(-docs.count() // BLOCK_DOCS), docs.sparkSession.sparkContext.defaultParallelism)
    docs = docs.select(*id_cols, "features",
                       F.pmod(F.xxhash64(*id_cols), F.lit(blocks)).alias("_block"))
    needed = (docs.select(F.col("_block").alias("_needed_in"), F.explode_outer("features").alias("feature"))
                  .where(F.col("feature").isNotNull()).distinct())
    known = needed.join(model.feature_rows(), "feature")

    def score(block: pa.Table, features: pa.Table) -> pa.Table:
        labels, prior, denom = shared.value
        if not labels:
            block = block.slice(0, 0)
        best = _best_classes(block, features, prior, denom)
        return block.select(id_cols).append_column("label", pa.array([labels[i] for i in best], pa.string()))

    schema = docs.select(*id_cols, F.lit("").alias("label")).schema
    return docs.groupBy("_block").cogroup(known.groupBy("_needed_in")).applyInArrow(score, schema)


def training_accuracy(model: NaiveBayesModel, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per label: lines carrying it and the share of those predicted as that label."""
    predicted = predict(model, lines.select(*keys, "features"), keys)
    per_label = (lines.select(*keys, F.explode(F.array_distinct("labels")).alias("label"))
                      .join(model.classes.select("label"), "label", "left_semi"))
    joined = per_label.join(predicted.withColumnRenamed("label", "_pred"), keys)
    hit = (F.col("_pred") == F.col("label")).cast("double")
    return joined.groupBy("label").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.avg(hit).alias("train_accuracy"))


def materialise_lines(lines: DataFrame) -> DataFrame:
    """Compute featurised lines once; training and scoring both read them."""
    return materialise(lines)


def line_accuracy(model: NaiveBayesModel, lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row: labels kept, lines used (with a kept label), share whose prediction is one of them."""
    kept = model.classes.select("label")
    per_label = (lines.select(*keys, F.explode(F.array_distinct("labels")).alias("label"))
                      .join(kept, "label", "left_semi"))
    used = per_label.groupBy(*keys).agg(F.collect_set("label").alias("_labels"))
    predicted = predict(model, lines.join(used.select(*keys), keys, "left_semi")
                                    .select(*keys, "features"), keys)
    hits = used.join(predicted, keys).select(
        F.array_contains("_labels", F.col("label")).cast("double").alias("_hit"))
    return hits.agg(F.count(F.lit(1)).alias("n_lines"), F.avg("_hit").alias("train_accuracy")) \
               .select(F.lit(kept.count()).cast("long").alias("n_labels"), "n_lines",
                       "train_accuracy")


def save(model: NaiveBayesModel, path: str) -> str:
    """Write the model tables and settings under ``path`` (replacing earlier files)."""
    model.classes.write.mode("overwrite").parquet(f"{path}/classes")
    model.features.write.mode("overwrite").parquet(f"{path}/features")
    spark = model.classes.sparkSession
    (spark.createDataFrame([(json.dumps(model.settings),)], "settings string")
          .coalesce(1).write.mode("overwrite").json(f"{path}/settings"))
    return path


def load(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Read a model written by :func:`save`."""
    settings = json.loads(spark.read.json(f"{path}/settings").first()["settings"])
    return NaiveBayesModel(spark.read.parquet(f"{path}/classes"),
                           spark.read.parquet(f"{path}/features"), settings)
