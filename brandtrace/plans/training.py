"""Jobs that train, save, apply and evaluate merchant classifiers."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandtrace.classify import embeddings, losses
from brandtrace.classify import features as FT
from brandtrace.classify import naive_bayes as NB
from brandtrace.functions import labels as L
from brandtrace.functions import text as X
from brandtrace.functions import times as UTC
from brandtrace.operators import corpus, metrics, runs
from brandtrace.operators.joins import lookup_join
from brandtrace.plans import datasets, storage
from brandtrace.session import work_dir
from brandtrace.sources import sinks, tables
from brandtrace.sources.tables import ROW_KEY

LINE_KEYS = ["corpus", "line_no"]


# --- training corpus features ------------------------------------------------

def parsed_features(lines: DataFrame, keys: list[str], prefix: str = L.LABEL_PREFIX,
                    word_ngrams: int = 5, min_count: int = 1, minn: int = 0,
                    maxn: int = 0, value: str = "value") -> DataFrame:
    """Parse labelled text lines and add their features."""
    if value != "value":
        lines = lines.withColumnRenamed(value, "value")
    parsed = corpus.parse_lines(lines, prefix, tuple(keys))
    return FT.line_features(parsed, keys, word_ngrams, min_count, minn, maxn)


def text_features(spark: SparkSession, data_dir: str, word_ngrams: int = 5,
                  min_count: int = 1) -> DataFrame:
    lines = tables.labelled_lines(spark, data_dir)
    return parsed_features(lines, LINE_KEYS, word_ngrams=word_ngrams,
                           min_count=min_count).select(*LINE_KEYS, "features")


def char_ngram_features(spark: SparkSession, data_dir: str, minn: int = 3, maxn: int = 6) -> DataFrame:
    parsed = corpus.parse_lines(tables.labelled_lines(spark, data_dir))
    words = parsed.select(*LINE_KEYS, X.words("text").alias("_words"))
    return words.select(*LINE_KEYS, FT.char_ngrams("_words", minn, maxn).alias("char_ngrams"))


def hashed_text_features(spark: SparkSession, data_dir: str, bucket: int = 2_000_000) -> DataFrame:
    feats = text_features(spark, data_dir)
    return feats.select(*LINE_KEYS, FT.hashed_ids("features", bucket).alias("ids"))


def naive_bayes_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = NB.count_tables(parsed_features(tables.labelled_lines(spark, data_dir), LINE_KEYS))
    return counts


# --- classifiers -----------------------------------------------------------------

def _reading(settings: dict) -> tuple:
    """The settings that say how text turns into features (minn is moot without character n-grams)."""
    return settings["word_ngrams"], settings["minn"] if settings["maxn"] > 0 else 0, settings["maxn"]


def _for_runs(settings: list[dict], alike: Callable[[dict], tuple], make: Callable[..., DataFrame]) -> DataFrame:
    """``make(*alike(run))`` for every run, told apart by column ``run``; runs that are alike share one pass."""
    groups: dict[tuple, list[int]] = {}
    for run, own in enumerate(settings):
        groups.setdefault(alike(own), []).append(run)
    parts = [make(*values).withColumn("run", F.explode(F.array(*map(F.lit, members)))) for values, members in groups.items()]
    return reduce(DataFrame.unionByName, parts)


def run_lines(lines: Callable[[str], DataFrame], keys: list[str], settings: list[dict]) -> DataFrame:
    """Parsed and featurised training lines for every run; ``lines`` gives them for a label prefix."""
    return _for_runs(settings, lambda s: (s["label"], s["min_count"], *_reading(s)),
                     lambda prefix, min_count, n, minn, maxn: parsed_features(lines(prefix), keys, prefix, n, min_count, minn, maxn))


def train_default(spark: SparkSession, data_dir: str, **changed) -> tuple[embeddings.TextModels, DataFrame]:
    """The classifier with the default settings, but for ``changed``, and the corpus lines it was fitted on."""
    lines, settings = tables.labelled_lines(spark, data_dir), [runs.default_settings(**changed)]
    featurised = run_lines(lambda prefix: lines, LINE_KEYS, settings)
    return embeddings.train(featurised, F.xxhash64(*LINE_KEYS), settings), featurised


def score_requests(models: embeddings.TextModels, requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Top label per request; reads column ``input``, or the only column besides the id."""
    others = [c for c in requests.columns if c != id_col]
    text_col = "input" if "input" in requests.columns else (others[0] if len(others) == 1 else None)
    if text_col is None:
        raise ValueError("requests need an 'input' column or exactly one text column")
    found = embeddings.classify(models, requests.select(id_col, text_col), text_col)
    return found.select(id_col, F.col("prediction").alias("label"))


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = NB.train(NB.materialise_lines(parsed_features(tables.labelled_lines(spark, data_dir), LINE_KEYS)))
    docs = NB.featurise_text(model, tables.scoring_requests(spark, data_dir).select("request_id", "input"), "input")
    predicted = NB.predict(model, docs.select("request_id", "features"), ["request_id"])
    return predicted.select("request_id", "label", L.decode_label("label").alias("merchant"))


def prediction_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's scoring requests per predicted merchant (a drift view)."""
    model, _ = train_default(spark, data_dir)
    requests = tables.scoring_requests(spark, data_dir)
    predicted = score_requests(model, requests.select("request_id", "input"))
    monthly = (requests.select("request_id", F.trunc(UTC.utc_date("received_at"), "month").alias("month"))
                       .join(predicted, "request_id")
                       .groupBy("month", L.decode_label("label").alias("merchant"))
                       .agg(F.count(F.lit(1)).alias("requests")))
    per_month = Window.partitionBy("month")
    return monthly.withColumn("share", F.col("requests") / F.sum("requests").over(per_month))


def _line_hits(models: embeddings.TextModels, lines: DataFrame) -> DataFrame:
    """Each training line with a label that its run knows: those ``labels``, and whether one of them is predicted."""
    per_label = lines.select("run", *LINE_KEYS, F.explode(F.array_distinct("labels")).alias("label"))
    known = lookup_join(per_label, models.classes.select("run", "label"), ["run", "label"], materialised=True)
    used = known.groupBy("run", *LINE_KEYS).agg(F.collect_set("label").alias("labels"))
    predicted = embeddings.predict(models, lines, LINE_KEYS)
    return used.join(predicted, ["run", *LINE_KEYS]).select("run", "labels", "prediction")


def label_accuracy(models: embeddings.TextModels, lines: DataFrame) -> DataFrame:
    """Per label: training lines carrying it and the share of those predicted as that label."""
    per_label = _line_hits(models, lines).select(F.explode("labels").alias("label"), "prediction")
    return per_label.groupBy("label").agg(F.count("*").alias("n_lines"), F.avg(
        (F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: training lines and the share of them the fitted model gets right."""
    return label_accuracy(*train_default(spark, data_dir))


def model_file(model_location: str, run_id: str) -> str:
    return f"{model_location}/{run_id}.bin"


def model_roundtrip(spark: SparkSession, data_dir: str, model_location: str | None = None) -> DataFrame:
    """Save a model under a run id, load it in a new session, compare predictions."""
    location = model_location or work_dir(spark, "models")
    run_id = uuid.uuid4().hex
    model, _ = train_default(spark, data_dir)
    path, requests = model_file(location, run_id), tables.scoring_requests(spark, data_dir)
    before = score_requests(model, requests)
    model.move([path])
    fresh = spark.newSession()
    after = score_requests(embeddings.load(fresh, path), tables.scoring_requests(fresh, data_dir))
    after_rows = sinks.overwrite_path(after, f"{path}.check")
    after = spark.read.parquet(after_rows)
    return (before.select("request_id", L.decode_label("label").alias("before"))
                  .join(after.select("request_id", L.decode_label("label").alias("after")),
                        "request_id"))


def predict_label(spark: SparkSession, data_dir: str, model_location: str | None = None) -> DataFrame:
    """Classify every scoring request with a saved, reloaded model."""
    location = model_location or work_dir(spark, "models")
    model, _ = train_default(spark, data_dir)
    path = model_file(location, uuid.uuid4().hex)
    model.move([path])
    loaded = embeddings.load(spark, path)
    predicted = score_requests(loaded, tables.scoring_requests(spark, data_dir))
    return predicted.select("request_id", L.decode_label("label").alias("prediction"))


# --- training runs --------------------------------------------------------------

def resolve_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.resolve_run_params(tables.training_runs(spark, data_dir))


def validate_training_runs(spark: SparkSession, data_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Reasons each run cannot be trained; invalid runs are also written to a quarantine table."""
    training_runs = tables.training_runs(spark, data_dir)
    sinks.overwrite_path(runs.invalid_runs(training_runs),
                         quarantine_path or work_dir(spark, "invalid-runs"))
    return runs.validate_training_runs(training_runs)


def stored_model_path(model_root: str, model_file_name: str) -> str:
    """Where a run's model file is stored under ``model_root`` (scheme and root removed)."""
    relative = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", model_file_name).lstrip("/")
    return f"{model_root.rstrip('/')}/{relative}"


def _valid_runs(spark: SparkSession, data_dir: str, root: str) -> tuple[list, list[dict]]:
    """The runs that can be trained and their settings, which are stored too. The runs table has one row per run."""
    valid = runs.valid_runs(tables.training_runs(spark, data_dir))
    sinks.overwrite_path(runs.without_effect(valid), f"{root}/settings")
    rows = valid.orderBy("run_id").collect()
    return rows, [{name: row[name] for name in runs.SETTING_COLUMNS} for row in rows]


def _named_runs(spark: SparkSession, rows: list) -> DataFrame:
    numbered = [(number, row["run_id"], row["model_file"]) for number, row in enumerate(rows)]
    return F.broadcast(spark.createDataFrame(numbered, "run int, run_id string, model_file string"))


def train_from_run_settings(spark: SparkSession, data_dir: str,
                            model_root: str | None = None) -> DataFrame:
    """Train one classifier per valid run on the corpus, all of them together, and save each at its model file."""
    root = model_root or work_dir(spark, "run-models")
    rows, settings = _valid_runs(spark, data_dir, f"{root}/runs")
    if not rows:
        return spark.createDataFrame([], "run_id string, model_file string, n_labels bigint, "
                                         "n_lines bigint, train_accuracy double")
    raw_lines = tables.labelled_lines(spark, data_dir)
    lines = run_lines(lambda prefix: raw_lines, LINE_KEYS, settings)
    models = embeddings.train(lines, F.xxhash64(*LINE_KEYS), settings)
    models.move([stored_model_path(root, row["model_file"]) for row in rows])
    hit = F.array_contains("labels", F.col("prediction")).cast("double")
    accuracy = _line_hits(models, lines).groupBy("run").agg(F.count("*").alias("n_lines"), F.avg(hit).alias("train_accuracy"))
    labels = models.classes.groupBy("run").agg(F.count("*").alias("n_labels"))
    results = _named_runs(spark, rows).join(labels, "run", "left").join(accuracy, "run", "left").select(
        "run_id", "model_file", F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "train_accuracy")
    return spark.read.parquet(sinks.overwrite_path(results, f"{root}/runs/results"))


# --- evaluation on the train / valid split ---------------------------------------

def _read_prepared(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The prepared rows as stored, with their row key and ``_line``, a number of their own."""
    path = work_dir(spark, "datasets")
    labelled = (tables.transactions(spark, data_dir, with_row_key=True)
                      .where(F.col("tr_merchant").isNotNull()))
    prepared = datasets.prepare(labelled, [ROW_KEY], seed=seed)
    sinks.overwrite_path(prepared.select(*datasets.PREPARED_COLUMNS, ROW_KEY,
                                         F.monotonically_increasing_id().alias("_line")), path,
                         partition_by=["split"])
    return spark.read.parquet(path)


def fit_on_split(prepared: DataFrame, settings: list[dict]) -> embeddings.TextModels:
    """Train every run on the training rows' labelled lines (built with the run's label prefix)."""
    train = prepared.where(F.col("split") == "train")

    def lines(prefix: str) -> DataFrame:
        return train.select(ROW_KEY, "_line", L.training_line("tr_merchant", "tr_description_clean", prefix).alias("value"))

    return embeddings.train(run_lines(lines, [ROW_KEY, "_line"], settings), F.col(ROW_KEY), settings)


def predict_split(models: embeddings.TextModels, prepared: DataFrame) -> DataFrame:
    """For every validation row and run: ``run, target``, the decoded ``prediction``, its ``confidence``, ``loss``, and ``right``.

    ``right`` compares labels, so it is also true for merchants whose name can't be decoded. Equal rows are scored once.
    """
    text, keys = "tr_description_clean", ["tr_merchant", "tr_description_clean"]
    valid = prepared.where(F.col("split") == "valid").select(*keys)
    distinct = valid.distinct()

    def docs(prefix: str, n: int, minn: int, maxn: int) -> DataFrame:
        return FT.add_features(distinct.withColumn("label", L.encode_label("tr_merchant", prefix)), X.words(text), n, minn, maxn)

    scored = embeddings.predict(models, _for_runs(models.settings, lambda s: (s["label"], *_reading(s)), docs), keys)
    def with_prefix(make: Callable[[str], Column]) -> Column:
        """``make(prefix)`` with the label prefix of the row's run."""
        runs_of = {}
        for run, own in enumerate(models.settings):
            runs_of.setdefault(own["label"], []).append(run)
        return F.coalesce(*(F.when(F.col("run").isin(members), make(prefix)) for prefix, members in runs_of.items()))

    return valid.join(scored, keys).select(
        "run", F.col("tr_merchant").alias("target"), with_prefix(lambda p: L.decode_label("prediction", p)).alias("prediction"),
        "confidence", "loss", F.coalesce(F.col("prediction") == with_prefix(lambda p: L.encode_label("tr_merchant", p)),
                                         F.lit(False)).alias("right"))


def _record_run(spark: SparkSession, root: str, run_id: str, settings: dict,
                summary: DataFrame) -> None:
    (spark.createDataFrame([(run_id, json.dumps(settings))], "run_id string, settings string")
          .write.mode("overwrite").json(f"{root}/{run_id}/settings"))
    summary.write.mode("overwrite").json(f"{root}/{run_id}/metrics")


def evaluated_pairs(spark: SparkSession, data_dir: str, run_root: str | None = None, **changed):
    """A classifier with the default settings, but for ``changed``, saved, with its stored predictions."""
    root = run_root or work_dir(spark, "runs")
    prepared = _read_prepared(spark, data_dir)
    models = fit_on_split(prepared, [runs.default_settings(**changed)])
    run_id = uuid.uuid4().hex
    models.move([model_file(f"{root}/models", run_id)])
    pairs = sinks.overwrite_path(predict_split(models, prepared), f"{root}/{run_id}/predictions")
    return root, run_id, models, spark.read.parquet(pairs)


def evaluate_classifier(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Train on the training split, predict the validation split, summarise accuracy."""
    root, run_id, models, pairs = evaluated_pairs(spark, data_dir, run_root)
    summary = metrics.accuracy_summary(metrics.class_accuracy(pairs))
    _record_run(spark, root, run_id, models.settings[0], summary)
    return spark.read.json(f"{root}/{run_id}/metrics").select(*metrics.METRIC_COLUMNS)


def _losses_and_metrics(models: embeddings.TextModels, pairs: DataFrame) -> DataFrame:
    """Per run: labels, mean loss on the validation rows, and accuracy metrics."""
    labels = models.classes.groupBy("run").agg(F.count("*").alias("n_labels"))
    accuracy = metrics.accuracy_summary(metrics.class_accuracy(pairs, by=["run"]), by=["run"])
    return labels.join(pairs.groupBy("run").agg(F.avg("loss").alias("valid_loss")), "run").join(accuracy, "run")


def evaluate_softmax_classifier(spark: SparkSession, data_dir: str, run_root: str | None = None,
                                settings: dict | None = None) -> DataFrame:
    """Train the softmax classifier on the training split; its loss and accuracy on the validation split.

    ``settings`` replace the defaults of training runs.
    """
    root, run_id, models, pairs = evaluated_pairs(spark, data_dir, run_root, **(settings or {}))
    summary = _losses_and_metrics(models, pairs).drop("run")
    _record_run(spark, root, run_id, models.settings[0], summary)
    return summary


def compare_losses(spark: SparkSession, data_dir: str, run_root: str | None = None, **changed) -> DataFrame:
    """Train a classifier with each loss on the same rows, all four together, and compare them on the validation rows."""
    root = run_root or work_dir(spark, "losses")
    prepared = _read_prepared(spark, data_dir)
    models = fit_on_split(prepared, [runs.default_settings(**changed, loss=loss) for loss in losses.LOSSES])
    models.move([model_file(f"{root}/models", uuid.uuid4().hex) for _ in losses.LOSSES])
    pairs = spark.read.parquet(sinks.overwrite_path(predict_split(models, prepared), f"{root}/predictions"))
    names = F.broadcast(spark.createDataFrame(list(enumerate(losses.LOSSES)), "run int, loss string"))
    return names.join(_losses_and_metrics(models, pairs), "run").select("loss", "n_labels", "valid_loss", *metrics.METRIC_COLUMNS)


def confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, pairs = evaluated_pairs(spark, data_dir)
    return metrics.confusion_pairs(pairs)


def worst_classes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    _, _, _, pairs = evaluated_pairs(spark, data_dir)
    return metrics.worst_classes(metrics.class_accuracy(pairs), top)


def evaluate_training_runs(spark: SparkSession, data_dir: str, run_root: str | None = None) -> DataFrame:
    """Train and evaluate one classifier per valid run on one shared split, all of them together.

    ``<run_root>/settings`` has each run's settings, ``<run_root>/results`` its metrics.
    """
    root = run_root or work_dir(spark, "runs")
    rows, settings = _valid_runs(spark, data_dir, root)
    if not rows:
        return spark.createDataFrame([], "run_id string, " + ", ".join(
            f"{c} double" for c in metrics.METRIC_COLUMNS))
    prepared = _read_prepared(spark, data_dir)
    models = fit_on_split(prepared, settings)
    models.move([stored_model_path(f"{root}/models", row["model_file"]) for row in rows])
    pairs = spark.read.parquet(sinks.overwrite_path(predict_split(models, prepared), f"{root}/predictions"))
    accuracy = metrics.accuracy_summary(metrics.class_accuracy(pairs, by=["run"]), by=["run"])
    results = _named_runs(spark, rows).join(accuracy, "run").select("run_id", *metrics.METRIC_COLUMNS)
    return spark.read.parquet(sinks.overwrite_path(results, f"{root}/results"))


def train_softmax_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: training lines and the share of them that a softmax classifier gets right."""
    return label_accuracy(*train_default(spark, data_dir, loss="softmax"))


# --- the whole chain ---------------------------------------------------------------

def end_to_end_classification(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest, prepare, export training text, train, save, reload, predict and report."""
    base = root or work_dir(spark, "end-to-end")
    storage.ingest(spark, storage.scan_path(spark, data_dir), f"{base}/transactions",
                   table=f"transactions_{uuid.uuid4().hex[:12]}")
    ingested = spark.read.parquet(f"{base}/transactions")
    prepared_path = f"{base}/datasets"
    prepared = datasets.prepare(tables.with_row_key_column(ingested), [ROW_KEY])
    sinks.overwrite_path(prepared.select(*datasets.PREPARED_COLUMNS), prepared_path,
                         partition_by=["split"])
    prepared = spark.read.parquet(prepared_path)

    text_path = sinks.write_text_lines(prepared.where(F.col("split") == "train"), "fasttext",
                                       f"{base}/final/{uuid.uuid4().hex}-train.txt")
    exported = NB.materialise_lines(sinks.read_text_lines(spark, text_path)
                                         .withColumn("_line", F.monotonically_increasing_id()))
    settings = [runs.default_settings()]
    model = embeddings.train(run_lines(lambda prefix: exported, ["_line"], settings), F.col("_line"), settings)
    run_id = uuid.uuid4().hex
    path = model_file(f"{base}/models", run_id)
    model.move([path])
    loaded = embeddings.load(spark, path)
    pairs = predict_split(loaded, prepared)
    summary = metrics.accuracy_summary(metrics.class_accuracy(pairs))
    _record_run(spark, f"{base}/runs", run_id, model.settings[0], summary)
    stored = spark.read.json(f"{base}/runs/{run_id}/metrics")
    counts = prepared.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("split") == "valid", 1).otherwise(0)).cast("long").alias("valid_rows"),
    ).first()
    return stored.select(F.lit(run_id).alias("run_id"), F.lit(path).alias("model_file"),
                         F.lit(counts["train_rows"]).cast("long").alias("train_rows"),
                         F.lit(counts["valid_rows"]).cast("long").alias("valid_rows"),
                         *metrics.METRIC_COLUMNS)


# Reference SQL (DuckDB) for the run-settings jobs, built from the same defaults.
def _resolve_sql() -> str:
    duck = {"double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR"}
    cols = []
    for name, field, default, kind in runs.SETTINGS:
        literal = f"'{default}'" if kind == "string" else repr(default)
        cols.append(f"coalesce(params.\"{field}\", {literal})::{duck[kind]} AS {name}")
    return ("SELECT run_id, " + ", ".join(cols)
            + ", model_location || '/' || run_id || '.bin' AS model_file FROM training_runs")


RESOLVE_RUN_PARAMS_SQL = _resolve_sql()

VALIDATE_TRAINING_RUNS_SQL = f"""
WITH r AS ({RESOLVE_RUN_PARAMS_SQL}),
checked AS (
  SELECT run_id, list_filter([
    CASE WHEN coalesce(lr > 0, false) THEN NULL ELSE 'lr' END,
    CASE WHEN coalesce(dim >= 1, false) THEN NULL ELSE 'dim' END,
    CASE WHEN coalesce(ws >= 1, false) THEN NULL ELSE 'ws' END,
    CASE WHEN coalesce(epoch >= 1, false) THEN NULL ELSE 'epoch' END,
    CASE WHEN coalesce(min_count >= 1, false) THEN NULL ELSE 'min_count' END,
    CASE WHEN coalesce(min_count_label >= 1, false) THEN NULL ELSE 'min_count_label' END,
    CASE WHEN coalesce(neg >= 1, false) THEN NULL ELSE 'neg' END,
    CASE WHEN coalesce(word_ngrams >= 1, false) THEN NULL ELSE 'word_ngrams' END,
    CASE WHEN coalesce(thread >= 1, false) THEN NULL ELSE 'thread' END,
    CASE WHEN coalesce(lr_update_rate >= 1, false) THEN NULL ELSE 'lr_update_rate' END,
    CASE WHEN coalesce(minn >= 0, false) THEN NULL ELSE 'minn' END,
    CASE WHEN coalesce(maxn >= 0 AND (maxn = 0 OR minn <= maxn), false) THEN NULL ELSE 'maxn' END,
    CASE WHEN coalesce(loss IN ('softmax', 'ns', 'hs', 'ova'), false) THEN NULL ELSE 'loss' END,
    CASE WHEN coalesce(bucket >= 1, false) THEN NULL ELSE 'bucket' END,
    CASE WHEN coalesce(t > 0, false) THEN NULL ELSE 't' END,
    CASE WHEN coalesce(length(label) > 0 AND NOT regexp_matches(label,
           '[\\t\\n\\v\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]'),
         false) THEN NULL ELSE 'label' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT run_id, len(reasons) = 0 AS valid, reasons FROM checked
"""
