"""Classifier training settings: fill defaults, validate, derive the model file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandtrace.classify import losses
from brandtrace.functions import patterns as P

# Default classifier settings: (output column, params field, default, type).
SETTINGS = [
    ("lr", "lr", 0.1, "double"),
    ("dim", "dim", 100, "int"),
    ("ws", "ws", 5, "int"),
    ("epoch", "epoch", 5, "int"),
    ("min_count", "minCount", 1, "int"),
    ("min_count_label", "minCountLabel", 1, "int"),
    ("minn", "minn", 0, "int"),
    ("maxn", "maxn", 0, "int"),
    ("neg", "neg", 5, "int"),
    ("word_ngrams", "wordNgrams", 5, "int"),
    ("loss", "loss", "softmax", "string"),
    ("bucket", "bucket", 2000000, "bigint"),
    ("thread", "thread", 4, "int"),
    ("lr_update_rate", "lrUpdateRate", 100, "int"),
    ("t", "t", 0.0001, "double"),
    ("label", "label", "__label__", "string"),
    ("verbose", "verbose", 2, "int"),
]
SETTING_COLUMNS = [name for name, _, _, _ in SETTINGS]
# Settings that classification has no use for: they steer word vectors, threads and messages.
IDLE_SETTINGS = ["ws", "thread", "lr_update_rate", "t", "verbose"]


def default_settings(**changed) -> dict:
    """All settings at their defaults, but for ``changed``."""
    return {name: default for name, _, default, _ in SETTINGS} | changed


def resolve_run_params(runs: DataFrame) -> DataFrame:
    """One row per run with every setting filled from the run or its default."""
    filled = [F.coalesce(F.col(f"params.{field}"), F.lit(default).cast(kind)).cast(kind).alias(name)
              for name, field, default, kind in SETTINGS]
    model_file = F.concat(F.col("model_location"), F.lit("/"), F.col("run_id"), F.lit(".bin"))
    return runs.select("run_id", *filled, model_file.alias("model_file"))


def validation_reasons(resolved: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed rule names in a fixed order) and ``valid``."""
    c = F.col
    at_least_one = ["dim", "ws", "epoch", "min_count", "min_count_label", "neg",
                    "word_ngrams", "thread", "lr_update_rate"]
    checks = [("lr", c("lr") > 0)]
    checks += [(name, c(name) >= 1) for name in at_least_one]
    checks += [
        ("minn", c("minn") >= 0),
        ("maxn", (c("maxn") >= 0) & ((c("maxn") == 0) | (c("minn") <= c("maxn")))),
        ("loss", c("loss").isin(losses.LOSSES)),
        ("bucket", c("bucket") >= 1),
        ("t", c("t") > 0),
        ("label", (F.length("label") > 0) & ~c("label").rlike(P.BLANK)),
    ]
    failed = [F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(name))
              for name, ok in checks]
    reasons = F.array_compact(F.array(*failed))
    return (resolved.withColumn("reasons", reasons)
                    .withColumn("valid", F.size("reasons") == 0))


def validate_training_runs(runs: DataFrame) -> DataFrame:
    return validation_reasons(resolve_run_params(runs)).select("run_id", "valid", "reasons")


def valid_runs(runs: DataFrame) -> DataFrame:
    """Resolved settings of the runs that can be trained (invalid runs are left out)."""
    return validation_reasons(resolve_run_params(runs)).where(F.col("valid"))


def invalid_runs(runs: DataFrame) -> DataFrame:
    """Runs quarantined from training, with their reasons."""
    return validation_reasons(resolve_run_params(runs)).where(~F.col("valid"))


def without_effect(resolved: DataFrame) -> DataFrame:
    """Add ``without_effect``: the settings a run changed in vain."""
    changed = [F.when(F.col(name) != F.lit(default), F.lit(name))
               for name, _, default, _ in SETTINGS if name in IDLE_SETTINGS]
    return resolved.withColumn("without_effect", F.array_compact(F.array(*changed)))
