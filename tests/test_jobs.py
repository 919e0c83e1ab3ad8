"""Laws of the storage and dataset jobs on real rows."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from brandtrace.functions import labels as L
from brandtrace.plans import datasets, sampling
from brandtrace.sources import sinks, tables


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_overwrite_refuses_its_own_input(spark, small_dir, scratch):
    sinks.overwrite_path(tables.transactions(spark, small_dir), f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        sinks.overwrite_path(stored, f"{scratch}/t")


def test_fixed_export_names_and_counts(spark, small_dir, scratch):
    lines = datasets.export_fixed_training_file(spark, small_dir, count=50, out_root=scratch)
    [folder] = glob.glob(f"{scratch}/final/*")
    assert re.fullmatch(r"[0-9a-f]{32}-n-50\.txt", os.path.basename(folder))
    per_label = {r.label: r.n for r in lines.select(F.split("value", " ")[0].alias("label"))
                 .groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Merchants whose names encode to the same label share it.
    feed = tables.transactions(spark, small_dir).where(F.col("tr_merchant").isNotNull())
    expected = {r.label: r.n for r in
                feed.groupBy("tr_merchant").agg(F.count(F.lit(1)).alias("c"))
                    .select(L.encode_label("tr_merchant").alias("label"),
                            F.least(F.col("c"), F.lit(50)).alias("c"))
                    .groupBy("label").agg(F.sum("c").alias("n")).collect()}
    assert per_label == expected


def test_prepared_split_is_disjoint_and_complete(spark, small_dir, scratch):
    prepared = datasets.prepare_datasets(spark, small_dir, out_path=f"{scratch}/prepared")
    parts = {os.path.basename(p) for p in glob.glob(f"{scratch}/prepared/split=*")}
    assert parts == {"split=train", "split=valid"}
    sample = sampling.sample_capped(spark, small_dir)
    assert prepared.count() == sample.count()
    assert (prepared.where((F.col("split") == "train") != (F.col("class_percentile") < 0.9))
                    .count() == 0)


def test_prediction_mix_shares(spark, small_dir):
    from brandtrace.plans import training

    mix = training.prediction_mix_by_month(spark, small_dir).collect()
    months = {}
    for r in mix:
        months.setdefault(r.month, []).append(r)
    for rows in months.values():
        assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert sum(r.requests for r in mix) == tables.scoring_requests(spark, small_dir).count()


def test_prepared_valid_counts_follow_class_size(spark, small_dir, scratch):
    from brandtrace.operators import splits

    prepared = datasets.prepare_datasets(spark, small_dir, out_path=f"{scratch}/p")
    per_class = prepared.groupBy("tr_merchant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("split") == "valid").cast("long")).alias("valid"))
    bad = per_class.where(F.col("valid") != splits.valid_count("rows"))
    assert bad.count() == 0


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = manager.getAllFiles().mkString("\n").splitlines()
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("part")).count()
    sinks.overwrite_path(rows, f"{scratch}/counts")
    left = set(manager.getAllFiles().mkString("\n").splitlines()) - set(before)
    assert not [name for name in left if "/shuffle_" in name] and spark.read.parquet(f"{scratch}/counts").count() == 7
