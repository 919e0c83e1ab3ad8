"""Rates, samples, percentiles and splits: exact counts and reproducibility."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from brandtrace.operators import classes, sampling, splits
from brandtrace.plans import sampling as sampling_jobs
from brandtrace.sources import tables


def _classes_of(spark, sizes):
    rows = [(f"c{n}", i) for n in sizes for i in range(n)]
    return spark.createDataFrame(rows, "tr_merchant string, k long")


def test_cap_and_floor_rates(spark):
    df = _classes_of(spark, [50, 100, 500, 1000, 20000])
    cap = {r.tr_merchant: r.sample_rate for r in classes.cap_rates(df).collect()}
    assert cap == {"c100": 1.0, "c500": 1.0, "c1000": 1.0, "c20000": 0.25}
    floor = {r.tr_merchant: r.sample_rate for r in classes.floor_rates(df).collect()}
    assert floor == {"c50": 1.0, "c100": 1.0, "c500": 0.25, "c1000": 0.1, "c20000": 0.1}


def test_split_counts_per_class_size(spark):
    sizes = [1, 2, 10, 11, 100, 101, 5000]
    df = _classes_of(spark, sizes)
    split = splits.stratified_split(df, ["k"])
    got = {(r.tr_merchant, r.split): r.n for r in
           split.groupBy("tr_merchant", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    valid = {1: 0, 2: 1, 10: 1, 11: 2, 100: 10, 101: 11, 5000: 501}
    for n in sizes:
        assert got.get((f"c{n}", "valid"), 0) == valid[n]
        assert got.get((f"c{n}", "train"), 0) == n - valid[n]
    closed = df.groupBy("tr_merchant").agg(F.count(F.lit(1)).alias("rows")) \
               .select("tr_merchant", splits.valid_count("rows").alias("v")).collect()
    assert {r.tr_merchant: r.v for r in closed} == {f"c{n}": valid[n] for n in sizes}


def test_percentiles_are_the_rounded_ranks(spark):
    df = _classes_of(spark, [3, 7, 13])
    got = splits.class_percentile(df, ["k"]).collect()
    for n in (3, 7, 13):
        values = sorted(r.class_percentile for r in got if r.tr_merchant == f"c{n}")
        expected = sorted(round((i - 1) / (n - 1), 4) for i in range(1, n + 1))
        assert values == expected


def test_sample_fixed_exact_counts(spark):
    df = _classes_of(spark, [3, 10, 250])
    picked = splits.sample_fixed(df, 10, ["k"], chunk_rows=16)
    counts = Counter(r.tr_merchant for r in picked.collect())
    assert counts == {"c3": 3, "c10": 10, "c250": 10}


def test_sample_is_reproducible_under_repartitioning(spark):
    df = _classes_of(spark, [100, 4000])
    rates = classes.cap_rates(df, sample_size=500)
    keys = ["tr_merchant", "k"]
    a = sampling.stratified_sample(df, rates, keys).select(*keys).collect()
    b = sampling.stratified_sample(df.repartition(7), rates, keys).select(*keys).collect()
    assert sorted(a) == sorted(b)
    counts = Counter(r.tr_merchant for r in a)
    assert counts["c100"] == 100
    assert abs(counts["c4000"] - 500) < 5 * (4000 * 0.125 * 0.875) ** 0.5


def test_capped_sample_on_real_rows(spark, small_dir):
    sample = sampling_jobs.sample_capped(spark, small_dir)
    labelled = spark.read.parquet(f"{small_dir}/card_transactions.parquet") \
                    .where(F.col("tr_merchant").isNotNull())
    n = {r.tr_merchant: r.c for r in labelled.groupBy("tr_merchant")
         .agg(F.count(F.lit(1)).alias("c")).collect()}
    kept = Counter(r.tr_merchant for r in sample.select("tr_merchant").collect())
    assert set(kept) == {m for m, c in n.items() if c >= 100}
    for m, k in kept.items():
        rate = min(1.0, 5000 / n[m])
        if rate == 1.0:
            assert k == n[m]
        else:
            assert abs(k - n[m] * rate) <= 5 * (n[m] * rate * (1 - rate)) ** 0.5


def test_sample_fixed_on_real_rows(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    n = Counter(r.tr_merchant for r in feed.select("tr_merchant").collect())
    picked = Counter(r.tr_merchant for r in
                     sampling_jobs.sample_fixed(spark, small_dir, k=50).select("tr_merchant").collect())
    assert picked == {m: min(c, 50) for m, c in n.items()}


def test_sample_does_not_depend_on_how_rows_are_stored(spark, small_dir, scratch):
    table = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    table = table.union(table.limit(500))  # exact copies
    table.coalesce(1).write.parquet(f"{scratch}/one/card_transactions.parquet")
    table.repartition(4, "tr_date").write.parquet(f"{scratch}/four/card_transactions.parquet")
    one, four = (Counter(sampling_jobs.stratified_sample(spark, f"{scratch}/{d}", sample_size=200).collect())
                 for d in ("one", "four"))
    assert one == four
    assert 0 < sum(one.values()) < table.count()


def test_row_keys_tell_copies_apart(spark):
    # Made-up rows: one repeated more than two thousand times, missing values.
    rows = spark.range(2500).selectExpr("1L AS a", "CAST(NULL AS string) AS b").union(
        spark.createDataFrame([(2, "x"), (2, "x"), (None, "y")], "a long, b string"))
    keyed = tables.with_row_key_column(rows)
    assert keyed.count() == 2503 and keyed.select(tables.ROW_KEY).distinct().count() == 2503
