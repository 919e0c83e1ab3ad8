"""Closest names, telling phrases and replaced tables against brute force."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brandtrace.functions import text as X
from brandtrace.operators import phrases, similar_names
from brandtrace.plans import labels
from brandtrace.sources import sinks, tables


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def pieces(text: str) -> set:
    text = "".join(c for c in text if c.isascii() and c.isalnum()).lower()
    return {text[i:i + 3] for i in range(len(text) - 2)}


@pytest.mark.parametrize("indexed", [1_000_000, 1_500])
def test_closest_merchant_equals_brute_force(spark, tiny_dir, monkeypatch, indexed):
    monkeypatch.setattr(similar_names, "INDEXED_NAMES", indexed)
    names = [(r.merchant_id, r.merchant_name, pieces(r.merchant_name)) for r in tables.merchant_registry(spark, tiny_dir).collect()]
    cleaned = tables.scoring_requests(spark, tiny_dir).select("request_id", "input", X.clean_description("input").alias("clean"))
    found = {r.request_id: (r.merchant_id, r.merchant_name, r.similarity)
             for r in labels.closest_registry_merchant(spark, tiny_dir).collect()}
    rows = cleaned.collect()
    assert len(found) == len(rows)
    for r in rows:
        own = pieces(r.clean) if r.input is not None else set()
        best = max(((2 * len(own & p) / (len(own) + len(p)), -i, n) for i, n, p in names if own & p), default=None)
        assert found[r.request_id] == ((-best[1], best[2], best[0]) if best else (None, None, 0.0))


def runs(words, most=5):
    return {" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)}


def brute_force(texts, min_rows, min_share):
    pairs, totals = Counter(), Counter()
    for group, words in texts:
        for phrase in runs(words):
            pairs[group, phrase] += 1
            totals[phrase] += 1
    good = {k: (n, n / totals[k[1]]) for k, n in pairs.items() if n >= min_rows and n / totals[k[1]] >= min_share}
    return {(g, p, *v) for (g, p), v in good.items() if not any((g, q) in good for q in runs(p.split(" ")) - {p})}


def test_telling_phrases_equal_brute_force(spark):
    """Made-up statements of three merchants that share most words."""
    texts = [(1, "a b c d"), (1, "a b c"), (1, "b c a b c"), (2, "a c b"), (2, "b a c"), (2, "c b a d"), (3, "a b"), (3, "d"),
             (3, ""), (1, "x"), (1, "x"), (2, "c b c b"), (2, "p q r s t u"), (2, "p q r s t u")]
    texts = [(g, t.split()) for g, t in texts]
    df = spark.createDataFrame(texts, "merchant_id long, words array<string>")
    for min_rows, min_share in ((2, 0.95), (1, 0.6), (3, 0.7)):
        found = phrases.telling_phrases(df, "merchant_id", min_rows=min_rows, min_share=min_share).collect()
        assert set(map(tuple, found)) == brute_force(texts, min_rows, min_share) and len(found) == len(set(found))
    assert phrases.telling_phrases(df.limit(0), "merchant_id").count() == 0


def test_mined_aliases_equal_brute_force(spark, tiny_dir, scratch):
    labels.resolve_merchants(spark, tiny_dir, scratch)
    rows = spark.read.parquet(scratch).where("status = 'matched' and tr_description is not null").select(
        "merchant_id", F.upper(X.clean_description("tr_description")).alias("t")).collect()
    expected = brute_force([(r.merchant_id, r.t.split()) for r in rows], 5, 0.95)
    assert set(map(tuple, labels.mine_statement_aliases(spark, tiny_dir).collect())) == expected and expected


def test_readers_keep_what_they_opened(spark, scratch):
    table = f"live_{os.path.basename(scratch).replace('-', '_')}"
    replace = lambda df: sinks.replace_live_table(df, "merchant_text", table, scratch)
    assert replace(spark.range(10)) == 1
    before = spark.table(f"merchant_text.{table}")
    assert replace(spark.range(5)) == 2
    with pytest.raises(Exception, match="broke off"):
        replace(spark.range(7).select(F.when(F.col("id") < 6, F.col("id")).otherwise(F.raise_error(F.lit("broke off"))).alias("id")))
    assert before.count() == 10 and spark.table(f"merchant_text.{table}").count() == 5
    assert sinks.read_version(spark, "merchant_text", table, 1).count() == 10
    assert replace(spark.range(0)) == 3 and spark.table(f"merchant_text.{table}").count() == 0 and before.count() == 10
