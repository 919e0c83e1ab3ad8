"""Naive Bayes: predictions equal a brute-force scorer; features; save and load."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from brandtrace.classify import features as FT
from brandtrace.classify import naive_bayes as NB
from brandtrace.operators import corpus

# Made-up training corpus; class C is rare but owns a short text.
LINES = ["__label__A shop london", "__label__A shop leeds", "__label__A shop london card",
         "__label__B cafe london", "__label__B cafe york", "__label__A __label__B shop cafe",
         "__label__C zed", "__label__D"]
REQUESTS = ["shop london", "cafe", "zed", "", "unknown words", "london", "zed york cafe"]


def _ngrams(words, n):
    return [" ".join(words[i:i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


def _brute_force(lines, docs, n=5):
    counts, n_lines = Counter(), Counter()
    for line in lines:
        tokens = line.split()
        labels = list(dict.fromkeys(t for t in tokens if t.startswith("__label__")))
        feats = _ngrams([t for t in tokens if not t.startswith("__label__")], n)
        for label in labels:
            n_lines[label] += 1
            for f in feats:
                counts[(label, f)] += 1
    vocab = {f for _, f in counts}
    total = Counter()
    for (label, _), c in counts.items():
        total[label] += c
    big_n = sum(n_lines.values())
    out = []
    for doc in docs:
        feats = [f for f in _ngrams(doc.split(), n) if f in vocab]
        scores = {}
        for label in n_lines:
            s = math.log(n_lines[label] / big_n)
            for f in feats:
                s += math.log((counts[(label, f)] + 1) / (total[label] + len(vocab)))
            scores[label] = round(s, 9)
        best = max(scores.values())
        out.append(min(label for label, s in scores.items() if s == best))
    return out


def test_predictions_match_brute_force(spark):
    lines = spark.createDataFrame([(v, "f", i) for i, v in enumerate(LINES)],
                                  "value string, corpus string, line_no long")
    parsed = FT.line_features(corpus.parse_lines(lines), ["corpus", "line_no"])
    model = NB.train(parsed)
    docs = spark.createDataFrame(list(enumerate(REQUESTS)), "id long, input string")
    feats = NB.featurise_text(model, docs, "input", cleaned=True).select("id", "features")
    got = {r.id: r.label for r in NB.predict(model, feats, ["id"]).collect()}
    assert [got[i] for i in range(len(REQUESTS))] == _brute_force(LINES, REQUESTS)


def test_counts_of_parts_add_up_to_a_model_of_all_lines(spark):
    lines = spark.createDataFrame([(v, "f", i) for i, v in enumerate(LINES)], "value string, corpus string, line_no long")
    parsed = FT.line_features(corpus.parse_lines(lines), ["corpus", "line_no"]).withColumn("part", F.col("line_no") % 3)
    counts, n_lines = NB.count_tables(parsed, "part")
    model = NB.fit(counts.groupBy("label", "feature").agg(F.sum("count").alias("count")),
                   n_lines.groupBy("label").agg(F.sum("n_lines").alias("n_lines")))
    docs = spark.createDataFrame(list(enumerate(REQUESTS)), "id long, input string")
    got = dict(NB.predict(model, NB.featurise_text(model, docs, "input", cleaned=True).select("id", "features"), ["id"]).collect())
    assert [got[i] for i in range(len(REQUESTS))] == _brute_force(LINES, REQUESTS)
    tables = [Path(table.path.removeprefix("file://")) for table in model.stored]
    assert tables and all(t.exists() for t in tables)
    model.remove()
    assert not any(t.exists() for t in tables)


def test_word_and_char_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],)], "w array<string>")
    rows = df.select(FT.word_ngrams("w", 2).alias("g"), FT.char_ngrams("w", 1, 2).alias("c")).collect()
    assert rows[0].g == ["a", "b", "c", "a b", "b c"]
    assert rows[1].g == [] and rows[1].c == []
    assert rows[0].c[:5] == ["<", "<a", "a", "a>", ">"]


def test_save_and_load_predict_the_same(spark, scratch):
    lines = spark.createDataFrame([(v, "f", i) for i, v in enumerate(LINES)],
                                  "value string, corpus string, line_no long")
    model = NB.train(FT.line_features(corpus.parse_lines(lines), ["corpus", "line_no"]))
    path = NB.save(model, f"{scratch}/run.bin")
    docs = spark.createDataFrame(list(enumerate(REQUESTS)), "id long, input string")
    before = NB.predict(model, NB.featurise_text(model, docs, "input").select("id", "features"), ["id"])
    loaded = NB.load(spark.newSession(), path)
    after = NB.predict(loaded, NB.featurise_text(loaded, docs, "input").select("id", "features"), ["id"])
    assert sorted(before.collect()) == sorted(after.collect())
