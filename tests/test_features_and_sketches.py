"""Features against Python brute force on the real corpus; sketches within their bounds."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from brandtrace.plans import datasets, training
from brandtrace.sources import tables

WS = re.compile(r"[ \t\n\r\f\v]+")


def _parsed_python(spark, small_dir):
    out = {}
    for r in tables.labelled_lines(spark, small_dir).collect():
        toks = [t for t in WS.split(r.value) if t]
        labels = [t for t in toks if t.startswith("__label__")]
        if labels:
            out[(r.corpus, r.line_no)] = (labels, [t for t in toks if not t.startswith("__label__")])
    return out


def test_word_ngrams_match_python(spark, small_dir):
    expected = {}
    for key, (_, words) in _parsed_python(spark, small_dir).items():
        expected[key] = [" ".join(words[i:i + k]) for k in range(1, 6)
                         for i in range(len(words) - k + 1)]
    got = {(r.corpus, r.line_no): r.features for r in training.text_features(spark, small_dir).collect()}
    assert got == expected


def test_char_ngrams_match_python(spark, small_dir):
    expected = {}
    for key, (_, words) in _parsed_python(spark, small_dir).items():
        grams = []
        for w in words:
            b = f"<{w}>"
            grams += [b[s:s + n] for s in range(len(b)) for n in range(3, 7) if s + n <= len(b)]
        expected[key] = grams
    got = {(r.corpus, r.line_no): r.char_ngrams
           for r in training.char_ngram_features(spark, small_dir).collect()}
    assert got == expected


def test_rare_words_are_pruned_before_ngrams(spark, small_dir):
    parsed = _parsed_python(spark, small_dir)
    counts = Counter(w for _, words in parsed.values() for w in words)
    expected = {}
    for key, (_, words) in parsed.items():
        kept = [w for w in words if counts[w] >= 3]
        expected[key] = [" ".join(kept[i:i + k]) for k in range(1, 3)
                         for i in range(len(kept) - k + 1)]
    got = {(r.corpus, r.line_no): r.features
           for r in training.text_features(spark, small_dir, word_ngrams=2, min_count=3).collect()}
    assert got == expected


def test_hashed_ids_are_stable_and_in_range(spark, small_dir):
    rows = training.hashed_text_features(spark, small_dir, bucket=1000).collect()
    feats = {(r.corpus, r.line_no): r.features for r in training.text_features(spark, small_dir).collect()}
    seen = {}
    for r in rows:
        f = feats[(r.corpus, r.line_no)]
        assert len(r.ids) == len(f)
        for name, i in zip(f, r.ids):
            assert 0 <= i < 1000
            assert seen.setdefault(name, i) == i


def test_sampled_export_name_and_counts(spark, small_dir, scratch):
    lines = datasets.export_sampled_training_file(spark, small_dir, 0.1, 100, out_root=scratch)
    [folder] = glob.glob(f"{scratch}/final/*")
    assert re.fullmatch(r"[0-9a-f]{32}-10\.txt", os.path.basename(folder))
    assert lines.where(~F.col("value").startswith("__label__")).count() == 0
    assert lines.count() > 0


def test_exports_take_other_column_names(spark, scratch):
    # Made-up rows in a table with its own column names.
    rows = spark.createDataFrame([(1, "Oak Wines", "oak (wines)"), (2, "Oak Wines", "OAK & CO"), (3, None, "x")],
                                 "k long, brand string, line string")
    expected = ["__label__Oak-Wines OAK and CO", "__label__Oak-Wines oak wines"]
    for path in (datasets.export_fixed(rows, scratch, 5, ["k"], class_col="brand", text_col="line"),
                 datasets.export_sampled(rows, scratch, 0.5, 10, ["k"], class_col="brand", text_col="line")):
        assert sorted(r.value for r in spark.read.text(path).collect()) == expected
