"""Labels and labelled training lines."""

from __future__ import annotations

from brandtrace.functions import labels as L
from brandtrace.operators import corpus


def test_encode_and_decode(spark):
    rows = [("Corner Shop", "__label__Corner-Shop", "Corner Shop"),
            ("Coca-Cola", "__label__Coca-Cola", "Coca Cola"),
            ("A \t B ", "__label__A-B-", "A B "),
            ("", "__label__", ""),
            (None, None, None)]
    df = spark.createDataFrame(rows, "m string, label string, back string")
    out = df.select(L.encode_label("m").alias("e"), L.decode_label(L.encode_label("m")).alias("d"),
                    "label", "back").collect()
    assert [(r.e, r.d) for r in out] == [(r.label, r.back) for r in out]


def test_training_line_is_null_without_merchant(spark):
    df = spark.createDataFrame([("Corner Shop", ""), (None, "X")], "m string, c string")
    assert [r.t for r in df.select(L.training_line("m", "c").alias("t")).collect()] == \
        ["__label__Corner-Shop ", None]


def test_parse_lines(spark):
    # Made-up training lines with the usual defects.
    lines = [("__label__A x  y", "f", 1), ("", "f", 2), ("   ", "f", 3), ("no label", "f", 4),
             ("__label__A\t__label__B z", "f", 5), ("__LABEL__A x", "f", 6),
             ("__label__C", "f", 7), ("x __label__D y ", "f", 8)]
    df = spark.createDataFrame(lines, "value string, corpus string, line_no long")
    parsed = {r.line_no: (r.labels, r.text) for r in corpus.parse_lines(df).collect()}
    assert parsed == {1: (["__label__A"], "x y"),
                      5: (["__label__A", "__label__B"], "z"),
                      7: (["__label__C"], ""),
                      8: (["__label__D"], "x y")}
    stats = corpus.corpus_label_stats(df).first()
    assert (stats.lines, stats.blank_lines, stats.unlabelled_lines, stats.multi_label_lines,
            stats.label_only_lines, stats.distinct_labels) == (8, 2, 2, 1, 1, 4)
