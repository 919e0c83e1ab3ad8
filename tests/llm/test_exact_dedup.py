"""Deliveries that share a lasting state. All texts are made up for the tests."""

from __future__ import annotations

from brandtrace.llm import exact_dedup

SCHEMA = "doc_id long, text string, seen long"


def test_deliveries_with_a_restart_between_them_equal_one_batch(spark, scratch):
    first = [(1, "a b", 0), (2, "ab", 0), (3, "c", 0), (4, None, 0)]
    second = [(5, "a  b ", 0), (6, "d", 0), (7, "d ", 0), (8, " ", 0), (3, "c", 0)]
    give = lambda session, rows, name: sorted(
        (r.doc_id, r.text) for r in exact_dedup.new_texts(session.createDataFrame(rows, SCHEMA), f"{scratch}/state", name).collect())
    assert give(spark, first, "2026-01") == [(1, "a b"), (3, "c"), (4, None)]
    later = spark.newSession()
    assert give(later, second, "2026-02") == [(7, "d ")]
    assert give(later, [], "2026-03") == []
    assert give(later, second, "2026-02") == [(7, "d ")]  # given again
    assert give(later, [(9, "D", 0), (10, "d", 0)], "2026-04") == [(9, "D")]
    plain = lambda rows: {"".join((r[1] or "").split()) for r in rows}
    batch = exact_dedup.drop_copies(spark.createDataFrame(first + second, SCHEMA)).collect()
    assert plain(batch) == plain([(1, "a b"), (3, "c"), (4, None), (7, "d ")]) and len(batch) == 4


def test_an_equal_digest_in_an_earlier_delivery_is_not_enough(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact_dedup.archive, "__defaults__", (lambda content: exact_dedup.F.substring(content, 1, 1),))
    give = lambda rows, name: {r.doc_id for r in exact_dedup.new_texts(spark.createDataFrame(rows, SCHEMA), f"{scratch}/state", name).collect()}
    assert give([(1, "xa", 0), (2, "xb", 0)], "1") == {1, 2}
    assert give([(3, "xc", 0), (4, "xb", 0)], "2") == {3}
