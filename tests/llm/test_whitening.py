"""Whitened embeddings against exact sums and a plain eigensolver."""

from __future__ import annotations

import numpy as np
import pytest

from brandtrace.llm import whitening

NAN, INF = float("nan"), float("inf")


def test_eigenvectors_are_right_to_double_precision_also_in_clusters():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.arange(40.0) + 1, np.r_[np.full(10, 5.0), 5 + 1e-9 * np.arange(10), np.arange(20) / 7],
                   np.r_[np.full(39, 1e-3), 1e3], np.ones(40), np.zeros(40)):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        size = max(np.abs(values).max(), 1e-300)
        assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * size
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors with unusable ones, copies, and a column name that clashes."""
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [3, 2, 1, .5, .2, .1] + 7).tolist()
    odd = [None, [], [1.0] * 5 + [None], [NAN] * 6, [INF] + [0.0] * 5, [1.0, 2.0]]
    vectors = [*good, *odd, *[good[0]] * 50]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + [(None, good[1], None)],
                                 "vec_id long, embedding array<float>, whitened string").repartition(5)


def test_report_equals_brute_force(spark, table, scratch):
    table.write.parquet(f"{scratch}/embeddings.parquet")
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int)) for r in table.collect()
            if r.embedding and len(r.embedding) == 6 and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.array(sorted({tuple(v) for _, v in rows}))
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - sums / n).T @ (x - sums / n) / n
    values, vectors = np.linalg.eigh(covariance)
    found = {}
    for r in whitening.report_whitening(spark, scratch).collect():
        found.setdefault((r.vec_id, r.component), []).append(r)
    assert len(found) == 4 * len({i for i, _ in rows}) and n == 300
    signs = {}
    for vec_id, v in rows:
        for k in range(1, 5):
            r = found[vec_id, k][0]
            assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
            wanted = (v - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
            sign = signs.setdefault(k, np.sign(wanted * r.whitened))
            assert abs(r.whitened - sign * wanted) < 1e-9
            assert abs(r.explained - values[-k] / np.trace(covariance)) < 1e-12 and r.identity_error < 1e-10


def test_tables_without_variance(spark, table):
    empty = whitening.fit(whitening.grid_points(table.limit(0)))
    assert empty.count == 0 and whitening.whiten(table, empty).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    model = whitening.fit(whitening.grid_points(same))
    assert model.count == 1 and whitening.whiten(same, model).count() == 0
    line = spark.createDataFrame([(i, [1.0 * i, 2.0 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    found = whitening.whiten(line, whitening.fit(whitening.grid_points(line))).collect()
    assert len(found) == 9 and {len(r.whitened) for r in found} == {1}
