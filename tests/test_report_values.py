"""Report values counted a second time in plain Python, from the stored rows and their cleaned narratives."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from brandtrace.functions import text as X
from brandtrace.operators import corpus
from brandtrace.plans import cleaning, sampling, training
from brandtrace.sources import tables


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    rows = tables.transactions(spark, small_dir).withColumn("clean", X.clean_description("tr_description"))
    return rows.collect()


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def words(row):
    return row.clean.split(" ") if row.clean else []


def test_narratives_without_text(spark, small_dir, feed):
    found = Counter(map(tuple, cleaning.empty_clean_narratives(spark, small_dir).collect()))
    assert found == Counter((r.tr_id, r.tr_received, r.tr_merchant, r.tr_description) for r in feed if r.clean == "") and found


def test_narratives_per_merchant(spark, small_dir, feed):
    found = {(r.tr_merchant, r.tr_description_clean): r.rows for r in cleaning.merchant_narrative_profile(spark, small_dir).collect()}
    assert found == Counter((r.tr_merchant, r.clean) for r in feed if r.tr_merchant is not None)


def test_top_words_per_merchant(spark, small_dir, feed):
    counts = defaultdict(Counter)
    for r in feed:
        if r.tr_merchant is not None:
            counts[r.tr_merchant].update(words(r))
    wanted = {(m, i + 1, w, n) for m, c in counts.items()
              for i, (w, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5])}
    assert set(map(tuple, cleaning.class_top_tokens(spark, small_dir).collect())) == wanted


def test_sample_sizes_follow_the_rates(spark, small_dir, feed):
    sizes = Counter(r.tr_merchant for r in feed if r.tr_merchant is not None)
    kept = Counter(r.tr_merchant for r in sampling.sample_with_floor(spark, small_dir).collect())
    for merchant, n in sizes.items():
        rate = min(1.0, max(0.1, 100 / n))
        assert abs(kept[merchant] - n * rate) <= 5 * math.sqrt(n * rate * (1 - rate)), merchant
    found = [(r["count"], r.tr_merchant) for r in sampling.class_distribution(spark, small_dir).collect()]
    assert found == sorted(found) and {m for _, m in found} == {m for m, n in sizes.items() if n >= 100}
    assert all(n == sizes[m] for n, m in found if sizes[m] <= 5000)


def test_confusions_and_worst_merchants_agree(spark, tiny_dir, small_dir):
    pairs = training.confusion_pairs(spark, small_dir).collect()
    rows, right = Counter(), Counter()
    for r in pairs:
        rows[r.target] += r.rows
        right[r.target] += r.rows * (r.target == r.prediction)
    worst = training.worst_classes(spark, small_dir).collect()
    order = sorted(rows, key=lambda t: (right[t] / rows[t], -rows[t], t))[:20]
    assert [(r.rank, r.target, r.valid_rows) for r in worst] == [(i + 1, t, rows[t]) for i, t in enumerate(order)]
    assert all(abs(r.accuracy - right[r.target] / rows[r.target]) < 1e-12 for r in worst)


def test_default_classifier_and_its_predictions(spark, tiny_dir):
    parsed = corpus.parse_lines(tables.labelled_lines(spark, tiny_dir)).collect()
    lines = Counter(label for r in parsed for label in set(r.labels))
    found = {r.label: r for r in training.train_classifier(spark, tiny_dir).collect()}
    assert {label: r.n_lines for label, r in found.items()} == lines
    assert sum(r.train_accuracy * r.n_lines for r in found.values()) / sum(lines.values()) >= max(lines.values()) / len(parsed)
    requests = tables.scoring_requests(spark, tiny_dir).select("request_id", X.clean_description("input").alias("clean")).collect()
    both = {r.request_id: (r.before, r.after) for r in training.model_roundtrip(spark, tiny_dir).collect()}
    predicted = {r.request_id: r.prediction for r in training.predict_label(spark, tiny_dir).collect()}
    assert set(both) == set(predicted) == {r.request_id for r in requests}
    known = {label.replace("__label__", "").replace("-", " ") for label in lines}
    assert all(before == after == predicted[i] and after in known for i, (before, after) in both.items())
    assert len({r.clean for r in requests}) == len({(r.clean, predicted[r.request_id]) for r in requests})
