"""Toxicity by a linear classifier over character n-grams scaled by log-count ratios.

An n-gram's scale is the logarithm of how much more often toxic than other
texts have it, as naive Bayes would count. N-grams that say little are left
out; a logistic regression weighs the rest. Texts are compared in lower case
and with everything but letters as one space.

Missing and empty texts have no n-grams and get the score of the intercept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from brandtrace.llm import common, labelled

FOLDS, FOLD = 3, 1
THRESHOLD = 0.7
SIZES = (5, 7, 9)  # in bytes
BITS = 22  # n-grams are hashed to that many bits
KEPT = 16384  # n-grams with a weight
CUT = 1 << 20  # bytes looked at together
# Lower case for A-Z; a space for all other ASCII characters but letters.
PLAIN = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def ngrams(text: str):
    """Hashes of the text's n-grams, in arrays of bounded size; an n-gram may come more than once."""
    line = b" %s " % b" ".join(text.encode("utf-8", "replace").translate(PLAIN).split())
    for at in range(0, max(len(line) - SIZES[0] + 1, 1), CUT):
        codes = np.frombuffer(line[at:at + CUT + SIZES[-1] - 1], np.uint8).astype(np.uint64)
        value = codes
        for size in range(2, SIZES[-1] + 1):
            value = value[:-1] * np.uint64(0x100000001B3) + codes[size - 1:]
            if size in SIZES:
                yield (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


class ToxicityModel:
    """Scores texts; higher means more likely toxic."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        y = np.asarray(labels, np.float64)
        counts = np.zeros((2, 1 << BITS))
        for text, label in zip(texts, y):
            counts[int(label), np.unique(np.concatenate(list(ngrams(text))))] += 1
        share = (counts + 1) / (np.array([[np.sum(y == 0)], [np.sum(y == 1)]]) + 2)
        ratio = np.log(share[1] / share[0])
        # Kept are the n-grams whose presence tells the classes apart best.
        gain = np.where(counts.sum(axis=0) >= 3, np.abs(ratio) * np.abs(share[1] - share[0]), 0)
        kept = np.sort(np.argsort(-gain, kind="stable")[:KEPT])
        self.slot = np.zeros(1 << BITS, np.int32)
        self.slot[kept] = np.arange(1, KEPT + 1)
        self.scale, self.weight, self.intercept = np.append(0, ratio[kept]), np.zeros(KEPT + 1), 0.0
        self._fit([self.present(t) for t in texts], y)

    def present(self, text: str) -> np.ndarray:
        """Which of the kept n-grams the text has."""
        found = [np.unique(self.slot[x]) for x in ngrams(text)]
        found = np.unique(np.concatenate(found))
        return found[found > 0]

    def _fit(self, rows, y, steps: int = 300):
        owner, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, []]).astype(int)
        value, bias = self.scale[column], np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        first, second = np.zeros(KEPT + 2), np.zeros(KEPT + 2)
        for step in range(1, steps + 1):
            logit = np.bincount(owner, value * self.weight[column], len(rows)) + bias
            off = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / max(len(y), 1)
            slope = np.append(np.bincount(column, value * off[owner], KEPT + 1) + 1e-5 * self.weight, off.sum())
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            move = 0.02 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            self.weight -= move[:-1]
            bias -= move[-1]
        self.weight, self.intercept = self.weight * self.scale, bias

    def __call__(self, texts: list[str]) -> np.ndarray:
        logit = np.array([self.weight[self.present(t)].sum() for t in texts]) + self.intercept
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents outside the held-out fold."""
    found = labelled.sample(docs, labels, "toxic", FOLDS, FOLD)
    return ToxicityModel(found.text.tolist(), found.label.to_numpy())


def report_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = common.read(spark, data_dir, "documents")
    return labelled.report(docs, fit(docs, common.read(spark, data_dir, "labels")), FOLDS, FOLD, THRESHOLD)
