"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. Added to it is the sum of the
random vectors of the words around it, gathered from the labelled sample, less
the direction that all of them share. Runs of punctuation count as words. A document is the mean of its words' vectors and of the products of
neighbouring ones, which tell order and repetition. A network with one hidden
layer turns them into a score, and a temperature fitted on texts kept aside makes
the score a probability.

Missing and empty texts get the score of a document without any words.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brandtrace.llm import common, labelled

FOLDS, FOLD = 5, 0
THRESHOLD = 0.3
BUCKETS = 1 << 16  # words share vectors beyond that
DIMENSIONS = 64
NONZERO = 6
REACH = 2  # words to each side that make up a word's context
HIDDEN = 32
EPOCHS = 60
TOKEN = re.compile(r"\w+|[^\w\s]+")


class Buckets(dict):
    """Bucket of each word, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 19:
            self.clear()
        self[word] = bucket = crc32(word.encode("utf-8", "replace")) % BUCKETS
        return bucket


def index_vectors(seed: int = 42) -> np.ndarray:
    """A few random entries of +1 or -1 for each bucket."""
    rng, vectors = np.random.default_rng(seed), np.zeros((BUCKETS, DIMENSIONS), np.float32)
    at = rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO))
    vectors[np.arange(BUCKETS)[:, None], at] = rng.choice([-1, 1], at.shape)
    return vectors


class QualityModel:
    """Scores texts; higher means better quality."""

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 42):
        self.buckets = Buckets()
        self.vectors = self._word_vectors(texts, index_vectors(seed))
        self._fit(self.pool(texts), np.asarray(labels, np.float32), np.random.default_rng(seed))

    def __getstate__(self):
        return self.__dict__ | {"buckets": Buckets()}

    def words(self, text: str) -> np.ndarray:
        buckets = self.buckets
        return np.array([buckets[w] for w in TOKEN.findall(text)], np.int64)

    def _word_vectors(self, texts, index):
        """Each word's own vector plus that of its context, scaled to length one."""
        scaled = lambda v: v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)
        apart, index = np.full(REACH, BUCKETS), np.vstack([index, np.zeros(DIMENSIONS, np.float32)])
        line = np.concatenate([apart, *(x for t in texts for x in (self.words(t), apart))])
        context, counts = np.zeros_like(index), np.bincount(line, minlength=BUCKETS + 1)
        for cut in range(0, len(line) - 2 * REACH, 1 << 16):
            part = line[cut:cut + (1 << 16) + 2 * REACH]
            size, own = len(part) - 2 * REACH, index[part]
            near = sum(own[shift:shift + size] for shift in range(2 * REACH + 1) if shift != REACH)
            word = part[REACH:REACH + size]
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            context[word[order][first]] += np.add.reduceat(near[order], first)
        context, counts = scaled(context[:BUCKETS]), counts[:BUCKETS]
        common_part = scaled(counts @ context)
        context = scaled(context - np.outer(context @ common_part, common_part))
        return scaled(context + scaled(index[:BUCKETS])).astype(np.float32)

    def pool(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
        for i, text in enumerate(texts):
            at = self.words(text)
            for cut in range(0, len(at), 1 << 16):
                found = self.vectors[at[cut:cut + (1 << 16) + 1]]
                out[i, :DIMENSIONS] += found[:1 << 16].sum(axis=0)
                out[i, DIMENSIONS:-1] += np.einsum("ij,ij->j", found[1:], found[:-1])
            out[i, -1] = out[i, DIMENSIONS:-1].sum()  # how alike neighbours are
            out[i] /= max(len(at), 1)
        return out

    def _fit(self, x, y, rng):
        if not len(y):  # nothing to learn from: every text scores one half
            x = np.zeros((1, x.shape[1]), np.float32)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        if not len(y):
            self.layers = [np.zeros_like(p) for p in self.layers]
        self.temperature = 1.0
        aside = np.arange(len(y)) % 5 == 4
        train, first, second, step = np.flatnonzero(~aside), 0.0, 0.0, 0
        first, second = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        for _ in range(EPOCHS):
            rng.shuffle(train)
            for rows in np.array_split(train, max(len(train) // 64, 1)) if len(train) else []:
                step += 1
                for p, g, m, v in zip(self.layers, self._gradients(x[rows], y[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if aside.any():
            logits, y = self.logits(x[aside]), y[aside]
            loss = lambda t: np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.5, 8, 41), key=loss)

    def _gradients(self, x, y):
        w1, b1, w2, b2 = self.layers
        x = (x - self.mean) / self.scale
        hidden = np.tanh(x @ w1 + b1)
        off = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y) / len(y)
        back = np.outer(off, w2) * (1 - hidden ** 2)
        return x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ off + 1e-4 * w2, off.sum(keepdims=True)

    def logits(self, x):
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def __call__(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pool(texts)) / self.temperature, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model fitted on a bounded sample of the labelled documents outside the held-out fold."""
    found: pd.DataFrame = labelled.sample(docs, labels, "quality", FOLDS, FOLD)
    return QualityModel(found.text.tolist(), found.label.to_numpy())


def drop_poor(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without those scored below the threshold."""
    rows, shared = docs.select(common.row(docs)), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("doc").field("text").to_pylist()]
            yield batch.filter(pa.array(shared.value(texts) >= THRESHOLD))

    return rows.mapInArrow(run, rows.schema).select("doc.*")


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = common.read(spark, data_dir, "documents")
    return labelled.report(docs, fit(docs, common.read(spark, data_dir, "labels")), FOLDS, FOLD, THRESHOLD)
