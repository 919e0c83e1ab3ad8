"""Language identification by hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by turning the first letter's vector two places and the
second's one, and multiplying all three. A text is the sum of its bound
vectors, and a language the sum of its texts, counted over all documents that
may be learned from. A text is in the language whose profile has the smallest
angle to its own; the score is the cosine, and 0 where it is negative.

Words are set apart by one blank, which counts as a letter. Texts that are
missing or have no letter get the language ``und`` and score 0.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

FOLDS, FOLD = 4, 2
DIMENSIONS = 512
LETTERS = 512  # letters whose code points agree modulo this share a vector
UNKNOWN = "und"


@cache
def is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def letter_vectors(seed: int = 42) -> tuple[np.ndarray, ...]:
    """The letters' vectors turned by two, one and no places."""
    drawn = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.roll(drawn, 2, axis=1), np.roll(drawn, 1, axis=1), drawn


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of three letters, each as one number, and how often they come."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.where(letter, points % LETTERS, 32)[letter | np.append(False, letter[:-1])].astype(np.int64)
    letters = np.concatenate([[32], letters, [32]])
    return np.unique((letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:], return_counts=True)


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the bound vectors."""
    two, one, none = letter_vectors()
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(codes), 1 << 14):
        part = codes[at:at + (1 << 14)]
        bound = two[part // LETTERS ** 2] * one[part // LETTERS % LETTERS] * none[part % LETTERS]
        total += counts[at:at + (1 << 14)].astype(np.float32) @ bound.astype(np.float32)
    return total


def profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector per language of ``docs(text, lang)``, summed over all rows."""

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                sums[lang] = sums.get(lang, 0) + bundle(*trigrams(text))
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])], ["lang", "profile"])

    parts = docs.select("text", "lang").dropna().mapInArrow(run, "lang string, profile array<double>")
    total = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).value.alias("v")).collect()
    return {r.lang: np.array(r.v) for r in sorted(rows)}


def identify(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of ``text``."""
    others, names = [c for c in docs.columns if c != "text"], [*known]
    matrix = np.array([known[n] / max(np.linalg.norm(known[n]), 1e-9) for n in names]).reshape(-1, DIMENSIONS)

    def best(text):
        codes, counts = trigrams(text or "")
        if not len(codes) or not names:
            return UNKNOWN, 0.0
        vector = bundle(codes, counts)
        cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
        return names[cosines.argmax()], float(np.clip(cosines.max(), 0, 1))

    def run(batches):
        for batch in batches:
            found = [best(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*others, "lang_pred", "score"])

    schema = docs.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(run, schema)


def report_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs, held = common.read(spark, data_dir, "documents"), common.held_out(F.col("doc_id"), FOLDS, FOLD)
    known = profiles(docs.filter(~held))
    return identify(docs.select("doc_id", "text"), known).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")
