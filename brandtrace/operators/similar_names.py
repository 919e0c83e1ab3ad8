"""For every text, the most similar name of a list, by shared three-letter pieces.

The names' pieces form an index: for each of the 36 ** 3 possible pieces, the names that
have it. A text looks up its own pieces and counts how often each name comes up. Large
lists are searched part by part, so an index never exceeds ``INDEXED_NAMES`` names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEXED_NAMES = 1_000_000  # some 100 bytes each
PIECE = 3
PIECES = 36 ** PIECE


def plain(text: Column) -> Column:
    """Only the ASCII letters and digits of a text, in lower case."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def pieces(text: str) -> np.ndarray:
    """The distinct pieces of a plain text, as numbers below ``PIECES``."""
    signs = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
    digits = np.where(signs >= ord("a"), signs - ord("a") + 10, signs - ord("0"))
    return np.unique(digits[:-2] * 36 ** 2 + digits[1:-1] * 36 + digits[2:]) if len(digits) >= PIECE else digits[:0]


class NameIndex:
    def __init__(self, names: list[str]):
        found = [pieces(name) for name in names]
        self.sizes = np.array([len(f) for f in found])
        piece, name = np.concatenate([*found, np.zeros(0, np.int64)]), np.repeat(np.arange(len(names)), self.sizes)
        self.names = name[np.argsort(piece, kind="stable")]
        self.ends = np.cumsum(np.bincount(piece, minlength=PIECES))
        self.starts = np.append(0, self.ends[:-1])

    def closest(self, text: str) -> tuple[int, float]:
        """Number and similarity of the first of the most similar names; -1 if none shares a piece."""
        wanted = pieces(text)
        lists = [self.names[self.starts[p]:self.ends[p]] for p in wanted]
        shared = np.bincount(np.concatenate(lists), minlength=len(self.sizes)) if lists else np.zeros(0)
        if not shared.any():
            return -1, 0.0
        similarity = 2 * shared / (self.sizes + len(wanted))
        best = int(similarity.argmax())
        return best, float(similarity[best])


def closest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct plain ``text`` with the ``id`` of the closest of ``names(id, name)`` and their ``similarity``.

    Similarity is twice the number of shared pieces over the sum of both numbers; the
    smallest id wins a tie. Texts that share no piece with any name are left out.
    """
    spark, distinct = texts.sparkSession, texts.select("text").where("text is not null").distinct()
    plain_names = names.select("id", plain(F.col("name")).alias("name"))
    parts = max(-(-names.count() // INDEXED_NAMES), 1)
    found = None
    for part in range(parts):
        listed = plain_names.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").toPandas()
        shared = spark.sparkContext.broadcast((listed["id"].to_numpy(np.int64), NameIndex(listed["name"].tolist())))

        def search(batches, shared=shared):
            ids, index = shared.value
            for batch in batches:
                best = [index.closest(text) for text in batch.column("text").to_pylist()]
                hit = np.array([b[0] for b in best], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text").filter(pa.array(hit >= 0)), pa.array(ids[hit[hit >= 0]]),
                     pa.array([b[1] for b in best if b[0] >= 0], pa.float64())], ["text", "id", "similarity"])

        some = distinct.mapInArrow(search, "text string, id long, similarity double")
        found = some if found is None else found.union(some)
    best = F.max_by(F.struct("id", "similarity"), F.struct(F.col("similarity"), -F.col("id")))
    return found if parts == 1 else found.groupBy("text").agg(best.alias("best")).select("text", "best.*")
