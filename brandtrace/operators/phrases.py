"""Short phrases that point to one group alone, found length by length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandtrace.operators.joins import lookup_join, materialise


def _runs(words: Column, length: int) -> Column:
    """Distinct runs of ``length`` words."""
    if length == 1:
        return F.array_distinct(words)
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    runs = F.transform(starts, lambda start: F.array_join(F.slice(words, start, length), " "))
    return F.when(F.size(words) >= length, F.array_distinct(runs))


def _part(name: str, length: int) -> Column:
    """A phrase of ``length`` words without its last word (``head``) or without its first (``tail``)."""
    return F.substring_index("phrase", " ", length - 1 if name == "head" else 1 - length).alias(name)


def telling_phrases(texts: DataFrame, group: str, max_words: int = 5, min_rows: int = 5,
                    min_share: float = 0.95) -> DataFrame:
    """The shortest phrases of ``texts(group, words)`` that tell a group apart: ``group, phrase, rows, share``.

    Words have no spaces in them; a phrase has one between two words.
    A phrase qualifies for a group with ``min_rows`` of the group's texts that have it,
    if they are ``min_share`` of all texts that have it. No phrase can be more frequent
    than its parts, and none is reported that contains a shorter one for the same group.
    So each length only looks at phrases whose parts are frequent but don't qualify.
    """
    equal = materialise(texts.groupBy(group, "words").agg(F.count("*").alias("n")))
    found, open_pairs = [], None
    for length in range(1, max_words + 1):
        runs = equal.select(group, "n", F.explode_outer(_runs(F.col("words"), length)).alias("phrase")).where("phrase is not null")
        if open_pairs is not None:
            still_open = materialise(open_pairs.select("phrase").distinct())
            for part in ("head", "tail"):
                runs = lookup_join(runs.select(group, "n", "phrase", _part(part, length)), still_open.withColumnRenamed("phrase", part),
                                   part, "left_semi", materialised=True)
        pairs = materialise(runs.groupBy("phrase", group).agg(F.sum("n").alias("rows")))
        totals = pairs.groupBy("phrase").agg(F.sum("rows").alias("total"))
        pairs = pairs.where(F.col("rows") >= min_rows).join(totals, "phrase")
        if open_pairs is not None:
            for part in ("head", "tail"):
                pairs = lookup_join(pairs.select(group, "phrase", "rows", "total", _part(part, length)),
                                    open_pairs.withColumnRenamed("phrase", part), [group, part], "left_semi", materialised=True)
        pairs = materialise(pairs.select(group, "phrase", "rows", (F.col("rows") / F.col("total")).alias("share")))
        found.append(pairs.where(F.col("share") >= min_share))
        open_pairs = materialise(pairs.where(F.col("share") < min_share).select(group, "phrase"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
