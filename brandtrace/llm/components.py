"""Connected components of a large graph, by alternating stars.

Each round links every node to the smallest neighbour of its smaller
neighbours, then hangs all smaller neighbours of a node on the smallest of
them. Nodes with many links are reduced in parts before they meet, and each
round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node it can reach.

    ``a`` and ``b`` are of one orderable type and never null. Repeated links
    are fine; a node linked only to itself is left out, as are all in an empty table.
    """
    links = _tidy(links)
    now, before = _state(links), None
    while now != before:
        far = links.join(_smallest(links), F.col("b") == F.col("node"), "left").select(
            "a", F.coalesce("least", "b").alias("b"))
        least = _smallest(far)
        near = far.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _tidy(near.union(least))
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
