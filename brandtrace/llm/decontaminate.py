"""Benchmark decontamination by a prefix-filtered join of word windows.

A window is ten consecutive words of a benchmark item, or the whole item if it
is shorter. It is cut into shingles of up to three words. All places where the
corpus has any benchmark shingle are found in one pass; their counts order the
shingles by rarity. As a window must be contained whole, its rarest shingle
alone is a sufficient prefix: only places of that shingle are candidates. The
length and position of the window there must fit, and its other shingles must
follow in exactly their places.

Missing texts have no words. Items that repeat an id count as one item; an item
without an id counts under the empty id. Documents that agree in id and text
share their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from brandtrace.llm import common

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
KEY = ["doc_id", "text_key"]


def shingles(size):
    """``(pos, shingle)`` rows of the column ``words`` for shingles of ``size`` words."""
    parts = [F.slice("words", i + 1, F.greatest(F.size("words") - size + 1, F.lit(0))) for i in range(size)]
    return F.posexplode(F.arrays_zip(*(p.alias(f"w{i}") for i, p in enumerate(parts))))


def _rows(texts: DataFrame, keys: list, size: int) -> DataFrame:
    return texts.select(*keys, shingles(size).alias("pos", "at")).select(
        *keys, "pos", F.concat_ws(" ", *(F.col(f"at.w{i}") for i in range(size))).alias("shingle"))


def windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items with their shingles: ``item_id, n_words, window``."""
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         common.words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))))
    cut = texts.withColumn("start", starts).select(
        "item_id", F.slice("words", F.col("start"), window_words).alias("words"))
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    return cut.select("item_id", F.size("words").alias("n_words"), size.alias("size"), F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1),
        lambda i: F.array_join(F.slice("words", i, size), " ")).alias("window")).distinct()


def hits(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Windows found in documents: ``doc_id, text_key, item_id, start, n_words``, words counted from 0."""
    wanted = common.stored(windows(items, window_words), "benchmark-windows")
    texts = docs.select("doc_id", common.text_key(docs.text).alias("text_key"),
                        common.words(docs.text).alias("words"))
    parts = wanted.select("size", F.explode("window").alias("shingle")).distinct()
    # At most SHINGLE_WORDS sizes occur; usually one.
    sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect()) or [SHINGLE_WORDS]
    places = None
    for size in sizes:
        found = _rows(texts, KEY, size).join(
            parts.filter(F.col("size") == size).select("shingle"), "shingle").withColumn("size", F.lit(size))
        places = found if places is None else places.union(found)
    places = common.stored(places, "benchmark-places").distinct()

    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    # The rarest shingle of each window; windows with one that occurs nowhere can't match.
    rarest = (wanted.select("*", F.posexplode("window").alias("lead", "shingle"))
              .join(counts, "shingle", "left")
              .groupBy("item_id", "n_words", "size", "window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "lead")).alias("prefix"))
              .filter("prefix.n > 0")
              .groupBy(F.col("prefix.shingle").alias("shingle"))
              .agg(F.collect_list(F.struct("item_id", "n_words", "window", "prefix.lead")).alias("windows")))

    # What stands around each place, in reach of a window.
    reach = window_words - 1
    around = Window.partitionBy(*KEY, "size").orderBy("pos").rangeBetween(-reach, reach)
    near = places.withColumn("around", F.collect_list(F.struct("pos", "shingle")).over(around))
    candidate = F.explode(F.expr("""
        filter(windows, w -> pos >= w.lead and w.window = transform(
            filter(around, x -> x.pos between pos - w.lead and pos - w.lead + size(w.window) - 1),
            x -> x.shingle))"""))
    return near.join(rarest, "shingle").select(*KEY, "pos", candidate.alias("w")).select(
        *KEY, "w.item_id", (F.col("pos") - F.col("w.lead")).alias("start"), "w.n_words")


def contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents with benchmark windows: ``doc_id, text_key, n_hit, item_ids`` (as sorted strings)."""
    covered = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("n_words") - 1)))
    return hits(docs, items, window_words).groupBy(*KEY).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def same_document(left: DataFrame, right: DataFrame):
    return left.doc_id.eqNullSafe(right.doc_id) & (left.text_key == right.text_key)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark window."""
    rows = docs.select(common.row(docs), "doc_id",
                       common.text_key(docs.text).alias("text_key"))
    found = contaminated(docs, items)
    return rows.join(found, same_document(rows, found), "left_anti").select("doc.*")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many of its words lie in benchmark windows, and of which items."""
    docs = common.read(spark, data_dir, "documents")
    found = contaminated(docs, common.read(spark, data_dir, "benchmark"))
    rows = docs.select("doc_id", common.text_key(docs.text).alias("text_key"),
                       F.size(common.words(docs.text)).cast("long").alias("n_words"))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(found, same_document(rows, found), "left").select(
        rows.doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))
