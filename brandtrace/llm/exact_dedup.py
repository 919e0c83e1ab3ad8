"""Exact deduplication as a stateful stream.

Every text is reduced to a SHA-256 digest of its characters without white
space. A streaming aggregation keeps one small state row per digest, on disk
(RocksDB) and without expiry: how often the digest came, and where the first
text with it is archived. Only texts whose digest came more than once are then
compared in full, so a group is made of equal bytes, never of equal digests.

Deliveries that come one after the other share a folder with the state and the
texts so far. A session may end between them: the next one goes on with the
state, fetches the first text of each digest that it knows from where the state
says it is, and compares it with the new one in full.

Missing texts count as empty, and empty texts are equal to each other. Rows
repeated in full are copies like any others: one of them stays. A row without
an id stays only if no copy of the same length has one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise each reserve megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def archive(docs: DataFrame, digest=lambda content: F.sha2(content, 256)) -> DataFrame:
    """``docs`` stored with a position (``_entry``), length and digest for each row."""
    content = without_white_space(docs.text)
    return common.stored(docs.select(
        common.row(docs),
        F.monotonically_increasing_id().alias("_entry"),
        F.length(F.coalesce(docs.text, F.lit(""))).alias("_chars"),
        digest(content).alias("_digest"), F.xxhash64(content).alias("_check")), "dedup-archive")


def seen_digests(entries: DataFrame, folder: str | None = None) -> DataFrame:
    """Stream ``entries`` (position, digest) through the keyed state in ``folder``, a new one unless given.

    Returns for each digest so far how often it came and the position of its first text.
    """
    spark = entries.sparkSession
    folder = folder or common.new_folder(spark, "dedup-state")
    feed, out = f"{folder}/feed", f"{folder}/seen/{uuid.uuid4().hex}"
    entries.write.mode("append").parquet(feed)
    stream = spark.readStream.schema(entries.schema).parquet(feed)
    counted = stream.groupBy("_digest").agg(F.count("*").alias("seen"), F.min("_entry").alias("first_entry"))
    position = entries.schema["_entry"].dataType.simpleString()
    schema = f"_digest string, seen long, first_entry {position}"
    spark.createDataFrame([], schema).write.parquet(f"{out}-none")  # there may be no batch

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (counted.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
         .trigger(availableNow=True)
         .foreachBatch(lambda rows, batch: rows.write.parquet(f"{out}-{batch}"))
         .start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Counts only grow, so the latest state of a digest is its largest.
    return (spark.read.schema(schema).parquet(f"{folder}/seen/*")
            .groupBy("_digest").agg(F.max("seen").alias("seen"), F.min("first_entry").alias("first_entry")))


def find_copies(archived: DataFrame) -> DataFrame:
    """For each archived row, the row of its group that stays: the longest text, then the smallest id.

    Columns: ``_entry, doc_id, keep_entry, keep_id, group_size, _digest``.
    """
    entries = archived.select("_entry", "_digest")
    repeated = seen_digests(entries).filter("seen > 1").select("_digest")
    hits = entries.join(repeated, "_digest", "left_semi").select("_entry")

    # Full comparison: rows are grouped by the text itself. Each task first
    # reduces its own copies to one row, so a huge group never meets in one task.
    order = F.struct(-F.col("_chars"), F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("_entry"))
    groups = (archived.join(hits, "_entry", "left_semi")
              .groupBy("_digest", "_check", without_white_space(F.col("doc.text")).alias("content"))
              .agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
              .select("_digest", "_check", "group_size",
                      F.col("best._entry").alias("keep_entry"), F.col("best.doc_id").alias("keep_id")))
    rows = archived.select("_entry", F.col("doc.doc_id").alias("doc_id"), "_digest", "_check")
    alone = F.col("keep_entry").isNull()
    return rows.join(groups, ["_digest", "_check"], "left").select(
        "_entry", "doc_id",
        F.when(alone, F.col("_entry")).otherwise(F.col("keep_entry")).alias("keep_entry"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "_digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    archived = archive(docs)
    kept = find_copies(archived).filter("_entry = keep_entry").select("_entry")
    return archived.join(kept, "_entry", "left_semi").select("doc.*")


def new_texts(docs: DataFrame, folder: str, delivery: str) -> DataFrame:
    """One row of each text in ``docs`` that no earlier delivery to ``folder`` had.

    Deliveries are ordered by name, such as their date. One that failed may be given again under its name.
    """
    spark = docs.sparkSession
    own = common.stored(archive(drop_copies(docs)).select("doc", "_digest", F.lit(delivery).alias("_entry")), "dedup-delivery")
    content = without_white_space(F.col("doc.text")).alias("content")
    own.select("_entry", "_digest", content).write.mode("append").option("compression", "zstd").parquet(f"{folder}/texts")
    known = seen_digests(own.select("_entry", "_digest"), folder).filter(F.col("first_entry") < delivery)

    # The state names the delivery with the first text of a digest; equal digests alone make no copy.
    texts = spark.read.schema("_entry string, _digest string, content string").parquet(f"{folder}/texts")
    wanted = own.select("_digest").join(known, "_digest").select("_digest", F.col("first_entry").alias("_entry"))
    first = texts.join(wanted, ["_digest", "_entry"], "left_semi").select("_digest", "content")
    return own.select("doc", "_digest", content).join(first, ["_digest", "content"], "left_anti").select("doc.*")


def report_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "text")
    return find_copies(archive(docs)).select(
        "doc_id", "keep_id", "group_size", (F.col("_entry") == F.col("keep_entry")).alias("kept"),
        F.col("_digest").alias("text_sha256"))
