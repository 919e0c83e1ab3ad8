"""Turn raw documents into a training mix: one stage after the other, each stored before the next.

Poor texts go, then exact and near copies, then documents with benchmark
passages; what is left is mixed by source. Every stage works on all documents
the one before kept, and all but the last return the columns they were given.
Missing ids, texts and sources, repeated rows and empty tables are handled as
each operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandtrace.llm import common, decontaminate, exact_dedup, mixing, quality, simhash_dedup


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_poor(docs, quality.fit(docs, common.read(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash."""
    return simhash_dedup.drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, common.read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the sources' target weights, in shuffled shards."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from ``<data_dir>/documents.parquet``."""
    docs = common.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
