"""Helpers shared by the corpus operators: tables, words, and stored intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything in ASCII but digits and lower-case letters separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared checkpoint folder that nothing has used yet."""
    return f"{checkpoint_root(spark)}/brandtrace/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)  # mostly text, read once or twice
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as the struct ``doc``, out of the way of an operator's own columns."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc")


def words(text: Column) -> Column:
    """Words of a text as an array, with A-Z in lower case; a missing text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def text_key(text: Column) -> Column:
    """64-bit hash of a text. With the document's id it tells rows apart even
    where ids repeat; rows equal in both are copies and share every result."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents in the given fold of the id's CRC-32; a missing id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
