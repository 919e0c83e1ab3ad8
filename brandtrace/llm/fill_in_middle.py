"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is a row of units: runs of letters A-Z, and every other character by itself.
Two cuts between units, drawn from the document's id, part it into prefix, middle
and suffix. One regular expression per text, whose counted groups never step back,
captures all three at once, and its replacement puts the middle last:

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

Some texts stay plain: a drawn share, empty or missing texts, and those that
contain a marker already, as they could not be told apart afterwards. Draws depend
on the id alone, so repeated rows come out alike; a missing id counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
MARKERS = "<[PSM]>"
SEED = 1
PLAIN_PERCENT = 10  # texts left as they are
SPM_PERCENT = 20  # of the others, those with the suffix first


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2^32, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
              spm_percent: int = SPM_PERCENT) -> DataFrame:
    """For every row of ``docs(doc_id, text, ...)``: the row as ``doc``, its number of ``units``, ``form`` and ``output``."""
    rows = docs.select(common.row(docs), F.coalesce(docs.text, F.lit("")).alias("_text"),
                       F.array(*draws(docs.doc_id, seed)).alias("_draws"))
    rows = rows.withColumn("units", F.regexp_count("_text", F.lit(UNIT)).cast("long"))
    one, other, plain, first = (F.col("_draws")[i] for i in range(4))
    one, other = one % (F.col("units") + 1), other % (F.col("units") + 1)
    kept = (F.col("_text") == "") | F.col("_text").rlike(MARKERS) | (plain % 100 >= 100 - plain_percent)
    rows = rows.select("doc", "_text", "units", F.least(one, other).alias("_start"), F.abs(one - other).alias("_length"),
                       F.when(kept, "plain").when(first % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*+)\z", "_start", "_length")
    moved = F.regexp_replace("_text", pattern, F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2"))
    return rows.select("doc", "units", "form", F.when(F.col("form") == "plain", F.col("_text")).otherwise(moved).alias("output"))


def parts(form: Column, output: Column) -> Column:
    """Prefix, middle and suffix of an output as an array; NULL if it is plain."""
    cut = F.split(output, MARKERS)  # what stands before the first marker is empty
    return F.when(form == "psm", F.array(cut[1], cut[3], cut[2])).when(form == "spm", F.array(cut[2], cut[3], cut[1]))


def restore(form: Column, output: Column) -> Column:
    """The original text, from form and output alone."""
    return F.coalesce(F.array_join(parts(form, output), ""), output)


def report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of every rearranged document, and of the text restored from it."""
    done = rearrange(common.read(spark, data_dir, "documents").select("doc_id", "text"))
    done = done.withColumn("_parts", parts(F.col("form"), F.col("output")))
    return done.select(
        "doc.doc_id", F.col("units").alias("n"), "form",
        F.char_length(F.col("_parts")[0]).cast("long").alias("prefix_chars"),
        F.char_length(F.col("_parts")[1]).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
