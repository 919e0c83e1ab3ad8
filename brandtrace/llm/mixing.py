"""Mix sources to target weights, in exact blocks dealt out by a splitting tree.

Sources in code point order (a missing source last) weigh 5, 2, 1, 5, 2, 1 and
so on and share as many words as all documents have. No source gives more than
three times its own words; what it can't give goes to the others by weight.

Each source is permuted and cut into blocks. It gives every block once per
whole pass over its words, and for what then remains of its target a run of
blocks, the last of them in part; a document or two more or less bring the sum
nearer to the target.

The blocks are dealt to output shards by a tree: at each node they are halved
at random, so that the numbers of blocks each source has in the two halves
follow the multivariate hypergeometric distribution and add up exactly. The
rows of a shard are then shuffled within the shard.

Draws hash ids and texts, so that reruns agree, however the files are split.
Missing and empty texts have no words; they come along with their block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandtrace.llm import common

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 64_000_000
CORRECTIONS = 2  # documents by which a source's last pass may be corrected
SEED = 42


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``doc`` with its ``source``, ``size`` in words and random ``draw``."""
    return docs.select(
        common.row(docs), F.col("source").cast("string").alias("source"),
        F.regexp_count(F.coalesce(docs.text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "source", common.text_key(docs.text)).alias("draw"))


def targets(rows: DataFrame, weights=WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Words each source shall give: ``source, source_size, target``. One row per source."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_need = Window.orderBy("need", "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    sources = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(by_name)).withColumn("weight", weight)
               .withColumn("cap", most * F.col("source_size")).withColumn("need", F.col("cap") / F.col("weight")))
    # Sources reach their cap in the order of need; level is what a unit of
    # weight gets if all before are capped and none from here on.
    total = F.sum("source_size").over(Window.partitionBy())
    capped = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = F.first(F.when(F.col("need") > F.col("level"), F.col("level")), ignorenulls=True).over(
        by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sources.withColumn("level", (total - capped) / weight_left).withColumn("level", level)
            .select("source", "source_size", F.when(
                F.col("need") > F.col("level"), F.col("weight") * F.col("level")).otherwise(
                F.col("cap")).cast("double").alias("target")))


def _deal(blocks: DataFrame, depth: int, seed: int) -> DataFrame:
    """Halve ``blocks(source, block, copy)`` at random ``depth`` times; ``shard`` is the path taken."""
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(depth):
        node = Window.partitionBy("shard")
        at = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "copy"),
                                              "source", "block", "copy"))
        blocks = blocks.withColumn("shard", 2 * F.col("shard") + (2 * at > F.count("*").over(node)).cast("int"))
    return blocks


def _closer(picked: DataFrame) -> DataFrame:
    """Add or leave out one document of each source's last pass, if that brings it nearer to its target."""
    missing = picked.groupBy("source", "part").agg(
        F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("got")).select(
        "source", (F.col("part") - F.col("got")).alias("missing"))
    off = F.abs(F.col("size") - F.abs("missing"))
    swap = (picked.alias("r").join(missing.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .filter((F.col("extra") == (F.col("missing") < 0)) & (off < F.abs("missing")) & (F.col("part") > 0))
            .groupBy("r.source").agg(F.min(F.struct(off.alias("off"), "draw")).draw.alias("draw"))
            .select("draw", F.lit(True).alias("swap")))
    return picked.join(swap, "draw", "left").withColumn(
        "extra", F.col("extra") != F.coalesce("swap", F.lit(False))).select(picked.columns)


def mix(rows: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The drawn copies ``(draw, copy, shard)`` of ``sized`` rows, and the sources' targets.

    Rows with one ``draw`` are copies of each other and are drawn together.
    """
    rows = common.stored(rows.groupBy("draw", "source").agg(F.sum("size").alias("size")), "mixing-sizes")
    plan = common.stored(targets(rows), "mixing-targets")
    words = plan.agg(F.sum("source_size")).first()[0] or 0
    depth = math.ceil(math.log2(max(words / SHARD_WORDS, 1)))

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("passes", passes).withColumn("part", F.col("target") - F.col("passes") * F.col("source_size"))
    n_blocks = F.ceil((F.col("source_size") + 1) / BLOCK_WORDS)
    same_source = F.col("r.source").eqNullSafe(F.col("p.source"))
    dealt = rows.alias("r").join(plan.alias("p"), same_source).select(
        "r.*", "passes", "part", F.pmod("draw", n_blocks).alias("block"))

    # Which blocks the last, partial pass reaches, and how far it goes into the last of them.
    along = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = common.stored(
        dealt.groupBy("source", "block", "passes", "part").agg(F.sum("size").alias("words"))
        .withColumn("room", F.col("part") - F.coalesce(F.sum("words").over(along), F.lit(0))), "mixing-blocks")
    same_block = same_source & (F.col("r.block") == F.col("p.block"))
    inside = F.col("room") >= F.col("words")
    whole = dealt.alias("r").join(blocks.filter(inside | (F.col("room") <= 0)).alias("p"), same_block).select(
        "r.*", (F.col("p.part") > 0) & (F.col("room") > 0))
    before = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cut = dealt.alias("r").join(blocks.filter(~inside & (F.col("room") > 0)).alias("p"), same_block).select(
        "r.*", "room").select(*dealt.columns, (
            F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2 <= F.col("room")))
    picked = common.stored(whole.union(cut).toDF(*dealt.columns, "extra"), "mixing-picks")
    for _ in range(CORRECTIONS):
        picked = common.stored(_closer(picked), "mixing-picks")
    copies = picked.select(
        "draw", "source", "block", F.explode(F.expr("sequence(1, 4)")).alias("copy"),
        (F.col("passes") + F.col("extra").cast("int")).alias("copies")).filter("copy <= copies")

    every = blocks.select("source", "block", F.explode(F.sequence(F.lit(1), F.col("passes").cast("int") + 1)).alias("copy"))
    shards = _deal(every, depth, seed)
    drawn = copies.alias("r").join(shards.alias("p"), same_block & (F.col("r.copy") == F.col("p.copy"))).select(
        "draw", "r.copy", "shard")
    return drawn, plan.select("source", "source_size", "target")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: drawn documents, shuffled within each shard.

    ``mix_shard`` and ``mix_copy`` are added; columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("mix_shard", "mix_copy")
    rows = sized(docs)
    drawn, _ = mix(rows)
    # A shard is spread over several tasks, as it may be large.
    return (rows.select("doc", "draw").join(drawn, "draw")
            .repartition("shard", F.pmod("draw", F.lit(64)))
            .sortWithinPartitions("shard", F.xxhash64("draw", "copy"))
            .select("doc.*", F.col("shard").alias("mix_shard"), F.col("copy").alias("mix_copy")))


def report_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its words, its source's target and the words the mix takes from it."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    rows = common.stored(sized(docs).withColumn("doc_id", F.col("doc.doc_id")).drop("doc"), "mixing-documents")
    drawn, plan = mix(rows)
    taken = drawn.groupBy("draw").agg(F.count("*").alias("copies"))
    return (rows.join(taken, "draw", "left").alias("r")
            .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("copies", F.lit(0))).cast("long").alias("taken")))
