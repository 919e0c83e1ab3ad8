"""Text features as Spark array expressions (no Python in the plan).

* word n-grams: all 1-grams in order, then all 2-grams, ... up to ``n``;
* character n-grams: substrings of '<word>' of ``minn``..``maxn`` code points;
* hashed ids: each feature string -> pmod(xxhash64(feature), bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandtrace.functions import text as X
from brandtrace.operators.joins import lookup_join


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_ngrams(words, n: int) -> Column:
    """Contiguous runs of 1..n words joined by spaces, shorter runs first."""
    w = _col(words)
    size = F.size(w)
    top = F.least(F.lit(int(n)), size)
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), top),
        lambda k: F.transform(F.sequence(F.lit(0), size - k),
                              lambda i: F.array_join(F.slice(w, i + 1, k), " "))))
    empty = F.array().cast("array<string>")
    return F.when((size == 0) | (F.lit(int(n)) < 1), empty).otherwise(grams)


def char_ngrams(words, minn: int, maxn: int) -> Column:
    """Substrings of '<' + word + '>' with minn..maxn code points, by start then length."""
    lo, hi = max(int(minn), 1), int(maxn)
    if hi < lo:
        return F.array().cast("array<string>")

    def of_word(w):
        b = F.concat(F.lit("<"), w, F.lit(">"))
        length = F.char_length(b)
        return F.flatten(F.transform(
            F.sequence(F.lit(1), length),
            lambda s: F.transform(F.filter(F.sequence(F.lit(lo), F.lit(hi)),
                                           lambda ln: s + ln - 1 <= length),
                                  lambda ln: F.substr(b, s, ln))))

    return F.flatten(F.transform(_col(words), of_word))


def hashed_ids(features, bucket: int) -> Column:
    """Bucket id in 0..bucket-1 for each feature, a fixed function of the string."""
    return F.transform(_col(features),
                       lambda f: F.pmod(F.xxhash64(f), F.lit(int(bucket))).cast("bigint"))


def text_words(text) -> Column:
    return X.words(text)


def prune_rare_words(df: DataFrame, keys: list[str], words_col: str, min_count: int) -> DataFrame:
    """Remove words seen fewer than ``min_count`` times over all rows of ``df``.

    The vocabulary is counted with one aggregation; rows are rebuilt with
    their remaining words in the original order.
    """
    if min_count <= 1:
        return df
    exploded = (df.select(*keys, F.posexplode_outer(words_col).alias("_pos", "_word"))
                  .where(F.col("_word").isNotNull()))
    frequent = (exploded.groupBy("_word").agg(F.count(F.lit(1)).alias("_c"))
                        .where(F.col("_c") >= min_count).select("_word"))
    kept = lookup_join(exploded, frequent, "_word", how="left_semi")
    rebuilt = (kept.groupBy(*keys)
                   .agg(F.array_sort(F.collect_list(F.struct("_pos", "_word"))).alias("_kept"))
                   .select(*keys, F.transform("_kept", lambda s: s["_word"]).alias("_pruned")))
    out = df.join(rebuilt, keys, "left")
    return (out.withColumn(words_col, F.coalesce("_pruned", F.array().cast("array<string>")))
               .drop("_pruned"))


def add_features(df: DataFrame, words, word_ngrams_n: int = 5, minn: int = 0,
                 maxn: int = 0, out: str = "features") -> DataFrame:
    """Add word (and optional character) n-gram features computed from ``words``.

    The words are first stored in a column, so the n-gram lambdas read a
    column instead of re-evaluating the expression behind it per n-gram.
    """
    with_words = df.withColumn("_words", _col(words))
    feats = word_ngrams("_words", word_ngrams_n)
    if maxn > 0:
        feats = F.concat(feats, char_ngrams("_words", minn, maxn))
    return with_words.withColumn(out, feats).drop("_words")


def line_features(parsed: DataFrame, keys: list[str], word_ngrams_n: int = 5,
                  min_count: int = 1, minn: int = 0, maxn: int = 0) -> DataFrame:
    """Add ``features``: word n-grams (after rare-word pruning), then character n-grams."""
    with_words = parsed.withColumn("_words", text_words("text"))
    with_words = prune_rare_words(with_words, keys, "_words", min_count)
    feats = word_ngrams("_words", word_ngrams_n)
    if maxn > 0:
        feats = F.concat(feats, char_ngrams("_words", minn, maxn))
    return with_words.withColumn("features", feats).drop("_words")
