"""Descriptive reports over transactions: narratives, cleaning, vocabulary, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandtrace.functions import labels as L
from brandtrace.functions import patterns as P
from brandtrace.functions import text as X
from brandtrace.functions import times as T
from brandtrace.operators.classes import CLASS
from brandtrace.operators.joins import lookup_join

DESC = "tr_description"
CLEAN = "tr_description_clean"
WORD = r"[\p{L}\p{N}]+"


def with_clean(df: DataFrame, source: str = DESC, target: str = CLEAN) -> DataFrame:
    return df.withColumn(target, X.clean_description(source))


def merchant_narrative_profile(df: DataFrame) -> DataFrame:
    """Rows per (merchant, cleaned narrative) for labelled rows."""
    labelled = with_clean(df.where(F.col(CLASS).isNotNull()).select(CLASS, DESC))
    return labelled.groupBy(CLASS, CLEAN).agg(F.count(F.lit(1)).alias("rows"))


def cleaning_impact_by_merchant(df: DataFrame) -> DataFrame:
    """Per merchant: rows losing dates/times, losing prices, or cleaning to nothing."""
    raw = F.coalesce(F.col(DESC), F.lit(X.NULL_TEXT))
    no_dates = X.strip_datetimes(DESC)
    steps = (df.where(F.col(CLASS).isNotNull())
               .select(CLASS, DESC, raw.alias("_raw"), no_dates.alias("_no_dates"))
               .withColumn("_no_prices", X.strip_prices("_no_dates"))
               .withColumn("_clean", X.finish_clean("_no_prices")))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return steps.groupBy(CLASS).agg(
        F.count(F.lit(1)).alias("rows"),
        flag(F.col(DESC).isNull()).alias("null_narratives"),
        flag(F.col("_no_dates") != F.col("_raw")).alias("datetime_rows"),
        flag(F.col("_no_prices") != F.col("_no_dates")).alias("price_rows"),
        flag(F.col("_clean") == "").alias("empty_rows"),
    )


def empty_clean_narratives(df: DataFrame, keep: list[str]) -> DataFrame:
    """Rows whose cleaned narrative is empty (a NULL narrative cleans to 'None')."""
    return df.where(X.clean_description(DESC) == "").select(*keep)


def token_frequencies(df: DataFrame) -> DataFrame:
    """Every cleaned-narrative word: total occurrences and rows containing it.

    A row gives all its words and, flagged, each distinct word once more; one
    aggregation with a map-side partial step counts both.
    """
    rows = with_clean(df.select(DESC)).select(X.words(CLEAN).alias("_words"))
    once = rows.select("_words", F.array_distinct("_words").alias("_distinct"))
    both = F.concat(F.transform("_words", lambda w: F.struct(w.alias("token"), F.lit(False).alias("_once"))),
                    F.transform("_distinct", lambda w: F.struct(w.alias("token"), F.lit(True).alias("_once"))))
    return (once.select(F.inline_outer(both)).where(F.col("token").isNotNull())
                .groupBy("token").agg(F.count_if(~F.col("_once")).alias("occurrences"),
                                      F.count_if(F.col("_once")).alias("rows")))


def class_top_tokens(df: DataFrame, top: int = 5) -> DataFrame:
    """Each merchant's ``top`` most frequent cleaned words (ties by word)."""
    words = (with_clean(df.where(F.col(CLASS).isNotNull()).select(CLASS, DESC))
               .select(CLASS, F.explode_outer(X.words(CLEAN)).alias("token"))
               .where(F.col("token").isNotNull()))
    counts = words.groupBy(CLASS, "token").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy(CLASS).orderBy(F.desc("occurrences"), F.asc("token"))
    return (counts.withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= top)
                  .select(CLASS, "rank", "token", "occurrences"))


def label_collisions(df: DataFrame, prefix: str = L.LABEL_PREFIX) -> DataFrame:
    """Labels shared by two or more distinct merchant strings."""
    per_merchant = (df.where(F.col(CLASS).isNotNull())
                      .groupBy(CLASS).agg(F.count(F.lit(1)).alias("_rows"))
                      .withColumn("label", L.encode_label(CLASS, prefix)))
    return (per_merchant.groupBy("label")
                        .agg(F.array_sort(F.collect_list(CLASS)).alias("merchants"),
                             F.count(F.lit(1)).cast("int").alias("n_merchants"),
                             F.sum("_rows").alias("rows"))
                        .where(F.col("n_merchants") >= 2))


def label_roundtrip_failures(registry: DataFrame, prefix: str = L.LABEL_PREFIX) -> DataFrame:
    """Registry names that do not survive encoding then decoding."""
    decoded = L.decode_label(L.encode_label("merchant_name", prefix), prefix)
    return (registry.select("merchant_id", "merchant_name", decoded.alias("decoded"))
                    .where(F.col("decoded") != F.col("merchant_name")))


def normalise_name(c) -> F.Column:
    """Outer white space removed, inner runs -> one space, lower case (Unicode)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, P.BLANK + "+", " ")))


def registry_coverage(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Per merchant label: rows, exact registry id, and registry matches after normalising."""
    per_merchant = (df.where(F.col(CLASS).isNotNull())
                      .groupBy(CLASS).agg(F.count(F.lit(1)).alias("rows")))
    exact = (registry.groupBy(F.col("merchant_name").alias(CLASS))
                     .agg(F.min("merchant_id").alias("exact_id")))
    by_norm = (registry.groupBy(normalise_name("merchant_name").alias("_norm"))
                       .agg(F.count(F.lit(1)).cast("int").alias("_matches")))
    out = (per_merchant.join(exact, CLASS, "left")
                       .withColumn("_norm", normalise_name(CLASS))
                       .join(by_norm, "_norm", "left"))
    return out.select(CLASS, "rows", "exact_id",
                      F.coalesce(F.col("_matches"), F.lit(0)).cast("int").alias("norm_matches"))


def resolve_merchants(df: DataFrame, registry: DataFrame) -> DataFrame:
    """``df`` with its registry merchant: ``status, merchant_id, merchant_name, category, country``.

    A label stands for the registry names equal to it or, if there are none,
    for those equal but for case and spacing. ``status`` is 'matched' for one
    such name, 'ambiguous' for several, 'unknown' for none and 'missing' without
    a label; only matched rows get a merchant. Each label is resolved once.
    """
    def plain(c):
        return F.lower(F.trim(F.regexp_replace(c, P.WHITESPACE_RUN, " ")))

    merchant = F.min(F.struct("merchant_id", "merchant_name", "category", "country"))
    exact = registry.groupBy(F.col("merchant_name").alias(CLASS)).agg(
        F.count(F.lit(1)).alias("_exact"), merchant.alias("_merchant"))
    similar = registry.groupBy(plain("merchant_name").alias("_plain")).agg(
        F.count(F.lit(1)).alias("_similar"), merchant.alias("_near"))
    names = (df.select(CLASS).where(F.col(CLASS).isNotNull()).distinct()
               .withColumn("_plain", plain(CLASS))
               .join(exact, CLASS, "left").join(similar, "_plain", "left")
               .select(CLASS, F.coalesce("_exact", "_similar", F.lit(0)).alias("_n"),
                       F.when(F.col("_exact").isNotNull(), F.col("_merchant")).otherwise(F.col("_near")).alias("_found")))
    status = (F.when(F.col(CLASS).isNull(), "missing").when(F.col("_n") == 1, "matched")
               .when(F.col("_n") > 1, "ambiguous").otherwise("unknown"))
    found = F.when(F.col("_n") == 1, F.col("_found"))
    return lookup_join(df, names, CLASS, how="left").select(*df.columns, status.alias("status"), *(
        found[c].alias(c) for c in ("merchant_id", "merchant_name", "category", "country")))


def late_transactions(df: DataFrame, allowed_lag_days: float = 2.0) -> DataFrame:
    """Per booking month: rows, rows received later than the allowed lag, largest lag."""
    day_start = T.utc_midnight("tr_date")
    lag_seconds = (F.unix_micros(F.col("tr_received")) - F.unix_micros(day_start)) / 1e6
    rows = (df.where(F.col("tr_date").isNotNull())
              .select(F.trunc("tr_date", "month").alias("month"), lag_seconds.alias("_lag")))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_lag") > allowed_lag_days * 86400.0, 1).otherwise(0)).cast("long")
         .alias("late_rows"),
        (F.max("_lag") / 86400.0).alias("max_lag_days"))


def alias_matches(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Labelled rows with ``alias_merchant``, the registry merchant whose statement alias they contain.

    Aliases are upper-case forms seen on statements. One is found where a word
    of the narrative begins, also after a prefix as in 'PP*ACME' and where the
    statement goes on ('ACME STOR' in 'ACME STORES'), but its first word must
    stand whole. Candidates come from an equi-join of the narrative's words with
    each alias's first word (a small, size-checked lookup). The longest matching
    alias wins, ties to the smallest merchant name. Rows with no match get a
    NULL ``alias_merchant``. Equal narratives are searched once.
    """
    first_word = F.regexp_extract("alias", WORD, 0)
    aliases = (registry.select("merchant_name", F.explode_outer("aliases").alias("alias"))
                       .select("merchant_name", F.trim("alias").alias("alias"))
                       .withColumn("_first", first_word).where(F.col("_first") != ""))
    rows = (df.where(F.col(CLASS).isNotNull())
              .withColumn("_up", F.upper(F.coalesce(F.col(DESC), F.lit("")))))
    words = (rows.select("_up").distinct()
                 .select("_up", F.explode_outer(F.array_distinct(F.regexp_extract_all("_up", F.lit(WORD), F.lit(0))))
                                 .alias("_first"))
                 .where(F.col("_first").isNotNull()))
    at_word = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.col("alias"), F.lit(r"\E"))
    best = (lookup_join(words, aliases, "_first")
            .where(F.contains("_up", "alias")).where(F.rlike("_up", at_word))
            .groupBy("_up")
            .agg(F.min(F.struct((-F.length("alias")).alias("l"),
                                F.col("merchant_name").alias("m"))).alias("_best"))
            .select("_up", F.col("_best.m").alias("alias_merchant")))
    return rows.join(best, "_up", "left").drop("_up")


def alias_match_baseline(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Per merchant label: rows, rows an alias matched, rows matched to that exact merchant."""
    counts = df.groupBy(CLASS, DESC).agg(F.count(F.lit(1)).alias("_rows"))

    def rows_if(cond):
        return F.sum(F.when(cond, F.col("_rows")).otherwise(0)).cast("long")

    return alias_matches(counts, registry).groupBy(CLASS).agg(
        F.sum("_rows").alias("rows"),
        rows_if(F.col("alias_merchant").isNotNull()).alias("matched_rows"),
        rows_if(F.col("alias_merchant") == F.col(CLASS)).alias("correct_rows"),
    ).withColumn("accuracy", F.col("correct_rows") / F.col("rows"))


def registry_active_coverage(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered merchant label: rows booked before listing or after delisting.

    Transactions are matched to the registry by exact name (a small,
    size-checked lookup); a label with dated rows outside its merchant's
    listed_on..delisted_on window points at a stale or wrong label.
    """
    window = registry.select(F.col("merchant_name").alias(CLASS), "listed_on", "delisted_on")
    rows = df.where(F.col(CLASS).isNotNull() & F.col("tr_date").isNotNull()).select(CLASS, "tr_date")
    joined = lookup_join(rows, window, CLASS)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return joined.groupBy(CLASS).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("tr_date") < F.col("listed_on")).alias("before_listing"),
        count_if(F.col("delisted_on").isNotNull() & (F.col("tr_date") > F.col("delisted_on")))
         .alias("after_delisting"))
