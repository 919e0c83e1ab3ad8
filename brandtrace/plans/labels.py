"""Jobs about class labels: encoding, decoding, collisions and registry coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.functions import labels as L
from brandtrace.functions import text as X
from brandtrace.operators import corpus, dedupe, phrases, profiles, similar_names
from brandtrace.operators.joins import lookup_join
from brandtrace.session import work_dir
from brandtrace.sources import sinks, tables


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct merchant string and its class label."""
    merchants = (tables.transactions(spark, data_dir).select("tr_merchant")
                       .where(F.col("tr_merchant").isNotNull()).distinct())
    return merchants.select("tr_merchant", L.encode_label("tr_merchant").alias("label"))


def training_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's labelled training line (NULL without a merchant)."""
    tx = tables.transactions(spark, data_dir)
    line = L.training_line("tr_merchant", X.clean_description("tr_description"))
    return tx.select("tr_id", "tr_received", line.alias("fasttext"))


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label token of the training corpus and its merchant name."""
    lines = tables.labelled_lines(spark, data_dir)
    found = (lines.select(F.explode_outer(L.label_tokens("value")).alias("label"))
                  .where(F.col("label").isNotNull()).distinct())
    return found.select("label", L.decode_label("label").alias("merchant"))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_collisions(tables.transactions(spark, data_dir))


def label_roundtrip_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_roundtrip_failures(tables.merchant_registry(spark, data_dir))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.registry_coverage(tables.transactions(spark, data_dir),
                                      tables.merchant_registry(spark, data_dir))


def alias_match_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the registry's statement aliases alone identify each merchant."""
    return profiles.alias_match_baseline(tables.transactions(spark, data_dir),
                                         tables.merchant_registry(spark, data_dir))


def registry_active_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each registered merchant booked outside its listing window."""
    return profiles.registry_active_coverage(tables.transactions(spark, data_dir),
                                             tables.merchant_registry(spark, data_dir))


def resolve_merchants(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every transaction with its merchant in the registry, or why it has none.

    The latest delivery of each transaction is written to one folder per
    status, so ``<out>/status=matched`` is the usable table and the others
    wait for review.
    """
    path = out_path or work_dir(spark, "resolved-merchants")
    latest = dedupe.latest_per_id(tables.transactions(spark, data_dir))
    resolved = profiles.resolve_merchants(latest, tables.merchant_registry(spark, data_dir))
    sinks.overwrite_path(resolved, path, partition_by=["status"])
    return spark.read.schema(resolved.schema).parquet(path).select(
        "tr_id", "tr_merchant", "status", "merchant_id", "merchant_name", "category", "country")


def closest_registry_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry merchant whose name is most like each scoring request, also for brands without training data."""
    requests, registry = tables.scoring_requests(spark, data_dir), tables.merchant_registry(spark, data_dir)
    narrative = F.when(F.col("input").isNotNull(), similar_names.plain(X.clean_description("input")))
    texts = requests.select("request_id", narrative.alias("text"))
    names = registry.select(F.col("merchant_id").alias("id"), F.col("merchant_name").alias("name"))
    found = similar_names.closest_names(texts, names)
    named = lookup_join(found, registry.select(F.col("merchant_id").alias("id"), "merchant_name"), "id")
    return texts.join(named, "text", "left").select(
        "request_id", F.col("id").alias("merchant_id"), "merchant_name", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def mine_statement_aliases(spark: SparkSession, data_dir: str, min_rows: int = 5, min_share: float = 0.95) -> DataFrame:
    """Phrases of up to five words that stand on the statements of one registry merchant alone."""
    latest = dedupe.latest_per_id(tables.transactions(spark, data_dir))
    resolved = profiles.resolve_merchants(latest, tables.merchant_registry(spark, data_dir))
    narrative = F.upper(X.clean_description("tr_description"))
    texts = resolved.where("status = 'matched' and tr_description is not null").select("merchant_id", narrative.alias("_text"))
    return phrases.telling_phrases(texts.select("merchant_id", X.words("_text").alias("words")), "merchant_id",
                                   min_rows=min_rows, min_share=min_share)


def read_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines parsed into their labels and text."""
    return corpus.parse_lines(tables.labelled_lines(spark, data_dir))


def corpus_label_stats(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Per training file: blank, unlabelled, multi-label and label-only lines, distinct labels.

    Blank and unlabelled lines are also written to a quarantine table, so
    training never sees them.
    """
    lines = tables.labelled_lines(spark, data_dir)
    sinks.overwrite_path(corpus.quarantined_lines(lines),
                         quarantine_path or work_dir(spark, "quarantined-lines"))
    return corpus.corpus_label_stats(lines)


# Reference SQL (DuckDB) for the deterministic jobs above.
REGISTRY_ACTIVE_COVERAGE_SQL = """
SELECT t.tr_merchant, count(*) AS rows,
       count(*) FILTER (WHERE t.tr_date < r.listed_on) AS before_listing,
       count(*) FILTER (WHERE r.delisted_on IS NOT NULL AND t.tr_date > r.delisted_on) AS after_delisting
FROM card_transactions t JOIN merchant_registry r ON r.merchant_name = t.tr_merchant
WHERE t.tr_date IS NOT NULL
GROUP BY t.tr_merchant
"""

RESOLVE_MERCHANTS_SQL = r"""
WITH latest AS (
  SELECT tr_id, arg_max({'m': tr_merchant}, tr_received).m AS tr_merchant FROM card_transactions GROUP BY tr_id),
names AS (
  SELECT *, lower(trim(regexp_replace(merchant_name, '[\t\n\v\f\r ]+', ' ', 'g'))) AS plain FROM merchant_registry),
candidates AS (
  SELECT l.tr_merchant, r.* FROM (
    SELECT DISTINCT tr_merchant, lower(trim(regexp_replace(tr_merchant, '[\t\n\v\f\r ]+', ' ', 'g'))) AS plain
    FROM latest) l
  JOIN names r ON r.merchant_name = l.tr_merchant OR (r.plain = l.plain AND NOT EXISTS (
    SELECT 1 FROM merchant_registry e WHERE e.merchant_name = l.tr_merchant))),
one AS (
  SELECT tr_merchant, count(*) AS n, min(merchant_id) AS merchant_id, min(merchant_name) AS merchant_name,
         min(category) AS category, min(country) AS country
  FROM candidates GROUP BY tr_merchant)
SELECT tr_id, l.tr_merchant,
       CASE WHEN l.tr_merchant IS NULL THEN 'missing' WHEN n = 1 THEN 'matched'
            WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
       CASE WHEN n = 1 THEN merchant_id END AS merchant_id, CASE WHEN n = 1 THEN merchant_name END AS merchant_name,
       CASE WHEN n = 1 THEN category END AS category, CASE WHEN n = 1 THEN country END AS country
FROM latest l LEFT JOIN one ON one.tr_merchant = l.tr_merchant
"""

ENCODE_LABEL_SQL = r"""
SELECT DISTINCT tr_merchant,
       '__label__' || regexp_replace(tr_merchant, '[\t\n\v\f\r ]+', '-', 'g') AS label
FROM card_transactions WHERE tr_merchant IS NOT NULL
"""

LABEL_ROUNDTRIP_FAILURES_SQL = r"""
SELECT merchant_id, merchant_name, decoded FROM (
  SELECT merchant_id, merchant_name,
         replace(replace('__label__' || regexp_replace(merchant_name, '[\t\n\v\f\r ]+', '-', 'g'),
                         '__label__', ''), '-', ' ') AS decoded
  FROM merchant_registry)
WHERE decoded <> merchant_name
"""

REGISTRY_COVERAGE_SQL = r"""
WITH per_merchant AS (
  SELECT tr_merchant, count(*) AS rows FROM card_transactions
  WHERE tr_merchant IS NOT NULL GROUP BY tr_merchant),
exact AS (SELECT merchant_name, min(merchant_id) AS exact_id FROM merchant_registry GROUP BY 1),
normed AS (
  SELECT lower(trim(regexp_replace(merchant_name,
           '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'), ' ')) AS norm, count(*) AS matches
  FROM merchant_registry GROUP BY 1)
SELECT p.tr_merchant, p.rows, e.exact_id, coalesce(n.matches, 0)::INTEGER AS norm_matches
FROM per_merchant p
LEFT JOIN exact e ON e.merchant_name = p.tr_merchant
LEFT JOIN normed n ON n.norm = lower(trim(regexp_replace(p.tr_merchant,
           '[\t\n\v\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'), ' '))
"""

LABEL_COLLISIONS_SQL = r"""
WITH m AS (
  SELECT tr_merchant, count(*) AS rows,
         '__label__' || regexp_replace(tr_merchant, '[\t\n\v\f\r ]+', '-', 'g') AS label
  FROM card_transactions WHERE tr_merchant IS NOT NULL GROUP BY tr_merchant)
SELECT label, list_sort(list(tr_merchant)) AS merchants, count(*)::INTEGER AS n_merchants,
       sum(rows)::BIGINT AS rows
FROM m GROUP BY label HAVING count(*) >= 2
"""

DECODE_LABEL_SQL = r"""
WITH t AS (SELECT unnest(string_split_regex(value, '[\t\n\v\f\r ]+')) AS tok FROM labelled_lines)
SELECT DISTINCT tok AS label, replace(replace(tok, '__label__', ''), '-', ' ') AS merchant
FROM t WHERE starts_with(tok, '__label__')
"""

_TOKENS_SQL = r"""
SELECT corpus, line_no,
       list_filter(string_split_regex(value, '[\t\n\v\f\r ]+'), lambda x: x <> '') AS toks
FROM labelled_lines
"""

READ_TRAINING_LINES_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
p AS (
  SELECT corpus, line_no, list_filter(toks, lambda x: starts_with(x, '__label__')) AS labels,
         array_to_string(list_filter(toks, lambda x: NOT starts_with(x, '__label__')), ' ') AS text
  FROM t)
SELECT corpus, line_no, labels, coalesce(text, '') AS text FROM p WHERE len(labels) >= 1
"""

CORPUS_LABEL_STATS_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
p AS (
  SELECT corpus, len(toks) AS n_tokens,
         list_filter(toks, lambda x: starts_with(x, '__label__')) AS labels,
         len(list_filter(toks, lambda x: NOT starts_with(x, '__label__'))) AS n_text
  FROM t),
per_file AS (
  SELECT corpus, count(*) AS lines,
         count(*) FILTER (WHERE n_tokens = 0) AS blank_lines,
         count(*) FILTER (WHERE n_tokens > 0 AND len(labels) = 0) AS unlabelled_lines,
         count(*) FILTER (WHERE len(labels) >= 2) AS multi_label_lines,
         count(*) FILTER (WHERE len(labels) >= 1 AND n_text = 0) AS label_only_lines
  FROM p GROUP BY corpus),
distinct_labels AS (
  SELECT corpus, count(DISTINCT label) AS distinct_labels
  FROM (SELECT corpus, unnest(labels) AS label FROM p) GROUP BY corpus)
SELECT f.*, coalesce(d.distinct_labels, 0)::BIGINT AS distinct_labels
FROM per_file f LEFT JOIN distinct_labels d USING (corpus)
"""
