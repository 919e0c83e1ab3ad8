"""Declared schemas of the tables the library reads.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets a streaming source start before any file exists.
"""

from pyspark.sql import types as T

CARD_TRANSACTIONS = T.StructType([
    T.StructField("tr_id", T.LongType()),
    T.StructField("tr_date", T.DateType()),
    T.StructField("tr_merchant", T.StringType()),
    T.StructField("tr_description", T.StringType()),
    T.StructField("tr_amount", T.DoubleType()),
    T.StructField("tr_received", T.TimestampType()),
])

# The four transaction columns plus the id, as kept by ingestion.
TRANSACTION_COLUMNS = ["tr_id", "tr_date", "tr_merchant", "tr_description", "tr_amount"]
RAW_COLUMNS = TRANSACTION_COLUMNS + ["tr_received"]

MERCHANT_REGISTRY = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

LABELLED_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("lr", T.DoubleType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("ws", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("minCount", T.IntegerType()),
    T.StructField("minCountLabel", T.IntegerType()),
    T.StructField("minn", T.IntegerType()),
    T.StructField("maxn", T.IntegerType()),
    T.StructField("neg", T.IntegerType()),
    T.StructField("wordNgrams", T.IntegerType()),
    T.StructField("loss", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("thread", T.IntegerType()),
    T.StructField("lrUpdateRate", T.IntegerType()),
    T.StructField("t", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("verbose", T.IntegerType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("model_location", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("params", RUN_PARAMS),
])

SCHEMAS = {
    "card_transactions": CARD_TRANSACTIONS,
    "merchant_registry": MERCHANT_REGISTRY,
    "scoring_requests": SCORING_REQUESTS,
    "labelled_lines": LABELLED_LINES,
    "training_runs": TRAINING_RUNS,
}
