"""Narrative cleaning: hand-traced cases for every step and laws over real rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brandtrace.functions import patterns as P
from brandtrace.functions import text as X
from brandtrace.plans import cleaning

# (input, cleaned) pairs traced by hand from the cleaning rules.
CLEAN_CASES = [
    ("STARBUCKS LONDON 1233-242-43 2021", "STARBUCKS LONDON 1233 242 43 2021"),
    ("SHOP 2021-03-04 LEEDS", "SHOP LEEDS"),
    ("SHOP 31/12/2020", "SHOP"),
    ("SHOP 2021-03/04 LEEDS", "SHOP 2021 03 04 LEEDS"),
    ("REF20210304X", "RE"),
    ("SHOP ON 14 MAR 2019 BCC", "SHOP ON BCC"),
    ("SHOP 3rd of May", "SHOP"),
    ("SHOP ninth of May", "SHOP ninth of May"),
    ("SHOP 04MAR21 X", "SHOP X"),
    ("SHOP xx/xx/2020", "SHOP"),
    ("SHOP 09:45 TILL 2", "SHOP TILL 2"),
    ("10:30 AMAZON", "AZON"),
    ("FEE 12.99 gbp", "FEE"),
    ("FEE 3,50 gbp", "FEE"),
    ("RATE 2.75% X", "RATE X"),
    ("FEE 12.50 gbp", "FEE gbp"),
    ("FEE 12.99 GBP", "FEE 12 99 GBP"),
    ("M&S (UK)LTD", "M and S UKLTD"),
    ("CAFÉ*NERO", "CAF NERO"),
    ("CARD xxxx 1234", "CARD 1234"),
    ("CARD xxxx xxxx 1234", "CARD xxxx 1234"),
    ("CARD XXXX 1234", "CARD XXXX 1234"),
    ("***", ""),
    (None, "None"),
]

# (step, input, output) for the single steps.
STEP_CASES = [
    (X.strip_numeric_dates, "REF20210304X", "RE "),
    (X.strip_numeric_dates, "SHOP 2021-03/04 LEEDS", "SHOP 2021-03/04 LEEDS"),
    (X.strip_numeric_dates, "PAID 20\u0662\u0661-03-0\u0664 OK", "PAID OK"),
    (X.strip_numeric_dates, "PAID \u0662\u0660\u0662\u0661-03-04 OK", "PAID \u0662\u0660\u0662\u0661-03-04 OK"),
    (X.strip_numeric_dates, None, None),
    (X.strip_wordy_dates, "SHOP ON 14 MAR 2019 BCC", "SHOP ON BCC"),
    (X.strip_wordy_dates, "SHOP 3rd of May", "SHOP "),
    (X.strip_wordy_dates, "SHOP Sept 21 X", "SHOP X"),
    (X.strip_times, "10:30 AMAZON", " AZON"),
    (X.strip_times, "12.50 gbp", "  gbp"),
    (X.strip_times, "AT 9h15 pm.", "AT  "),
    (X.strip_datetimes, "SHOP ninth of May", "SHOP ninth of May"),
    (X.strip_datetimes, None, "None"),
    (X.strip_datetimes, "09:45 3 MAY 2020 10:00 TILL", "  TILL"),
    (X.strip_prices, "FEE 12.99 gbp", "FEE "),
    (X.strip_prices, "FEE 3,50 gbp", "FEE "),
    (X.strip_prices, "RATE 2.75% X", "RATE  X"),
    (X.strip_prices, "FEE 12.99 GBP", "FEE 12.99 GBP"),
    (X.strip_prices, "FEE 12 gbp", "FEE 12 gbp"),
    (X.strip_prices, "1.234,50 /gbp", ""),
    (X.strip_parentheses, "M&S (UK)LTD", "M&S UKLTD"),
    (X.expand_ampersand, "M&S", "M and S"),
    (X.expand_ampersand, "A & B", "A  and  B"),
    (X.keep_alphanumeric, "CAFÉ*NERO", "CAF NERO"),
    (X.keep_alphanumeric, " a\tb ", " a b "),
    (X.collapse_whitespace, " a \t\n b ", " a b "),
    (X.collapse_whitespace, "a\xa0\xa0b", "a\xa0\xa0b"),
    (X.strip_card_masks, "CARD xxxx xxxx 1234", "CARD xxxx 1234"),
    (X.strip_card_masks, "xxxx 1234", "xxxx 1234"),
    (X.strip_card_masks, "CARD xxxx1234", "CARD xxxx1234"),
    (X.strip_card_masks, "CARD XXXX 1234", "CARD XXXX 1234"),
    (X.trim_text, "  a b  ", "a b"),
    (X.trim_text, "\ta ", "\ta"),
    (X.trim_text, "   ", ""),
]


def test_clean_description_cases(spark):
    df = spark.createDataFrame(CLEAN_CASES, "i string, e string")
    rows = df.select("i", "e", X.clean_description("i").alias("o")).collect()
    assert [(r.i, r.o) for r in rows] == [(r.i, r.e) for r in rows]


@pytest.mark.parametrize("step,value,expected", STEP_CASES)
def test_single_steps(spark, step, value, expected):
    df = spark.createDataFrame([(value,)], "i string")
    assert df.select(step("i").alias("o")).first().o == expected


def test_clean_laws_on_real_rows(spark, small_dir):
    out = cleaning.clean_description(spark, small_dir)
    bad = out.where(F.col("tr_description_clean").isNull()
                    | ~F.col("tr_description_clean").rlike(r"^([A-Za-z0-9]+( [A-Za-z0-9]+)*)?$"))
    assert bad.count() == 0
    assert out.count() == spark.read.parquet(f"{small_dir}/card_transactions.parquet").count()


def test_clean_plan_stays_in_the_jvm(spark, small_dir):
    plan = cleaning.clean_description(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_impact_counts_each_step(spark, small_dir):
    from brandtrace.operators import profiles
    from brandtrace.sources import tables

    tx = tables.transactions(spark, small_dir)
    got = sorted(tuple(r) for r in profiles.cleaning_impact_by_merchant(tx).collect())
    raw = F.coalesce(F.col("tr_description"), F.lit("None"))
    no_dates = X.strip_datetimes("tr_description")
    direct = (tx.where(F.col("tr_merchant").isNotNull()).groupBy("tr_merchant").agg(
        F.count(F.lit(1)), F.sum(F.col("tr_description").isNull().cast("long")),
        F.sum((no_dates != raw).cast("long")),
        F.sum((X.strip_prices(no_dates) != no_dates).cast("long")),
        F.sum((X.clean_description("tr_description") == "").cast("long"))))
    assert got == sorted(tuple(r) for r in direct.collect())


def test_ruling_out_places_changes_no_result(spark):
    """Patterns that skip most places at once replace the same as plain ones; texts are made up of parts of dates."""
    parts = ["jan", "March", "sept", "of", " ", "  ", "\n", "1", "2021", "'21", "12", "3rd", "NINETH", "xx", "/", "-", ".", "10:30",
             "9h15", "pm", "20210304", "X", "é", "٣", "_", "ſecond", "auguſt", "31st", ",", "𝟙", "(", "may", "amazon"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(20_000)]
    plain = P.STRIP_DATETIMES.replace(P.POSSIBLE_START, "")
    assert plain != P.STRIP_DATETIMES
    different = [~X.strip_datetimes("t").eqNullSafe(F.regexp_replace("t", plain, " ")),
                 ~X.keep_alphanumeric("t").eqNullSafe(F.regexp_replace("t", "[^0-9A-Za-z]+", " "))]
    found = spark.createDataFrame([(t,) for t in texts], "t string").agg(*(F.count_if(d) for d in different)).first()
    assert tuple(found) == (0, 0)
