"""Narrative cleaning as Spark column expressions.

Each step is ``Column -> Column``; :func:`clean_description` nests them into
one expression, so a projection cleans a narrative in a single generated-code
pass. Case is kept throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brandtrace.functions import patterns as P

NULL_TEXT = "None"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_numeric_dates(c) -> Column:
    """Numeric dates with one guard character on each side -> one space."""
    return F.regexp_replace(_col(c), P.STRIP_NUMERIC_DATES, " ")


def strip_wordy_dates(c) -> Column:
    """Month-name, undelimited and masked dates with their guards -> one space."""
    return F.regexp_replace(_col(c), P.STRIP_WORDY_DATES, " ")


def strip_times(c) -> Column:
    """Clock times -> one space (no guards: '10:30 AMAZON' -> ' AZON')."""
    return F.regexp_replace(_col(c), P.STRIP_TIMES, " ")


def strip_datetimes(c, null_as: str = NULL_TEXT) -> Column:
    """Dates, times and date-time combinations in one pass.

    A missing narrative first becomes the text ``null_as``, so the result is
    never NULL.
    """
    return F.regexp_replace(F.coalesce(_col(c), F.lit(null_as)), P.STRIP_DATETIMES, " ")


def strip_prices(c) -> Column:
    """Delete decimal amounts followed by 'gbp' or '%'."""
    return F.regexp_replace(_col(c), P.PRICE, "")


def strip_parentheses(c) -> Column:
    """Delete '(' and ')' and keep what is between them."""
    return F.translate(_col(c), "()", "")


def expand_ampersand(c) -> Column:
    """'&' -> ' and '."""
    return F.replace(_col(c), F.lit("&"), F.lit(" and "))


def keep_alphanumeric(c) -> Column:
    """Each run of characters outside ASCII letters and digits -> one space."""
    return F.regexp_replace(_col(c), P.NON_ALPHANUMERIC_RUN, " ")


def collapse_whitespace(c) -> Column:
    """Each run of ASCII white space -> one space."""
    return F.regexp_replace(_col(c), P.WHITESPACE_RUN, " ")


def strip_card_masks(c) -> Column:
    """Lower-case masks of two or more 'x' between white space -> one space."""
    return F.regexp_replace(_col(c), P.CARD_MASK, " ")


def trim_text(c) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.trim(_col(c))


def finish_clean(without_prices) -> Column:
    """The cleaning steps that follow date, time and price removal."""
    out = strip_parentheses(without_prices)
    out = expand_ampersand(out)
    out = keep_alphanumeric(out)
    out = collapse_whitespace(out)
    out = strip_card_masks(out)
    return trim_text(out)


def clean_description(c, null_as: str = NULL_TEXT) -> Column:
    """The cleaned narrative used for training, in the fixed step order."""
    return finish_clean(strip_prices(strip_datetimes(c, null_as)))


def words(c) -> Column:
    """Space-separated words of a cleaned text; an empty text has none."""
    text = _col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))
