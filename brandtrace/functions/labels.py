"""Class labels: merchant name <-> label token, labelled training lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PREFIX = "__label__"
# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE_RUN = r"\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_label(merchant, prefix: str = LABEL_PREFIX) -> Column:
    """prefix + merchant with each run of ASCII white space replaced by '-'."""
    return F.concat(F.lit(prefix), F.regexp_replace(_col(merchant), ASCII_SPACE_RUN, "-"))


def training_line(merchant, clean_text, prefix: str = LABEL_PREFIX) -> Column:
    """Label, one space, cleaned text; NULL when either part is NULL."""
    return F.concat(encode_label(merchant, prefix), F.lit(" "), _col(clean_text))


def decode_label(label, prefix: str = LABEL_PREFIX) -> Column:
    """Remove every occurrence of the prefix, then turn each '-' into a space.

    Hyphens that were part of the merchant name are lost, so such names never
    decode back to themselves.
    """
    return F.translate(F.replace(_col(label), F.lit(prefix), F.lit("")), "-", " ")


def tokens(value) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(_col(value), ASCII_SPACE_RUN), lambda t: t != "")


def label_tokens(value, prefix: str = LABEL_PREFIX) -> Column:
    """Tokens that start with the prefix (case-sensitive), in order."""
    return F.filter(tokens(value), lambda t: t.startswith(prefix))


def text_tokens(value, prefix: str = LABEL_PREFIX) -> Column:
    """Tokens that are not labels, in order."""
    return F.filter(tokens(value), lambda t: ~t.startswith(prefix))
