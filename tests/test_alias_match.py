"""Alias matching equals a brute-force search for aliases where a word begins."""

from __future__ import annotations

import re

from brandtrace.operators import profiles

# Made-up registry aliases and statement narratives.
REGISTRY = [(1, "Quill Market", ["QUILL MARKE", "QM"]), (2, "Quill", ["QUILL"]),
            (3, "Oak Wines", None), (4, "Fern Cafe", ["FERN CAF", ""])]
ROWS = [(1, "Quill Market", "quill marketplace york"), (2, "Quill", "QUILL 12:30"),
        (3, "Oak Wines", "OAK WINES"), (4, "Fern Cafe", None), (5, "Fern Cafe", "x FERN CAFE"),
        (6, "Quill Market", "QM STORE"), (7, "Quill", "QUILLS"), (8, "Quill Market", "PP*QM 12"),
        (9, "Quill", "TRANQUILL SPA"), (10, "Quill Market", "x-quill marketplace"), (11, "Fern Cafe", "fern-cafe"),
        (7, "Quill", "QUILLS")]


def _brute(rows, registry):
    out = {}
    for key, _, text in rows:
        up = (text or "").upper()
        words = set(re.findall(r"[^\W_]+", up))
        best = None
        for _, name, aliases in registry:
            for alias in aliases or []:
                alias = alias.strip()
                if alias and alias.split()[0] in words and re.search(r"(?<![^\W_])" + re.escape(alias), up):
                    cand = (-len(alias), name)
                    best = cand if best is None or cand < best else best
        out[key] = best[1] if best else None
    return out


def test_alias_matches(spark):
    registry = spark.createDataFrame(REGISTRY, "merchant_id long, merchant_name string, aliases array<string>")
    rows = spark.createDataFrame(ROWS, "k long, tr_merchant string, tr_description string")
    got = {r.k: r.alias_merchant for r in profiles.alias_matches(rows, registry).collect()}
    assert got == _brute(ROWS, REGISTRY)
    summary = {r.tr_merchant: (r.rows, r.matched_rows, r.correct_rows)
               for r in profiles.alias_match_baseline(rows, registry).collect()}
    assert summary["Quill Market"] == (4, 4, 4)
    assert summary["Quill"] == (4, 1, 1)
