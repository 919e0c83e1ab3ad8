"""Rearranged texts against a plain loop over their units."""

from __future__ import annotations

import hashlib
import re

import pytest

from brandtrace.llm import fill_in_middle

TEXTS = ["", None, "one", "Two words", "a-b\r\nc  \n", "éa Über 東京 \U0001F600x", "has <P> inside", "ends in <", "<S", "$1 \\ {2}",
         ">P<", "\x00nul", "word " * 30_000, "x" * 100_000]


def expected(doc_id, text: str, seed: int = 1):
    """Form, prefix, middle and output of a text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, each under many ids, with a missing id, a repeated row and clashing column names."""
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(20 * len(TEXTS))]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", None)], "doc_id long, text string, output string")


def test_report_equals_a_plain_loop(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)
    found = sorted(map(tuple, fill_in_middle.report_outputs(spark, scratch).collect()), key=lambda r: str(r[0]))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = []
    for doc_id, text in texts:
        n, form, prefix, middle, output = expected(doc_id, text)
        wanted.append((doc_id, n, form, prefix, middle, sha(output), sha(text)))
    assert found == sorted(wanted, key=lambda r: str(r[0]))
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_rows_come_back_whole(docs):
    done = fill_in_middle.rearrange(docs, seed=7, plain_percent=0, spm_percent=50)
    for row in done.collect():
        assert row.output == expected(row.doc.doc_id, row.doc.text or "", 7)[4] or row.form != "plain"
        assert row.doc.output in ("x", None)
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
