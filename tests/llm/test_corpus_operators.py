"""Corpus operators against brute force, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import re

import pytest
import xxhash

from brandtrace.llm import (decontaminate, exact_dedup, html_text, language, licenses, mixing, quality,
                            simhash_dedup, toxicity)
from brandtrace.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int = 80) -> str:
    """Invented words, the same for each seed."""
    return " ".join(hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, missing values, a very long text and a clashing column name; all made up."""
    texts = [prose(1), prose(1).replace(" ", "\n ") + " ", prose(2), None, "", " \t", "Éa Über 東京", prose(3, 20_000),
             prose(4) + " Released under the MIT License.", "gnu general public license " * 3, "one", prose(2)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, prose(1), None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_copies_are_grouped_by_full_text(docs, none):
    found = exact_dedup.find_copies(exact_dedup.archive(docs)).collect()
    sizes = {r.doc_id: r.group_size for r in found}
    assert len(found) == 14 and sizes[0] == sizes[1] == sizes[None] == 3 and sizes[2] == sizes[11] == 3
    assert {r.keep_id for r in found if r.doc_id in (0, 1, None)} == {1}  # the longest original
    assert {r.keep_id for r in found if r.doc_id in (3, 4, 5)} == {5}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 5, 6, 7, 8, 9, 10]
    assert exact_dedup.drop_copies(none).count() == 0


def test_equal_digests_of_different_texts_stay_apart(docs):
    from pyspark.sql import functions as F

    weak = exact_dedup.find_copies(exact_dedup.archive(docs, digest=lambda content: F.lit("same")))
    exact = exact_dedup.find_copies(exact_dedup.archive(docs))
    pick = lambda df: sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in df.collect())
    assert pick(weak) == pick(exact)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One two", "A b C d", prose(5), "é É  x\ty z"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text.encode()) == bits


def test_all_fingerprints_within_two_bits_are_linked(spark):
    """Clusters around a few centres, compared pair by pair."""
    import numpy as np

    rng = np.random.default_rng(1)
    values = {0, -1}
    for centre in rng.integers(-2 ** 63, 2 ** 63 - 1, 12):
        for _ in range(40):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))
            values.add(int(np.uint64(int(centre) & (2 ** 64 - 1) ^ flips).view(np.int64)))
    values = sorted(values)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    links = simhash_dedup.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.root for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == {v: top(v) for v in values}


def test_one_document_of_each_near_copy_group_stays(docs, none):
    left = sorted(r.doc_id for r in simhash_dedup.drop_near_copies(docs).collect())
    assert left == [0, 2, 3, 6, 7, 8, 9, 10]
    assert simhash_dedup.drop_near_copies(none).count() == 0


def test_benchmark_windows_match_brute_force(spark, docs, none):
    text = prose(1).split()
    items = spark.createDataFrame(
        [("a", " ".join(text[5:30])), ("b", "ONE"), ("c", None), ("d", ""), ("e", "public license"), ("a", prose(9)),
         ("f", " ".join(text[:9] + ["changed"]))], "item_id string, text string")
    found = {(r.doc_id, r.text_key): (r.n_hit, r.item_ids) for r in decontaminate.contaminated(docs, items).collect()}
    by_id = {k[0]: v for k, v in found.items()}
    assert by_id == {0: (25, ["a"]), 1: (25, ["a"]), None: (25, ["a"]), 10: (1, ["b"]), 9: (6, ["e"])}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [
        2, 2, 3, 4, 5, 6, 7, 8, 11]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.drop_contaminated(none, items).count() == 0


def test_licenses_by_name_and_by_notice(spark, none):
    notice = next(n for n, label in licenses.NOTICES.items() if label == "bsd").split()
    changed = " ".join([*notice[:6], "inserted", *notice[6:10], *notice[11:]])
    rows = spark.createDataFrame([(1, f"x {changed} y"), (2, "The MIT  License; cc-by"), (3, None), (4, "license mit")],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, r.label, r.start, r.exact) for r in licenses.spans(rows).collect())
    assert found == [(1, "bsd", 1, False), (2, "cc-by", 3, True), (2, "mit", 1, True)]
    assert licenses.spans(none).count() == 0


def test_mix_meets_targets_and_agrees_on_reruns(spark, none):
    rows = [(i, prose(i, 1 + i * 7 % 50), "en", [None, "a", "b", "c"][min(i % 8, 3)], None) for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.mixed_documents(docs).collect()
    size = {i: len(t.split()) for i, t, *_ in rows}
    given, taken = {}, {}
    for i, _, _, source, _ in rows:
        given[source] = given.get(source, 0) + size[i]
    for r in drawn:
        taken[r.source] = taken.get(r.source, 0) + size[r.doc_id]
    # a and b weigh 5 and 2 but have an eighth of the words each; c weighs 1, the missing source 5.
    total, capped = sum(given.values()), 3 * (given["a"] + given[None])
    assert taken["a"] == 3 * given["a"] and taken[None] == 3 * given[None]
    assert abs(taken["b"] - min((total - capped) * 2 / 3, 3 * given["b"])) <= 2
    assert abs(sum(taken.values()) - total) <= 4
    again = mixing.mixed_documents(docs.repartition(7)).collect()
    pick = lambda rows: sorted((r.doc_id, r.mix_copy, r.mix_shard) for r in rows)
    assert pick(drawn) == pick(again)
    assert mixing.mixed_documents(none).count() == 0


def test_template_slot_holds_the_article(spark):
    page = ('<html><body><nav><a>Menu</a></nav><div class="story"><h1>T{0} &amp; more</h1><p>First\n  {0}<br>line<p>'
            '<b>Se</b>cond</div><script>x = "</p>"</script><aside>Other</aside><footer>(c)</footer></body></html>')
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(3)]
    rows += [(3, None, None), (4, "http://h.example/y", ""), (5, "http://solo.example", "<article>Only &lt;this&gt;</article>no")]
    found = {r.page_id: r.text for r in html_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i} & more\nFirst {i} line\nSecond" for i in range(3)} | {3: "", 4: "", 5: "Only <this>"}


def test_all_slots_of_the_story_are_read(spark):
    pages = {
        "split": ('<body><div class="top">Site</div><div class="head"><h1>T{0}</h1></div>'
                  '<div class="story"><div>{1}</div><div>{2}</div></div></body>'),
        "teaser": "<body><article>T{0}\n<p>{1}<p>{2}</article><div><div><article>Read {0}</article></div></div></body>"}
    rows = [(f"{host} {i}", f"http://{host}.example/{i}", page.format(i, prose(180 + i, 60), prose(190 + i, 40)))
            for host, page in pages.items() for i in range(3)]
    found = {r.page_id: r.text for r in html_text.extract(
        spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert found == {f"{host} {i}": f"T{i}\n{prose(180 + i, 60)}\n{prose(190 + i, 40)}" for host in pages for i in range(3)}


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><nav>Menu</nav><p>{0}</p></body>',
    '<body><div class="content-with-sidebar">{0}</div><div class="sidebar">Other</div></body>',
    '<body><article class="post comments-open">{0}</article><div class="comments">Nice</div></body>',
    '<body><form><nav>Menu</nav><article>{0}</article></form></body>',
    '<body><div class="widget"><div>{0}</div><div class="share">Share</div></div></body>'])
def test_containers_around_the_story_are_not_boilerplate(page):
    story = prose(170)
    assert [b.text for b in html_text.parse(page.format(story))[1] if not b.hidden] == [story]


def test_classifiers_on_documents_held_out(spark, small_dir):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    for report, label, least in ((quality.report_quality, "quality", 0.93), (toxicity.report_toxicity, "toxic", 0.93)):
        rows = report(spark, small_dir).collect()
        held = [r for r in rows if r.held_out and r.doc_id in labels]
        assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows)
        assert sum(r.predicted == labels[r.doc_id][label] for r in held) >= least * len(held)


def test_languages_and_texts_without_letters(spark, small_dir, none):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held = [r for r in language.report_languages(spark, small_dir).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "12 !? ²"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, {"en": language.bundle(*language.trigrams("the"))}).collect()} == {"und"}
    assert language.profiles(none) == {}


def test_pipeline_stages_keep_columns_and_take_odd_tables(spark, docs, none, small_dir):
    import corpus_pipeline

    for table in (docs, none):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, small_dir).columns == docs.columns
            table = corpus_pipeline.common.stored(stage(spark, table, small_dir), "stage-test")
        corpus_pipeline.STAGES[-1][1](spark, table, small_dir).count()
