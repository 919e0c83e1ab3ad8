"""Main text of pages whose markup names little, and boilerplate inside the story. All pages are made up."""

from __future__ import annotations

import random

import pytest

from brandtrace.llm import html_text


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def extracted(spark, rows: list[tuple]) -> list[tuple]:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return sorted((r.page_id, r.text) for r in html_text.extract(pages).collect())


def test_template_tells_the_story_where_markup_names_nothing(spark):
    page = ("<body><div><ul><li><a href=/a>{m}</a><li><a href=/b>{m}</a></ul></div><div>{ad}</div>"
            "<div><h1>{t}</h1><p>{a}<p>{b}</div><div><p>All rights reserved by Example Press {i}</p></div></body>")
    rows, right = [], []
    for i in range(12):
        # The first page's story is shorter than its advert: the other pages tell where the story is.
        title, a, b = words(3 * i, 3), words(3 * i + 1, 2 if i == 0 else 80), words(3 * i + 2, 2 if i == 0 else 60)
        rows.append((i, f"https://plain.example/{i}", page.format(m=words(90 + i, 2), ad=words(70 + i, 10), t=title, a=a, b=b, i=i)))
        right.append((i, f"{title}\n{a}\n{b}"))
    assert extracted(spark, rows) == right
    assert extracted(spark, rows + rows) == sorted(right + right)  # repeated rows
    assert extracted(spark, []) == []


def test_words_of_an_optional_part_are_template_text(spark):
    page = "<body><div><p>{0}</p><p>{1}</p></div>{2}</body>"
    banner = "<section><p>Read our new terms of use before {0}</p></section>"
    rows = [(i, f"http://some.example/{i}", page.format(words(i, 40), words(50 + i, 40), banner.format(words(99 + i, 1)) if i % 4 else ""))
            for i in range(12)]
    assert extracted(spark, rows) == [(i, f"{words(i, 40)}\n{words(50 + i, 40)}") for i in range(12)]


@pytest.mark.parametrize("part", [
    '<ul class="menu"><li>Home</ul>', '<ul class="share-buttons"><li>Post it</ul>', '<p class="cookie-notice">We use cookies</p>',
    '<p class="advertisement">Buy now</p>', '<ol class="comment-list"><li>Nice<li>Agreed</ol>',
    '<div class="post-comments"><p>Nice</p></div>', '<div class="ad-slot">Buy now</div>'])
def test_boilerplate_inside_an_article_is_left_out(part):
    page = f"<body><article><p>{words(1, 30)}</p>{part}<p>{words(2, 30)}</p></article></body>"
    assert html_text.main_text(page) == f"{words(1, 30)}\n{words(2, 30)}"


def test_other_columns_may_have_any_name(spark):
    pages = spark.createDataFrame([(1, "u", "<p>New", "old", 5, 6)], "page_id long, url string, html string, text string, host long, template long")
    assert html_text.extract(pages).first().asDict() == {"page_id": 1, "url": "u", "host": 5, "template": 6, "text": "New"}


def test_template_has_the_words_of_containers_that_some_pages_lack(spark):
    notice = "<div><p>All rights reserved by Example Press</div>"
    rows = [(f"shop{host}.example", f"<body><div><p>{words(3 * host + page, 40)}</div>{notice if page else ''}</body>")
            for host in range(20) for page in range(3)]
    found = html_text.templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert len(found) == 20 and all(max(t["fixed"] for t in r["template"]) == 6 for r in found)
