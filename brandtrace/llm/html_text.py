"""Main text of web pages, by deducing each host's template.

Pages of one host are made from one template. Its tokens are the containers of a
page, told apart by where they stand, and the words that stand in them. Tokens
that occur once on each of the same pages have the same occurrence vector and
form an equivalence class. Words in the class of their own container, those on
every page that has it, are the template's; other text fills its slots. Pages are
counted in parts, so that no host's pages have to meet in one task.

Classes nest as their containers do, and each slot is judged by what it holds on all
pages. From the whole page inwards, the main text is where most of the text is,
above all headings and paragraphs. What stands beside it belongs to it, too,
unless it is mostly links (a menu), mostly words of the template (a footer), or a
few words outside any paragraph (an advert or notice). Where markup names
articles and these have most of the text, they are the slots; much shorter ones
are teasers. What markup names as menu, form, advert, notice, comments and the
like is left out, unless the page's article or most of its text is in there.

A host's only page, containers that few of its pages have, and pages without an
address are judged by what they hold themselves. Missing pages and pages without
text give an empty text, repeated rows the same text each, and a table without
rows none. White space is what Unicode counts as such.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandtrace.llm import common

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z!?][^>]*>
    """, re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LISTS = frozenset("dl ol table ul".split())
# Elements that hold other blocks; these make up a template.
CONTAINERS = LISTS | frozenset("article aside body div fieldset footer form header main nav section dialog".split())
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
# Elements that end the block before them.
BLOCKS = CONTAINERS | PROSE | frozenset("address caption details figure hr html tbody tfoot thead tr".split())
BOILERPLATE = frozenset("aside dialog footer form nav".split())
# Values of class, id or role, or their first or last part, that name something other than the main text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related share sharing "
    "sidebar social sponsor sponsored subscribe widget site-header comment-list comments-area".split())
# Parts of names that say what an element has or how it is, not what it is: has-sidebar, comments-open.
STATES = frozenset("closed has is no open with without".split())
ARTICLES = frozenset(["article", "main"])
SHORT = 10  # a text so many times shorter than the main one is a teaser or notice
NEVER_HIDDEN = ARTICLES | {"body"}
TEASERS = frozenset("aside dialog footer nav".split())  # an article in these is not the page's own


@lru_cache(10_000)
def _names_boilerplate(name: str) -> bool:
    parts = re.split("[-_]+", name)
    return name in BOILERPLATE_NAMES or (
        not BOILERPLATE_NAMES.isdisjoint((parts[0], parts[-1])) and STATES.isdisjoint(parts))


@dataclass
class Container:
    """An element that holds blocks, and how many characters and words of visible text are in it."""

    tag: str
    role: int  # hash of its tag, names and place among its like, and of those around it
    around: tuple[int, ...]
    hidden: bool = False
    inside: Counter = field(default_factory=Counter)  # containers of each kind opened in it so far
    size: int = 0  # hidden text counts as well
    chars: int = 0
    linked: int = 0
    prose: int = 0
    words: int = 0
    fixed: int = 0  # words of the template

    def weight(self) -> int:
        return max(self.chars - self.linked, 0) + SHORT * self.prose


@dataclass
class Block:
    around: tuple[int, ...]
    text: str
    hidden: bool
    linked: int
    is_prose: bool


def parse(html: str) -> tuple[list[Container], list[Block]]:
    """The page's containers, itself first, and its blocks of text, both in order."""
    containers, found = [Container("", 0, ())], []
    opened, parts, at = (0,), [], 0
    leaf, leaf_hidden, link, linked = "", False, False, 0

    def end_block():
        nonlocal linked, leaf, leaf_hidden
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(opened, text, leaf_hidden, min(linked, len(text)), leaf in PROSE))
        parts.clear()
        linked, leaf, leaf_hidden = 0, "", False

    for match in MARKUP.finditer(html):
        parts.append(html[at:match.start()])
        linked += link * len(parts[-1])
        at, tag = match.end(), (match["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = not match["end"]
        if tag not in BLOCKS:
            continue
        end_block()
        link = link and bool(match["end"])  # a link left open ends with its block
        if match["end"]:
            same = [k for k, i in enumerate(opened) if containers[i].tag == tag]
            if same:
                opened = opened[:same[-1]]
            continue
        names = match["attributes"] and sorted({w for x in NAMES.findall(match["attributes"]) for w in "".join(x).lower().split()})
        hidden = any(map(_names_boilerplate, names))
        if tag not in CONTAINERS:
            leaf, leaf_hidden = tag, hidden
            continue
        parent, kind = containers[opened[-1]], ".".join([tag, *names])
        parent.inside[kind] += 1
        outer_header = tag == "header" and not any(containers[i].tag in ARTICLES for i in opened)
        role = xxhash.xxh64_intdigest(f"{kind} {parent.inside[kind]}", parent.role) >> 1
        containers.append(Container(tag, role, opened, tag not in NEVER_HIDDEN and (tag in BOILERPLATE or outer_header or hidden)))
        opened += (len(containers) - 1,)
    parts.append(html[at:])
    end_block()
    _show_main(containers, found)
    for block in found:
        block.hidden = block.hidden or any(containers[i].hidden for i in block.around)
        for i in () if block.hidden else block.around:
            c = containers[i]
            c.chars += len(block.text)
            c.linked += block.linked
            c.prose += block.is_prose * (len(block.text) - block.linked)
            c.words += block.text.count(" ") + 1
    return containers, found


def _show_main(containers: list[Container], found: list[Block]) -> None:
    """Where no article is left to see, show containers around the longest one or around most of the text."""
    for block in found:
        for i in block.around:
            containers[i].size += len(block.text)
    articles = [c for c in containers if c.tag in ARTICLES and c.size]
    if any(not any(containers[i].hidden for i in c.around) for c in articles):
        return
    for c in containers:
        c.hidden = c.hidden and 2 * c.size <= containers[0].size
    if articles:
        around = max(articles, key=lambda c: c.size).around
        if not any(containers[i].tag in TEASERS for i in around):
            for i in around:
                containers[i].hidden = False


def _tokens(containers: list[Container], found: list[Block]) -> dict[int, int]:
    """Words that stand once in their container, by a hash of both, and the container's role."""
    own: dict[int, list[str]] = {}
    for block in found:
        if not block.hidden:
            own.setdefault(containers[block.around[-1]].role, []).extend(block.text.split())
    return {xxhash.xxh64_intdigest(word, role) >> 1: role
            for role, words in own.items() for word, times in Counter(words).items() if times == 1}


STATS = ["chars", "linked", "prose", "words"]
PART_PAGES = 1000  # pages whose words are compared before they are counted


def templates(pages: DataFrame) -> DataFrame:
    """``(host, template)`` for hosts with several pages: averages of the containers that most of them have.

    Takes ``host`` and ``html``. The template's words stand on every page that has their container. They
    are sought in parts: a word missing on one of a part's pages is out, the others are counted over all parts.
    """
    pages = pages.filter("host <> ''")
    several = common.stored(pages.groupBy("host").agg(F.count("*").alias("all_pages")).filter("all_pages > 1"), "page-hosts")

    def counted(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PART_PAGES):
                rows = part(batch.slice(start, PART_PAGES))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["host", "role", "word", "pages", *STATS])

    def part(batch):
        sums: dict[tuple[str, int], list[int]] = {}
        common_words: dict[tuple[str, int], set[int]] = {}
        for host, html in zip(*(c.to_pylist() for c in batch.columns)):
            containers, found = parse(html or "")
            words: dict[int, set[int]] = {}
            for word, role in _tokens(containers, found).items():
                words.setdefault(role, set()).add(word)
            for c in containers:
                key, here = (host, c.role), words.get(c.role, set())
                common_words[key] = common_words[key] & here if key in sums else here
                sums[key] = [a + b for a, b in zip(sums.get(key, [0] * 5), (1, *(getattr(c, s) for s in STATS)))]
        return [(*key, 0, *total) for key, total in sums.items()] + [
            (*key, word, sums[key][0], 0, 0, 0, 0) for key, found in common_words.items() for word in found]

    counts = pages.join(several, "host", "left_semi").select("host", "html").mapInArrow(
        counted, "host string, role long, word long, pages long, " + ", ".join(f"{s} long" for s in STATS))
    # A word on all pages of its container has the container's own count.
    classes = (counts.groupBy("host", "role", "word").agg(*(F.sum(s).alias(s) for s in ["pages", *STATS]))
               .groupBy("host", "role", "pages")
               .agg(F.min("word").alias("word"), F.count_if(F.col("word") != 0).alias("fixed"),
                    *((F.max(s) / F.col("pages")).cast("long").alias(s) for s in STATS))
               .filter("word = 0"))
    return (classes.join(several, "host").filter("2 * pages > all_pages")
            .groupBy("host").agg(F.collect_list(F.struct("role", *STATS, "fixed")).alias("template")))


def _boilerplate(containers: list[Container]) -> set[int]:
    """Containers beside the main text that don't belong to it."""
    within: dict[int, list[int]] = {}
    for i, c in enumerate(containers):
        if c.around and c.chars:
            within.setdefault(c.around[-1], []).append(i)
    dropped, here = set(), 0
    while here in within:
        heaviest = max(within[here], key=lambda i: containers[i].weight())
        inner = heaviest if 2 * containers[heaviest].weight() > containers[here].weight() else None
        main = containers[heaviest].chars
        for i in within[here]:
            c = containers[i]
            notice = not c.prose and SHORT * c.chars < main and (inner is not None or containers[here].tag in ("", "body"))
            if i != inner and (2 * c.linked > c.chars or 2 * c.fixed >= c.words or notice):
                dropped.add(i)
        if inner is None:
            break
        here = inner
    return dropped


def main_text(html: str, template: dict[int, dict] | None = None) -> str:
    """Text of the page's slots that hold its main text, one block to a line."""
    containers, found = parse(html)
    found = [b for b in found if not b.hidden]
    for c in containers:
        for name, value in (template or {}).get(c.role, {}).items():
            setattr(c, name, value)
    articles = [i for i, c in enumerate(containers)
                if c.tag in ARTICLES and not any(containers[k].tag in ARTICLES for k in c.around)]
    longest = max((containers[i].chars for i in articles), default=0)
    if 2 * longest > containers[0].chars:
        slots = {i for i in articles if SHORT * containers[i].chars >= longest}
        inside = [b.text for b in found if not slots.isdisjoint(b.around)]
    else:
        dropped = _boilerplate(containers)
        inside = [b.text for b in found if dropped.isdisjoint(b.around)]
    return "\n".join(inside or [b.text for b in found])


def extract(pages: DataFrame) -> DataFrame:
    """``pages(url, html, ...)`` with ``text`` in place of ``html``, and of a column ``text`` if there is one."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    others = [pages[f"`{c}`"] for c in pages.columns if c not in ("html", "text")]
    found = common.stored(templates(pages.select(host.alias("host"), "html")), "page-templates")
    rows = pages.select(F.struct(*others).alias("row"), "html", host.alias("host")).join(found, "host", "left")

    def run(batches):
        for batch in batches:
            by_host: dict[str, dict] = {}
            texts = []
            for host, html, template in zip(*(batch.column(c) for c in ("host", "html", "template"))):
                host = host.as_py()
                if host not in by_host:
                    by_host[host] = {t.pop("role"): t for t in template.as_py() or ()}
                texts.append(main_text(html.as_py() or "", by_host[host]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return rows.select("row", "host", "html", "template").mapInArrow(run, schema).select("row.*", "text")


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = common.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
