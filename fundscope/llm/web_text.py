"""Main text of web pages, with each site's recurring template parts removed.

Pages are cut into elements. An element's subtree is hashed, and Spark counts
on how many different pages of its host each subtree occurs. Subtrees that
recur across many pages belong to the site's template and are deleted. So are
elements whose tag, class or role says that they aren't part of the article:
menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments. Paragraphs, headings and other plain blocks within the
article always stay, also if a site repeats them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import stage

_tags = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S
)
_named = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_hidden = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Elements without an end tag, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg math canvas object video audio".split())
#: Elements that never belong to an article's text.
DROPPED = frozenset("nav footer aside form dialog menu button select label fieldset head".split())
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Plain text blocks; a new one ends an open one of its kind.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption caption address option".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

#: Words in a class, id, role or label that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login paywall sidebar widget widgets "
    "related recommended recommendations share sharing social comment comments disqus respond replies reply discussion menu "
    "nav navbar navigation breadcrumb breadcrumbs pagination pager footer complementary contentinfo search toolbar".split()
)
#: Marks that also hold outside an article element; there, others may name a page's frame.
OUTER = frozenset("comment comments disqus respond replies discussion related recommended recommendations".split())
#: Marks of a page's head, which don't count within an article.
HEADS = frozenset("header masthead banner topbar".split())


@dataclass
class Element:
    tag: str
    start: int
    dropped: bool
    article: bool
    blocks: int  # text blocks before it
    marks: frozenset = frozenset()


@dataclass
class Page:
    """Text blocks of a page in order, and its subtrees as (hash, first block, end block)."""

    blocks: list[str] = field(default_factory=list)
    inside: list[bool] = field(default_factory=list)  # within an article element
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)

    def text(self, recurring: set[int]) -> str:
        """The article: blocks outside recurring subtrees; those of article elements only, if there are any."""
        gone = {i for code, first, end in self.subtrees if code in recurring for i in range(first, end)}
        only = any(self.inside)
        return "\n".join(b for i, b in enumerate(self.blocks) if i not in gone and (self.inside[i] or not only))


def parse(source: str) -> Page:
    """Cut a page into text blocks and subtrees; broken markup is read as far as it goes."""
    page, stack, parts, at = Page(), [], [], 0
    article = dropped = False

    def flush() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text and not dropped:
                page.blocks.append(text)
                page.inside.append(article)

    def close(down_to: int, end: int) -> None:
        nonlocal article, dropped
        while len(stack) > down_to:
            e = stack.pop()
            # An article's plain blocks stay, and so does what holds the article.
            if len(page.blocks) > e.blocks and not (e.article and e.tag in TEXT) and e.tag not in ("html", "body", "main", "article"):
                if e.article or not any(page.inside[e.blocks :]):
                    page.subtrees.append((xxhash.xxh3_64_intdigest(source[e.start : end]) >> 1, e.blocks, len(page.blocks)))
        article, dropped = (stack[-1].article, stack[-1].dropped) if stack else (False, False)

    for m in _tags.finditer(source):
        if m.start() < at:
            continue  # within an element that isn't markup
        if m.start() > at and not dropped:
            parts.append(html.unescape(source[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and not m["close"]:
            if tag == "br":
                parts.append(" ")
            continue
        if tag in INLINE:
            continue
        if m["close"]:
            level = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            flush()
            if level is not None:
                close(level, m.end())
            continue
        flush()
        if tag in VOID:
            continue
        if tag in RAW:
            found = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, m.end())
            at = found.end() if found else len(source)
            continue
        if tag in TEXT or tag in ("div", "section", "ul", "ol", "table", "article"):
            ends = ENDS.get(tag, {"p"} | ({tag} if tag in TEXT else set()))
            if stack and stack[-1].tag in ends:
                close(len(stack) - 1, m.start())
        rest = m["rest"]
        words: set[str] = set()
        if rest:
            for found in _named.finditer(rest):
                words.update(re.split(r"[^a-z0-9]+", (found[1] or found[2] or found[3] or "").lower()))
        opens = tag == "article" and not words & MARKS
        if article or opens:
            out = tag in DROPPED or bool(words & MARKS)
        else:
            out = tag in DROPPED or tag == "header" or bool(words & (MARKS | HEADS))
        marks = frozenset(words & OUTER) | (frozenset([tag]) if tag in ("aside", "footer", "nav") else frozenset())
        held = stack[-1].marks if stack else frozenset()
        out = out or bool(rest and _hidden.search(rest))
        # An article stands on its own within a frame whose name only looks like a mark.
        dropped = out or (dropped and not (opens and not held))
        article = article or opens
        stack.append(Element(tag, m.start(), dropped, article, len(page.blocks), held | marks))
    if at < len(source) and not dropped:
        parts.append(html.unescape(source[at:]))
    flush()
    close(0, len(source))
    return page


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    White space within a block becomes one space, and blocks are joined by line
    feeds. A subtree belongs to the template if it occurs on ``least_pages``
    pages and ``least_share`` of all pages of its host, counting pages with equal
    text once. NULL and empty pages have an empty text; pages without a URL
    share a host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "key", F.xxhash64("page_id", "url", "html")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hosts, codes, digests = [], [], [], []
            for key, site, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parse(source)
                found = {code for code, _, _ in page.subtrees} | {0}  # 0 counts the page
                keys += [key] * len(found)
                hosts += [site] * len(found)
                codes += found
                digests += [xxhash.xxh3_64_intdigest("\n".join(page.blocks)) >> 1] * len(found)
            columns = [pa.array(keys, pa.int64()), pa.array(hosts, pa.string()), pa.array(codes, pa.int64()), pa.array(digests, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "host", "subtree", "digest"])

    found = stage(
        rows.select("key", host.alias("host"), "html").mapInArrow(find, "key bigint, host string, subtree bigint, digest bigint"),
        "subtrees",
    )
    counts = found.select("host", "subtree", "digest").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n"))
    counts = stage(counts.where((F.col("n") >= least_pages) | (F.col("subtree") == 0)), "subtree_counts")
    totals = counts.where("subtree = 0").select("host", F.col("n").alias("pages"))
    template = counts.where("subtree != 0").join(totals, "host").where(F.col("n") >= least_share * F.col("pages"))
    # Stored, so that the planner knows its size and broadcasts it or not.
    recurring = stage(
        found.join(template, ["host", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("recurring")), "recurring"
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                parse(source).text(set(gone or ()))
                for source, gone in zip(batch.column("html").to_pylist(), batch.column("recurring").to_pylist(), strict=True)
            ]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = rows.join(recurring, "key", "left").select(F.col("page_id").cast("bigint"), "url", "html", "recurring")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
