"""The main text of web pages: block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides clear blocks:
those inside menus, footers, adverts, forms and the like are furniture; those with
many linked words too; long blocks with enough stop words are text, wherever they stand, and on a page
whose language the stop words don't cover all long blocks are.  A declared article is a hint that
the rest of what it holds is text.  In the second pass the blocks in doubt take
the label of the nearest decided blocks outside furniture; where no text is decided, they are the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabml.llm.common import table

LINK_SHARE = 0.5
LONG_WORDS = 12
STOP_SHARE = 0.15
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from he in is it not of on or she that the this to was we were which with you
au aux avec ce dans de des du elle en est et il la le les ne nous ou par pas pour que qui sur un une vous
auf das dem den der des die ein eine einen er es für im in ist mit nicht sich sie sind und von wir zu zum
al como con del el ella en es la las lo los no para pero por que se son su un una y
""".split())

# Letters of scripts written without spaces; two count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside form dialog menu".split())
# Class, id and role names that begin with one of these words (after a word for a place or an owner) mark furniture.
_NAMED = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)(?:(?:site|page|global|top|left|right|bottom|user|reader)[-_]?)?"""
    r"""(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|menu"""
    r"""|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing|sidebar|social"""
    r"""|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])""", re.I)
_HEADER_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:site|page|top|masthead)[-_ ]?header""", re.I)


def blocks(page: str) -> Iterator[tuple[str, int, str]]:
    """(text, linked characters, place) of each block; the place is "furniture", "article" or "page"."""
    parts: list[str] = []
    linked, in_link, articles = 0, False, 0
    off, depth = "", 0  # the furniture element that is open, and how many of its kind

    def block() -> tuple[str, int, str]:
        place = "furniture" if off else "article" if articles else "page"
        return " ".join(html.unescape("".join(parts)).split()), linked, place

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if in_link:
                linked += len(parts[-1].strip())
        at = m.end()
        tag, closes = (m[3] or "").lower(), bool(m[2])
        if not tag:
            continue
        if tag == "a":
            in_link = not closes
        if tag in _INLINE and not (tag != "a" and not closes and m[4] and _NAMED.search(m[4])) and tag != off:
            continue
        if parts:
            yield block()
            parts, linked = [], 0
        if off == tag == "p" and not closes:  # a paragraph ends where the next begins
            off, depth = "", 0
        if off:
            if tag == off and not m[4].endswith("/"):
                depth += -1 if closes else 1
                off = off if depth else ""
        elif tag in ("article", "main"):
            if not closes and m[4] and _NAMED.search(m[4]):
                off, depth = tag, 1
            else:
                articles = max(0, articles + (-1 if closes else 1))
        elif not closes and tag not in _VOID and tag not in ("html", "body") and (
                tag in _FURNITURE or tag == "header" and not articles
                or m[4] and (_NAMED.search(m[4]) or _HEADER_NAME.search(m[4]))):
            off, depth = tag, 1
    parts.append(page[at:])
    yield block()


def _measure(text: str) -> tuple[int, int]:
    """The length of a block in words, and how many of them are stop words."""
    words = text.lower().split()
    unspaced = 0 if text.isascii() else len(_UNSPACED.findall(text)) // 2
    return max(len(words), unspaced), sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)


def main_text(page: str | None) -> str:
    """The page's main text: its blocks in page order, joined by single spaces; empty for a missing page."""
    found = [b for b in blocks(page or "") if b[0]]
    first: list[bool | None] = [False if place == "furniture" or linked > LINK_SHARE * len(text) else None for text, linked, place in found]
    sizes = {i: _measure(b[0]) for i, b in enumerate(found) if first[i] is None}
    long = {i: size for i, size in sizes.items() if size[0] >= LONG_WORDS}
    covered = 2 * sum(n for _, n in long.values()) >= STOP_SHARE * sum(n for n, _ in long.values())
    for i, (n, stops) in long.items():
        if stops >= STOP_SHARE * n or not covered:
            first[i] = True
    for i in sizes:  # a hint for the blocks still in doubt
        if first[i] is None and found[i][2] == "article":
            first[i] = True
    decided = [i for i, label in enumerate(first) if label is not None and found[i][2] != "furniture"]
    no_text = True not in first
    out, after = [], 0
    for i, (text, _, _) in enumerate(found):
        while after < len(decided) and decided[after] < i:
            after += 1
        label = first[i]
        if label is None:
            near = decided[max(0, after - 1):after + 1]
            gap = min((abs(j - i) for j in near), default=0)
            label = no_text or any(first[j] for j in near if abs(j - i) == gap)
        if label:
            out.append(text)
    return " ".join(out)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a page with NULL html or no main text has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(p.as_py()) for p in b.column(2)]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))
