"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element. The text lengths of each few
neighbouring lines are summed; where the sum surges the article begins, where it dives to
nothing the article ends, and all text between the two is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
"""Lines in one block of the distribution; as many lines without text outside links end an article."""

SURGE = 80
"""Characters outside links that a block needs to open an article; marked lines have as many extra."""

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|svg|iframe|object|select|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
SPACING = frozenset("br td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BODY = frozenset("article main".split())
ASIDE = frozenset("nav footer aside form menu dialog button".split())
ASIDE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar complementary contentinfo search alert "
    "ad-container ad-slot ad-unit ad-wrapper footer-widgets nav-links newsletter-signup related-articles related-posts "
    "share-buttons share-links sidebar-left sidebar-right site-header social-icons social-links widget-area".split()
)
THREADS = frozenset("comment comments disqus replies comment-form comment-list comments-area".split())
"""Names of readers' comments, which can be longer than the article."""

DESCRIBING = frozenset("category format has is no tag type with without".split())
"""First parts of names that describe an element's content or layout, as in `has-sidebar`."""

LONG_ASIDE = ASIDE - {"aside", "form"}
ITEMS = frozenset("li dt dd tr td th option".split())
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def element_names(attributes: str) -> set[str]:
    """Class, id and role names of an element, and the last part of each that says what the element is."""
    names = {name for found in NAMED.findall(attributes) for name in "".join(found).lower().split()}
    parts = [re.split(r"[-_]+", name) for name in names]
    return names | {part[-1] for part in parts if part[0] not in DESCRIBING and part[-1] != "header"}


def is_aside(tag: str, attributes: str, in_body: bool) -> bool:
    """Whether an element is marked as page furniture rather than the article."""
    if tag in ASIDE or tag == "header" and not in_body:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = element_names(attributes) if tag != "article" else set()
    return not names.isdisjoint(ASIDE_NAMES | THREADS) or "header" in names and not in_body


def page_parts(html: str) -> tuple[list[tuple[str, str, bool, bool]], dict[int, tuple[int, bool]]]:
    """Tags of a page, each with the text before it, and where page furniture starts and ends.

    A tag has its text, name, and whether it opens or closes an element. Furniture is given by its
    first tag, with its last tag and whether that tag is its own. An element that holds most of the
    page's text outside links is no furniture, unless an article is marked elsewhere.
    """
    tags: list[tuple[str, str, bool, bool]] = []
    plain: list[int] = []
    marked: list[int] = []
    blocks: list[tuple[str, int]] = []
    inline: dict[tuple[int, str], list[int]] = {}
    within: dict[int, int] = {}
    count: Counter[str] = Counter()
    ends: dict[int, tuple[int, bool]] = {}
    asides: list[tuple[int, bool]] = []
    in_link, end = False, 0
    for at, found in enumerate(MARKUP.finditer(html)):
        text, end = html[end : found.start()], found.end()
        tag, attributes = (found[3] or "").lower(), found[4] or ""
        closing = bool(found[2])
        opening = bool(tag) and not closing and tag not in VOID and not attributes.endswith("/")
        tags.append((text, tag, opening, closing))
        in_body = count["article"] + count["main"] > 0
        plain.append(0 if in_link else len(text.strip()))
        marked.append(plain[-1] if in_body else 0)
        if tag == "a":
            in_link = opening
        if tag in INLINE:
            block = blocks[-1][1] if blocks else -1
            if opening:
                inline.setdefault((block, tag), []).append(at)
                within[at] = block
            elif closing and inline.get((block, tag)):
                ends[inline[block, tag].pop()] = at, True
        elif opening:
            in_link = False
            while blocks and (blocks[-1][0] == "p" or blocks[-1][0] == tag and tag in ITEMS):
                name, start = blocks.pop()
                count[name] -= 1
                ends[start] = at, False
            blocks.append((tag, at))
            count[tag] += 1
        elif closing and count[tag]:
            in_link, name = False, ""
            while name != tag:
                name, start = blocks.pop()
                count[name] -= 1
                ends[start] = at, name == tag
        if opening and is_aside(tag, attributes, in_body):
            long = tag in LONG_ASIDE or not element_names(attributes).isdisjoint(THREADS)
            asides.append((at, long))
    tags.append((html[end:], "", False, False))
    plain.append(0 if in_link else len(tags[-1][0].strip()))
    marked.append(plain[-1] if count["article"] + count["main"] > 0 else 0)

    last = len(tags) - 1, False
    furniture: dict[int, tuple[int, bool]] = {}
    others = []
    done = -1
    for at, long in asides:
        stop, own = ends.get(at) or (ends.get(within.get(at, -1), last)[0], False)
        if not (long and own):
            others.append((at, stop, own))
            continue
        furniture[at] = stop, own
        if at >= done:
            plain[at + 1 : stop + 1] = marked[at + 1 : stop + 1] = [0] * (stop - at)
            done = stop
    plain, marked = list(accumulate(plain)), list(accumulate(marked))
    for at, stop, own in others:
        size = plain[stop] - plain[at]
        if size < SURGE or 2 * size <= plain[-1] or marked[-1] > marked[stop] - marked[at]:
            furniture[at] = stop, own
    return tags, furniture


def text_lines(html: str) -> list[tuple[str, int, bool]]:
    """Lines of a page: text, characters outside links, and whether it stands in a marked article.

    Page furniture leaves a gap of blank lines in its place, across which no article can open.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = in_link = body = 0
    aside, stop, own = "", -1, False

    def close() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                lines.append((text, max(0, len(text) - linked), body > 0))
            parts, linked = [], 0

    tags, furniture = page_parts(html)
    for at, (text, tag, opening, closing) in enumerate(tags):
        if aside:
            if at < stop and not (opening and tag in BODY and aside in ASIDE | {"header"}):
                continue
            lines.extend([("", 0, False)] * WINDOW)
            aside = ""
            if at == stop and own:
                continue
        elif text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            continue
        if at in furniture:
            if tag not in INLINE:
                close()
            aside, (stop, own) = tag, furniture[at]
        elif tag == "a":
            in_link = int(opening)
        elif tag in SPACING:
            parts.append(" ")
        elif tag not in INLINE:
            close()
            in_link = 0
            if tag in BODY:
                body = max(0, body + (1 if opening else -1))
    close()
    return lines


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by an empty line; empty if there is none.

    Text in <article> or <main> weighs more, so that its short lines count too. Where most of the
    page's text stands outside them, as on pages that mark teasers, it has to surge like any other.
    An article goes on after an advert or other furniture inside it.
    """
    lines = text_lines(html or "")
    trusted = 2 * sum(weight for _, weight, marked in lines if marked) >= sum(weight for _, weight, _ in lines)
    weights = [len(text) + SURGE if marked and trusted else weight for text, weight, marked in lines]
    sums = [
        sum(weight for weight, near in zip(weights[i : i + WINDOW], lines[i : i + WINDOW], strict=True) if near[2] == marked)
        for i, (_, _, marked) in enumerate(lines)
    ]
    surge = min(SURGE, max(sums, default=0))
    going = [False] * len(lines)
    for mark in (False, True):
        own = [i for i, (text, _, marked) in enumerate(lines) if text and marked == mark]
        for at, i in enumerate(own):
            going[i] = any(weights[j] for j in own[at : at + WINDOW])
    kept: list[str] = []
    inside = {True: False, False: False}
    for i, (text, _, marked) in enumerate(lines):
        if not text:
            continue
        inside[marked] = going[i] and (inside[marked] or weights[i] > 0 and sums[i] >= surge)
        if marked and trusted:
            inside[False] = False
        if inside[marked]:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: `page_id`, `url`, `text` and `n_chars`, its length in code points.

    A page without html, or without an article, has empty text. Repeated pages stay repeated.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in html], dtype="str")

    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
