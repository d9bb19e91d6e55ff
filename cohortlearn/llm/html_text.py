"""Main text of web pages by the distribution of text over line blocks.

A page is stripped of its markup into lines, one for each block of the
layout. The text lengths of a few neighbouring lines are summed in a sliding
window. Where the sum rises to the threshold (the surge), the main text begins;
where it has fallen to nothing (the dive), it ends. The lines between these
points are kept.

Markup is evidence on how much a line counts. Menus, forms, adverts and other
furniture count as having no text, known by their tags, by names made of
furniture words, or by being several lines of nothing but links. Where a page
marks an article, each of its lines weighs as much as a sentence more, and the
lines outside count nothing. Without such marks, all other lines in the element
that holds the long lines are kept too, such as a short end of the text after
an advert.
"""

from __future__ import annotations

import functools
import html
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlearn.llm.text import slices

WINDOW = 3
# Text that a window must hold for a surge, and a line to count as long: a sentence.
SURGE = 80

# Elements whose text is never part of an article.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "canvas", "math"}
DRAWN = {"svg", "math"}  # of these, those that can close themselves
FURNITURE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog"}
# Words of classes, ids and roles that mark furniture, and words that may stand beside them in a name.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "recommended", "related", "replies", "reply", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget"}
LAYOUT_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "global",
    "group", "icons", "inner", "item", "items", "left", "links", "list", "main", "page", "panel", "post", "posts",
    "primary", "right", "row", "secondary", "section", "site", "stories", "text", "thread", "top", "wrap", "wrapper"}
ARTICLE_TAGS = {"article", "main"}
# What marks furniture. An article inside a form or an element with such a name is
# the page's text all the same, unless it lies in another article, as comments do.
BY_NAME, BY_TAG = 1, 2
# Elements within a line; all others begin a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
# Elements without an end tag, and those that the next of their kind closes.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

# A tag ends before the next one begins, so that broken markup is read once.
_MARKUP = re.compile(
    r"""<!--|<[!?][^<>]*+>|<(/?)([a-zA-Z][\w:-]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>""")
_WORDS = re.compile(r"[a-z]+|[0-9]+")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HEADING = re.compile(r"h[1-6]")


class Line(NamedTuple):
    text: str
    furniture: bool
    article: bool
    links: bool  # no word stands outside links
    block: int  # number of the innermost element that is not within a line


def _is_furniture(tag: str, attributes: str) -> int:
    """0 for no furniture, ``BY_NAME`` or ``BY_TAG``. The id of a heading is an anchor and says nothing."""
    if tag in FURNITURE_TAGS:
        return BY_NAME if tag == "form" else BY_TAG
    if not attributes or tag in ARTICLE_TAGS or tag in ("html", "body"):
        return 0
    return BY_NAME * any(_names_furniture(name) for m in _NAMES.finditer(attributes)
                         if m[1].lower() != "id" or not _HEADING.fullmatch(tag)
                         for name in "".join(m.groups("")[1:]).split())


@functools.lru_cache(maxsize=10_000)
def _names_furniture(name: str) -> bool:
    """Whether a name such as ``site-footer`` or ``commentList`` is made of furniture and layout words only."""
    words = {w for w in _WORDS.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if not w.isdigit()}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | LAYOUT_WORDS


_COMMENT_END = re.compile("-->")


@functools.cache
def _raw_end(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*+>", re.IGNORECASE)


def _after(end: re.Pattern, page: str, at: int) -> int:
    """The place behind the next ``end``, or the end of the page."""
    found = end.search(page, at)
    return found.end() if found else len(page)


def lines_of(page: str) -> tuple[list[Line], list[int]]:
    """The page's lines in order, with white space collapsed and character references decoded.

    Also gives the number of the element around each element; 0 is the page.
    """
    lines, parts, around = [], [], [0]
    open_tags: list[tuple[str, int, bool, int]] = []  # tag, furniture, article, block: each including what holds it
    linked, words = False, False  # whether a link is open, and whether the line has words outside links

    def add(text):
        nonlocal words
        parts.append(text)
        words = words or (not linked and any(map(str.isalnum, text)))

    def end_line():
        nonlocal linked, words
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, furniture, article, block = open_tags[-1] if open_tags else ("", 0, False, 0)
            lines.append(Line(text, furniture > 0, article, not words, block))
        linked, words = False, False

    at = 0
    while mark := _MARKUP.search(page, at):
        add(page[at:mark.start()])
        at = mark.end()
        if mark[0] == "<!--":
            at = _after(_COMMENT_END, page, at)
        tag, attributes = (mark[2] or "").lower(), mark[3] or ""
        if not tag:
            continue
        if tag in RAW:
            if not mark[1] and not (tag in DRAWN and attributes.endswith("/")):
                at = _after(_raw_end(tag), page, at)
            continue
        inline = tag in INLINE
        if not inline or (not mark[1] and _is_furniture(tag, attributes)):
            end_line()
        if tag == "a":
            linked = not mark[1] and "href" in attributes.lower()
        if tag in VOID:
            continue
        if mark[1]:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if place is not None:
                if open_tags[place][1] != (open_tags[place - 1][1] if place else 0):
                    end_line()
                del open_tags[place:]
            continue
        if tag in SELF_CLOSING:
            # An unclosed paragraph or item ends where the next begins, with what is open inside it.
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
                if open_tags[i][0] not in INLINE and open_tags[i][0] not in SELF_CLOSING:
                    break
        _, furniture, article, block = open_tags[-1] if open_tags else ("", 0, False, 0)
        if tag in ARTICLE_TAGS and not article and furniture == BY_NAME:
            furniture = 0
        if not inline:
            around.append(block)
            block = len(around) - 1
        open_tags.append((tag, max(furniture, _is_furniture(tag, attributes)), article or tag in ARTICLE_TAGS, block))
    add(page[at:])
    end_line()
    return lines, around


def _in_main_block(lines: list[Line], length: np.ndarray, around: list[int]) -> np.ndarray:
    """Whether each line is in the smallest element around the neighbours of all long lines (if none: the page)."""
    main = None
    for block in {around[line.block] for line, n in zip(lines, length) if n >= SURGE}:
        main = block if main is None else main
        while main != block:  # an element's number is higher than that of the one around it
            main, block = min(main, block), around[max(main, block)]
    inside = [not main]
    for number in range(1, len(around)):
        inside.append(number == main or inside[around[number]])
    return np.array([inside[line.block] for line in lines])


def _is_menu(lines: list[Line]) -> np.ndarray:
    """Whether each line is one of ``WINDOW`` or more in a row that hold nothing but links."""
    links = np.array([line.links for line in lines], int)
    menu = np.zeros(len(lines), bool)
    for at in np.flatnonzero(np.convolve(links, np.ones(WINDOW, int))[WINDOW - 1:] == WINDOW):
        menu[at:at + WINDOW] = True
    return menu


def main_text(page: str) -> str:
    """The lines of the main text, joined by one space; empty if there are none."""
    lines, around = lines_of(page)
    if not lines:
        return ""
    marked = any(line.article and not line.furniture for line in lines)
    length = np.array([0 if line.furniture or menu or (marked and not line.article) else len(line.text) + marked * SURGE
                       for line, menu in zip(lines, _is_menu(lines))])
    if not length.any():
        return ""
    window = np.convolve(length, np.ones(WINDOW, int))[WINDOW - 1:]  # of each line and the next ones
    keep, inside = np.zeros(len(lines), bool) if marked else _in_main_block(lines, length, around), False
    for at, size in enumerate(window):
        inside = size >= SURGE or (inside and size > 0)
        keep[at] |= inside
    return " ".join(line.text for line, n, kept in zip(lines, length, keep) if n and kept)


def extract_text(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """``key, text`` for every row: the main text of the whole page.

    NULL and pages without main text give an empty text. Broken markup is read
    as browsers do in simple cases: unclosed paragraphs and items end at the
    next one. Repeated rows give repeated rows; other columns are ignored.
    """
    source = pages.select(F.col(key).alias("id"), F.col(page).alias("page"))

    def run(batches):
        for batch in slices(batches, 1):
            texts = [main_text(p) for p in pc.fill_null(batch.column(1), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, text string").withColumnRenamed("id", key)
