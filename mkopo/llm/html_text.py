"""Main text of web pages by the distribution of text over line blocks.

Mark-up is stripped so that each block element makes a line.  The lengths of the
lines, summed over a sliding window, are near zero among menus and notices and
rise steeply where the article starts.  The text between such a surge and the
dive after it is kept, including its short lines.  After a gap, the article goes
on in the element that holds it.

Lines that can hold no article text count as empty: scripts and forms, page
furniture by element (``nav``, ``footer``) or by name (``class="ad"``), and
lines that are mostly links.  A name does not count on an element around the
article, such as ``class="has-sidebar"``.  If a page names its article, lines
outside it count as empty too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: lines summed around each line
WINDOW = 3
#: text outside the element that holds the longest part belongs to the article if it has at least this share of that part
RESUME = 0.2

# elements without text for readers, whose content is not mark-up
RAW = frozenset("script style noscript template textarea title iframe svg annotation annotation-xml object select".split())
# elements that a slash at the end of their tag closes
SELF_CLOSED = frozenset("svg math annotation annotation-xml".split())
# elements that end a line
BLOCKS = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
ITEMS = frozenset("dd dt li option td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# page furniture by element, by role and by words in class or id
FURNITURE = frozenset("aside button dialog footer form header menu nav".split())
FURNITURE_ROLES = frozenset("banner navigation contentinfo complementary search dialog alert alertdialog form menu menubar".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# names of what readers add, which may be longer than the article
REPLY_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
ARTICLE_ROLES = frozenset({"main", "article"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# elements that are parts of a text and do not hold all of it
PARTS = HEADINGS | ITEMS | frozenset("blockquote dl ol p pre section ul".split())

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")


class Element:
    """An element with what is around it; ``size`` is its text outside links, furniture and replies."""

    __slots__ = ("around", "article", "aside", "furniture", "has_main", "in_article", "name", "named", "replies", "size")

    def __init__(self, name: str, around: Element | None, furniture: bool = False, names: str = "", article: bool = False):
        self.name, self.around, self.article = name, around, article
        self.furniture = furniture or around is not None and around.furniture
        self.in_article = article or around is not None and around.in_article
        self.named, self.replies = bool(names), bool(REPLY_NAMES.search(names))
        #: number of named elements that it is in
        self.aside = self.named + (around.aside if around is not None else 0)
        self.has_main, self.size = name == "main" and not self.furniture, 0


class Line:
    """Text of one block: its words, how much of it is in links, and where it stands."""

    __slots__ = ("element", "linked", "parts")

    def __init__(self, element: Element):
        self.parts: list[str] = []
        self.linked = 0
        self.element = element

    @property
    def furniture(self) -> bool:
        return self.element.furniture

    @property
    def in_article(self) -> bool:
        return self.element.in_article


def _role(name: str, attributes: str, in_article: bool) -> tuple[bool, str, bool]:
    """Whether an element is page furniture, the names that say so, and whether it is the article."""
    found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    names, anchor = found.get("class", ""), found.get("id", "")
    # the id of a section often repeats its heading, so that only a whole one tells
    if name != "section" or FURNITURE_NAMES.fullmatch(anchor):
        names = f"{names} {anchor}"
    if name in HEADINGS or name in ("html", "body", "article", "main") or not FURNITURE_NAMES.search(names):
        names = ""
    hidden = "hidden" in attributes.lower().split() or found.get("aria-hidden") == "true"
    # an article may have a header of its own, with its title
    furniture = name in FURNITURE and not (name == "header" and in_article) or role in FURNITURE_ROLES or hidden
    return furniture, names, not furniture and (name in ("article", "main") or role in ARTICLE_ROLES)


def _apply_names(elements: list[Element]) -> None:
    """Make elements furniture by their names, except those around the article.

    These have the ``main`` element or more than half of the text of the article
    or page that they are in.  ``elements`` are in the order of the page.
    """
    for element in reversed(elements[1:]):
        element.around.has_main |= element.has_main
        if not element.replies:
            element.around.size += element.size
    regions = {id(elements[0]): elements[0]}
    for element in elements[1:]:
        region = regions[id(element.around)]
        most = not element.replies and 2 * element.size > region.size
        element.furniture |= element.around.furniture or element.named and not (element.has_main or most)
        regions[id(element)] = element if element.article else region
        element.in_article = not element.furniture and element.article or element.around.in_article


def page_lines(page: str) -> list[Line]:
    """Strip the mark-up; unclosed and stray tags do no harm."""
    elements = [Element("", None)]
    lines = [Line(elements[0])]
    open_elements = elements[:]
    links, position, size = 0, 0, len(page)

    def text(raw: str) -> None:
        if raw:
            lines[-1].parts.append(raw)
            if links:
                lines[-1].linked += len(raw.strip())
            elif not open_elements[-1].furniture:
                open_elements[-1].size += len(raw.strip())

    while position < size:
        tag = TOKEN.search(page, position)
        text(page[position : tag.start() if tag else size])
        if not tag:
            break
        position = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        if closing:
            at = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].name == name), None)
            if at is not None:
                del open_elements[at:]
        elif name in SELF_CLOSED and attributes.endswith("/"):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else size
        elif name not in VOID:
            # a new block ends an open paragraph, a new item the item before it
            if open_elements[-1].name == "p" and name in BLOCKS or open_elements[-1].name == name in ITEMS:
                open_elements.pop()
            around = open_elements[-1]
            elements.append(Element(name, around, *_role(name, attributes, around.in_article)))
            open_elements.append(elements[-1])
        now, before = open_elements[-1], lines[-1].element
        if name in BLOCKS or now is not before and (now.furniture, now.in_article, now.aside) != (before.furniture, before.in_article, before.aside):
            lines.append(Line(now))
    _apply_names(elements)
    return lines


def article_spans(lengths: list[int]) -> list[tuple[int, int, int]]:
    """Spans from surge to dive of the windowed lengths, each after the length of its text."""
    reach = WINDOW // 2
    sums = [sum(lengths[max(0, i - reach) : i + reach + 1]) for i in range(len(lengths))]
    spans, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            spans.append((sum(lengths[start:i]), start, i))
            start = None
    return spans


def _around(element: Element) -> Iterator[Element]:
    """The element and all that it is in, from the inside out."""
    while element is not None:
        yield element
        element = element.around


def _holder(lines: list[Line], lengths: list[int], first: int, last: int) -> Element:
    """The innermost element with more than half of a span's text that is more than a part of that text."""
    n_lines = Counter(id(e) for line in lines for e in _around(line.element))
    held: Counter[int] = Counter()
    for line, length in zip(lines[first:last], lengths[first:last], strict=True):
        held.update({id(e): length for e in _around(line.element)})
    most = {id(e): e for line in lines[first:last] for e in _around(line.element) if 2 * held[id(e)] > sum(lengths[first:last])}
    holder = max(most.values(), key=lambda e: len(list(_around(e))))
    while holder.around is not None and (holder.name in PARTS or n_lines[id(holder)] == 1):
        holder = holder.around
    return holder


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line, with single spaces; empty if there is none."""
    if not page:
        return ""
    kept = []
    for line in page_lines(page):
        words = " ".join(html.unescape("".join(line.parts)).split())
        if words:
            kept.append((words, line))
    named = any(line.in_article and not line.furniture for _, line in kept)
    lengths = [
        0 if line.furniture or (named and not line.in_article) or (not named and 2 * line.linked > len(words)) else len(words)
        for words, line in kept
    ]
    spans = article_spans(lengths)
    most, first, last = max(spans, default=(0, 0, 0))
    # within a named article, text goes on after any gap
    if not named and any(total < RESUME * most for total, _, _ in spans):
        lines = [line for _, line in kept]
        holder = _holder(lines, lengths, first, last)
        for total, a, b in spans:
            for i in range(a, b):
                if total < RESUME * most and holder not in _around(lines[i].element):
                    lengths[i] = 0
    return "\n".join(words for (words, _), length in zip(kept, lengths, strict=True) if length)


def extract_text(page: str = "html") -> Column:
    """The main text of a column of pages; null and empty pages have an empty one."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")

    return extract(F.col(page))
