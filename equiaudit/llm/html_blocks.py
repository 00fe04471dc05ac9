"""Main text of web pages by two passes of rules over their text blocks.

The first pass labels each block by its length, link density and share of stop
words; short blocks between stay undecided.  The second gives them the label
of their decided neighbours.  Markup that names its role (menus, footers,
adverts, forms, comments) is left out before, unless it wraps the article.  An
``article`` or ``main`` element is a hint for its undecided blocks only: text
outside it can be main text, and link lists inside it are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import text_batches
from equiaudit.llm.divergence import COMMON_WORDS

#: Elements whose content is never part of the main text.
LEFT_OUT = frozenset("script style noscript template head button select textarea iframe object svg canvas dialog "
                     "menu".split())
#: Elements that stand beside the main text, unless they wrap it.
BESIDE = frozenset("nav footer aside header".split())
#: Elements whose content is plain characters up to their end tag.
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Words of class names, ids and roles that mark reader comments.
COMMENTS = frozenset("comment comments disqus respond reply replies".split())
#: Words that mark other page furniture.
FURNITURE = COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored sponsors promo promos promotion cookie "
    "cookies consent gdpr notice notices popup modal newsletter subscribe sidebar nav navbar navigation menu breadcrumb "
    "breadcrumbs footer masthead siteheader pageheader share sharing social related recommended widget widgets login "
    "signup search pagination pager contentinfo complementary alertdialog".split())
#: Words that may stand beside these in a name without changing what it says.
PLAIN = frozenset("site page top bottom left right box bar area block section list item items inner unit slot text "
                  "title link links button buttons icon icons posts form wrapper container header".split())
STOP_WORDS = frozenset(w for words in COMMON_WORDS.values() for w in words)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORD = re.compile(r"\w+")
#: Letters outside the Latin script, in which all known stop words are written.
_OTHER_LETTER = re.compile(r"[^\W\d_\u0000-\u024f\u1e00-\u1eff]")

_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([A-Za-z][^\s/>]*))")
#: The rest of a tag; an angle bracket in a quoted value does not end it.
_TAG_REST = re.compile(r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+|[^A-Za-z0-9_-]+")
#: References to numbers that no character has; decoding them would fail.
_NO_CHARACTER = re.compile("&#(?:0*[1-9][0-9]{7,}|[xX]0*[1-9a-fA-F][0-9a-fA-F]{6,});?")


@dataclass
class Block:
    text: str
    link_chars: int
    in_article: bool
    title: bool = False
    part: int = -1
    good: bool | None = None


@dataclass
class Part:
    """An element that looks like furniture: the one around it, and the running text in it."""
    outer: int
    comments: bool
    beside: bool
    depth: int
    chars: int = 0


@dataclass
class Limits:
    """Bounds of the first pass: characters of a short and a long block, link and stop-word shares."""
    short: int = 70
    long: int = 200
    links: float = 0.33
    few_stop_words: float = 0.1
    stop_words: float = 0.2


@dataclass
class _Open:
    tag: str
    left_out: bool
    article: bool
    part: int


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, name, rest): ``text`` with its characters, ``start`` with tag and attributes, ``end`` with its tag.

    The time grows with the length of the page, whatever it holds: what an
    unclosed comment, tag or script leaves open runs to the end of the page.
    """
    at, last, quotes = 0, html.rfind(">"), True
    while at < len(html):
        found = _MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            yield "text", html[at:start], ""
        if not found or start > last:
            return
        comment, declaration, closing, name = found.groups()
        if comment:
            end = html.find("-->", start + 2) + 2
            if end < 2:
                return
        elif declaration:
            end = html.find(">", start)
        else:
            rest = _TAG_REST.match(html, found.end()) if quotes else None
            # A quote that nothing closes is a character like any other from there on.
            quotes = rest is not None
            end = rest.end() - 1 if rest else html.find(">", found.end())
            name = name.lower()
            yield "end" if closing else "start", name, html[found.end():end]
            if not closing and name in RAW:
                close = RAW[name].search(html, end)
                if close is None:
                    return
                end = close.start() - 1
        at = end + 1


@lru_cache(maxsize=10_000)
def furniture_kind(names: str) -> str | None:
    """``comments`` or ``furniture`` if one of the names says so as a whole, like ``cookie-notice`` but not ``has-sidebar``."""
    kind = None
    for name in names.split():
        words = {w.lower() for w in _NAME_PART.findall(name)}
        if words and words <= FURNITURE | PLAIN and (words & FURNITURE or words in ({"site", "header"}, {"page", "header"})):
            if words & COMMENTS:
                return "comments"
            kind = "furniture"
    return kind


class _Blocks:
    """Collects the text blocks of a page in order; character references are decoded."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.parts: list[Part] = []
        self.stack: list[_Open] = []
        self.depth: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        self.untitled = False
        for kind, name, rest in markup(html):
            if kind == "text":
                self.text(name)
            elif kind == "start":
                self.start(name, rest)
            else:
                self.end(name)
        self.cut()

    def _inside(self) -> _Open:
        return self.stack[-1] if self.stack else _Open("", False, False, -1)

    def cut(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            inside = self._inside()
            title = inside.article and self.untitled and inside.tag in HEADINGS
            self.untitled = self.untitled and not title
            self.blocks.append(Block(text, self.link_chars, inside.article, title, inside.part))
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, rest: str) -> None:
        if tag not in INLINE:
            self.cut()
        if tag in VOID:
            return
        if tag == "p" and self.stack and self.stack[-1].tag == "p":
            self._close(len(self.stack) - 1)
        outer, names, hidden = self._inside(), [], False
        for name, value in _ATTRIBUTE.findall(rest) if rest else ():
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role"):
                names.append(value)
            hidden = hidden or name == "hidden" or name == "aria-hidden" and value.lower() == "true"
        kind = furniture_kind(" ".join(names)) if names and tag not in ("html", "body", "main") else None
        beside = tag in BESIDE and not (tag == "header" and outer.article)
        part = outer.part
        if kind or beside or tag == "form":
            around = self.parts[part] if part >= 0 else Part(-1, False, False, -1)
            self.parts.append(Part(part, around.comments or kind == "comments", beside, around.depth + 1))
            part = len(self.parts) - 1
        self.untitled = self.untitled or tag in ("article", "main")
        self.stack.append(_Open(tag, outer.left_out or hidden or tag in LEFT_OUT, outer.article or tag in ("article", "main"), part))
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def _close(self, at: int) -> None:
        for gone in self.stack[at:]:
            self.depth[gone.tag] -= 1
        del self.stack[at:]

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        if self.depth.get(tag):
            self._close(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].tag == tag))

    def text(self, data: str) -> None:
        if not self._inside().left_out:
            if "&" in data:
                data = unescape(_NO_CHARACTER.sub("\ufffd", data))
            self.pieces.append(data)
            if self.depth.get("a"):
                self.link_chars += len(data.strip())


def without_furniture(blocks: list[Block], parts: list[Part]) -> list[Block]:
    """The blocks outside furniture; an element that holds the page's article is none, whatever its name.

    If all articles lie in such elements, the outermost around them are
    opened; without an article it is the ones with most of the running text.
    Reader comments are always left out.
    """
    running = lambda block: len(block.text) - block.link_chars
    level = lambda block: parts[block.part].depth + 1 if block.part >= 0 else 0
    real = [b for b in blocks if b.part < 0 or not parts[b.part].comments]
    opened = {-1}
    articles = [b for b in real if b.in_article and running(b) > 0]
    if articles:
        least = min(map(level, articles))
        inner = {b.part for b in articles if level(b) == least}
        for number in sorted(inner, reverse=True):
            while number not in opened:
                opened.add(number)
                number = parts[number].outer
    else:
        for b in real:
            if b.part >= 0:
                parts[b.part].chars += running(b)
        for number in range(len(parts) - 1, -1, -1):
            part = parts[number]
            if part.outer >= 0 and not part.beside:
                parts[part.outer].chars += part.chars
        most = sum(map(running, real)) / 2
        opened.update(i for i, p in enumerate(parts) if p.chars > most and not p.beside and p.outer in opened)
    return [b for b in real if b.part in opened]


def first_pass(blocks: list[Block], limits: Limits) -> None:
    """Labels main text True and furniture False; the others stay undecided.

    A lack of stop words tells against a long block only where they can be
    expected: in Latin script, on a page that has them in another block.  An
    article's first heading may be a link to the article itself.
    """
    unlike = []
    for block in blocks:
        size = len(block.text)
        if block.link_chars > limits.links * size:
            block.good = None if block.title else False
        elif size >= limits.short:
            words = _WORD.findall(block.text.lower())
            share = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
            if share >= limits.stop_words or size >= limits.long and share >= limits.few_stop_words:
                block.good = True
            elif size >= limits.long:
                unlike.append(block)
    known = any(b.good for b in blocks)
    for block in unlike:
        block.good = not known or 2 * len(_OTHER_LETTER.findall(block.text)) > sum(map(str.isalpha, block.text))


def second_pass(blocks: list[Block]) -> None:
    """Labels the undecided blocks by the decided ones before and after them on the same side of an article's edge.

    Outside articles the nearest counts, main text winning a tie.  Inside, a
    block is main text unless it stands between two pieces of furniture in an
    article with other text.  On a page without any decided main text, as a
    short one, all undecided blocks are.
    """
    if not any(b.good for b in blocks):
        for block in blocks:
            block.good = block.good is None
        return
    start = 0
    while start < len(blocks):
        end = start
        while end < len(blocks) and blocks[end].in_article == blocks[start].in_article:
            end += 1
        part = blocks[start:end]
        decided = [(i, b.good) for i, b in enumerate(part) if b.good is not None]
        has_text = any(good for _, good in decided)
        after = 0
        for i, block in enumerate(part):
            while after < len(decided) and decided[after][0] < i:
                after += 1
            if block.good is None:
                near = [(abs(i - j), not good) for j, good in decided[max(after - 1, 0):after + 1]]
                if block.in_article:
                    between = 0 < after < len(decided) and all(bad for _, bad in near)
                    block.good = not (has_text and between)
                else:
                    block.good = bool(near) and not min(near)[1]
        start = end


def main_text(html: str | None, limits: Limits = Limits()) -> str:
    """The main text of one page: its kept blocks in page order, joined by one space."""
    page = _Blocks(html or "")
    blocks = without_furniture(page.blocks, page.parts)
    first_pass(blocks, limits)
    second_pass(blocks)
    return " ".join(b.text for b in blocks if b.good)


def extract_main_text(pages: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``pages`` with columns ``text`` and ``n_chars`` of their ``html``.

    A null or empty page, and one without main text, gives an empty text.
    Very long pages take time in proportion to their length, broken markup
    included.  Repeated rows each give their row.  Columns of the two names are
    replaced; the others stay as they are.
    """
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(p, limits) for p in pages], dtype=object), "string")
    return (text_batches(pages).withColumn("text", extract("html"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
