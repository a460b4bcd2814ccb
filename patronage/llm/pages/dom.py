"""Parse HTML pages into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
# In a labelled page, this attribute is "1" if an element's text is main text and "0" if not. Descendants inherit it.
LABEL_ATTRIBUTE = "data-main-text"

# Standard HTML tags, grouped by how they affect text structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. The search stops at the enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset("ul ol menu dl table".split())

# Python's built-in parser raises on some malformed pages and takes quadratic time on others. This regex never backtracks.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea) (?=[\s/>]) .*? (?: </\1 [^>]*+ >? | \Z )
           | (/?) ([a-z][^\s/>]*+) ( (?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
           | !-- .*? (?: --> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Hint(IntFlag):
    """The likely purpose of an element, inferred from its tag, class, id or role."""

    ARTICLE = auto()
    MAIN = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()
    EXTRAS = auto()


BOILERPLATE_HINTS = ~(Hint.ARTICLE | Hint.MAIN)

# Keywords that sites commonly use to name page sections.
HINT_WORDS = {
    Hint.ARTICLE: "article post entry story articlebody hentry prose",
    Hint.MAIN: "main content primary text body",
    Hint.MENU: "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    Hint.HEADER: "header masthead head hdr top logo",
    Hint.FOOTER: "footer contentinfo foot ftr bottom copyright legal colophon",
    Hint.SIDEBAR: "aside sidebar complementary side rail widget widgets secondary",
    Hint.NOTICE: "cookie cookies consent gdpr notice alert dialog modal popup overlay paywall disclaimer",
    Hint.ADVERT: "ad ads advert adverts advertisement advertising adsense adsby banner promo sponsor sponsored",
    Hint.FORM: "form newsletter subscribe signup login search",
    Hint.COMMENTS: "comment comments reply replies responses discussion disqus",
    Hint.EXTRAS: "related recommended popular trending teaser share sharing social tags byline meta",
}
_HINT_BY_WORD = {
    word: hint.value for hint, words in HINT_WORDS.items() for word in words.split()
}
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Hint keywords that are unambiguous even as substrings, as in "commentlist".
_HINT_SUBSTRING_PATTERN = re.compile(
    "comment(?!ar|at|able)|cookie|sidebar|footer|advert|adsby|breadcrumb|newsletter|navbar"
)
# Tokens in names that describe a layout, topic or style, such as "has-sidebar", "tag-social" and "border-top".
_MODIFIER_WORDS = frozenset(
    "has with no tag category margin padding border align rounded float".split()
)
_ADVERT = Hint.ADVERT.value


@dataclass
class DomNodes:
    """The nodes of a batch of pages, in document order. Each page starts with a root node whose parent is -1."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    labelled_main: list[bool] = field(default_factory=list)

    def add(
        self,
        parent: int,
        tag: str,
        hints: int,
        text: str = "",
        link_chars: int = 0,
        is_main: bool = False,
    ) -> int:
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.parent.append(parent)
        self.tag.append(tag)
        self.hints.append(hints)
        self.text.append(text)
        self.link_chars.append(link_chars)
        self.labelled_main.append(is_main)
        return len(self.parent) - 1


def parse_pages(pages: list[str | None]) -> DomNodes:
    """Parse pages into DOM nodes, treating null pages as empty.

    Malformed markup never raises, and common errors are repaired the way browsers repair them.
    """
    nodes = DomNodes()
    for html in pages:
        builder = _TreeBuilder(nodes)
        parts = iter(_MARKUP_PATTERN.split(html or ""))
        builder.add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if slash:
                builder.end(tag.lower())
            elif tag:
                builder.start(tag.lower(), attributes)
            if text:
                builder.add_text(text)
        builder.end_text()
    return nodes


class _OpenElement(NamedTuple):
    """An unclosed element, its nearest block node (itself or an ancestor), and the state that its text inherits."""

    tag: str
    block: int
    hidden: bool = False
    in_link: bool = False
    inline_hints: int = 0
    labelled_main: bool = False


class _TreeBuilder:
    def __init__(self, nodes: DomNodes):
        self._nodes = nodes
        self._open = [_OpenElement("html", nodes.add(-1, "html", 0))]
        self._open_tags = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._shared_hints = -1
        self._after_break = self._labelled_main = False

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            self._add_empty(tag)
            return
        if is_block := tag in BLOCK_TAGS:
            self._end_implied(tag)

        _, block, hidden, in_link, inline_hints, is_main = self._open[-1]
        hidden = hidden or tag in _NON_TEXT_TAGS
        hints = _HINT_BY_WORD.get(tag, 0)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
            name, value = name.lower(), "".join(value_groups)
            if name in ("class", "role", "itemprop") or self._names_a_part(
                tag, name, value
            ):
                hints |= _parse_hints(value)
            elif _is_hidden_attribute(name, value):
                hidden = True
            elif name == "href":
                in_link = True
            elif name == LABEL_ATTRIBUTE:
                is_main = value == "1"
        if is_block and not hidden:
            self.end_text()
            block = self._nodes.add(block, tag, hints)
        self._open.append(
            _OpenElement(
                tag,
                block,
                hidden,
                in_link,
                0 if is_block else inline_hints | hints,
                is_main,
            )
        )
        self._open_tags[tag if is_block else (tag, block)] += 1

    def _names_a_part(self, tag: str, name: str, value: str) -> bool:
        """Return whether the attribute is an ``id`` or ``aria-label`` that names a page section.

        Ids in headings are anchors generated from the heading text, and long ARIA labels describe the content.
        """
        if name == "id":
            return (
                tag if tag in BLOCK_TAGS else self._nodes.tag[self._open[-1].block]
            ) not in HEADING_TAGS
        return (
            name == "aria-label"
            and tag in BLOCK_TAGS
            and tag not in ("article", "main")
            and len(value.split()) <= 2
        )

    def _add_empty(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. End the text block on consecutive ``<br>`` tags or an ``<hr>``."""
        if self._open[-1].hidden:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        """Handle an end tag. Inline end tags cannot close a block and are ignored if unmatched."""
        if self._open_tags.get(
            tag if tag in BLOCK_TAGS else (tag, self._open[-1].block)
        ):
            while self._end_innermost() != tag:
                pass
        elif tag == "p" and not self._open[-1].hidden:
            self.end_text()
        elif (
            tag in HEADING_TAGS
            and (heading := self._nodes.tag[self._open[-1].block]) in HEADING_TAGS
        ):
            self.end(heading)

    def add_text(self, text: str) -> None:
        """Buffer visible text. Inline ads are dropped here because the model can only keep or drop whole blocks."""
        element = self._open[-1]
        if element.hidden or (
            element.inline_hints & _ADVERT
            and self._nodes.tag[element.block] not in HEADING_TAGS
        ):
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if text and not text.isspace():
            self._link_chars += len(text) if element.in_link else 0
            self._shared_hints &= element.inline_hints
            self._after_break, self._labelled_main = False, element.labelled_main

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._open[-1].block
                link_chars = min(self._link_chars, len(text))
                self._nodes.add(
                    block,
                    TEXT_TAG,
                    self._shared_hints,
                    text,
                    link_chars,
                    self._labelled_main,
                )
            self._pieces, self._link_chars, self._shared_hints, self._after_break = (
                [],
                0,
                -1,
                False,
            )

    def _end_innermost(self) -> str:
        tag, block, hidden, *_ = self._open[-1]
        if tag in BLOCK_TAGS and not hidden:
            self.end_text()
        self._open.pop()
        self._open_tags[tag if tag in BLOCK_TAGS else (tag, block)] -= 1
        return tag

    def _end_implied(self, tag: str) -> None:
        if self._open_tags.get("p") and self._open[-1].tag not in _NON_TEXT_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS and any(
            map(self._open_tags.get, _IMPLIED_END_TAGS[tag])
        ):
            nearest = next(
                name
                for name, *_ in reversed(self._open)
                if name in _SCOPE_TAGS or name in _IMPLIED_END_TAGS[tag]
            )
            if nearest in _IMPLIED_END_TAGS[tag]:
                self.end(nearest)


def _is_hidden_attribute(name: str, value: str) -> bool:
    if name == "style":
        return bool(_HIDDEN_STYLE_PATTERN.search(value))
    return name == "hidden" or (name, value) == ("aria-hidden", "true")


@lru_cache(maxsize=4096)
def _parse_hints(names: str) -> int:
    hints = 0
    for name in names.split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts):
            for word in (*parts, *_HINT_SUBSTRING_PATTERN.findall(name.lower())):
                hints |= _HINT_BY_WORD.get(word, 0)
    return hints
