"""Parse HTML into visible text blocks in document order, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tags that start a text block, grouped by their role in the page.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form search",
    "dialog": "dialog",
    "control": "button label legend fieldset",
    "section": "section details",
    "div": "div center hgroup address",
    "p": "p",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
}
# Keywords that identify page sections in class, id and role attributes.
CUE_KEYWORDS = {
    "content": "article articlebody content entry main post story prose text body",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar "
    "skip",
    "masthead": "header masthead topbar hdr logo branding",
    "colophon": "footer foot ftr contentinfo copyright legal colophon imprint",
    "sidebar": "sidebar side aside widget widgets rail complementary related recommended popular "
    "trending teaser share sharing social tags",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay banner notification",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot adbox sponsor "
    "sponsored promo promotion",
    "signup": "form newsletter subscribe subscription signup login search",
    "comments": "comment comments commentlist cmt reply replies respond responses discussion "
    "disqus",
}
# A tag path is a set of tag and cue groups, stored as a bitmask.
BITS = {name: 1 << index for index, name in enumerate([*TAG_GROUPS, *CUE_KEYWORDS])}
CONTENT_BITS = BITS["article"] | BITS["main"] | BITS["content"]
BOILERPLATE_BITS = sum(
    BITS[name]
    for name in [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "dialog",
        *list(CUE_KEYWORDS)[1:],
    ]
)

_TAG_BITS = {
    tag: BITS[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_CUE_BITS = {
    word: BITS[group] for group, words in CUE_KEYWORDS.items() for word in words.split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_NON_TEXT_TAGS = {*"template svg select datalist object audio video canvas".split()}
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_RE = re.compile(
    r"[A-Z]?[a-z]++(?![0-9]+[a-z])|[A-Z]++(?![a-z])|[A-Za-z0-9]++"
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``own`` is its bitmask, and ``path`` also includes its ancestors' bits.

    ``landmark`` is the index of the nearest ancestor-or-self marked as content or boilerplate.
    """

    number: int
    tag: str
    parent: int = 0
    depth: int = 0
    own: int = 0
    path: int = 0
    landmark: int = 0
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A block of visible text.

    ``linked`` counts link characters; ``climbed`` counts levels ascended since the previous block.
    """

    text: str
    element: Element
    linked: int
    climbed: int


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether it is hidden."""
    cue_bits, hidden = 0, False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for part in _NAME_PART_RE.findall(value):
                cue_bits |= _CUE_BITS.get(part.lower(), 0)
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_RE.search(value))
        )
    return cue_bits, hidden


class Page:
    """Parses HTML into ``elements`` and ``blocks`` in linear time, tolerating malformed markup.

    Text in scripts, styles, comments and hidden elements is skipped. Within a block, character
    references are decoded and runs of whitespace, including line breaks, collapse to one space.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element(0, "")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._lowest = 0
        parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in (2, 3, 4, 5))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            if "&" in text:
                text = unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text))
            self._pieces.append(text)
            self._linked += self._in_link and len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            levels_up = (
                self.blocks[-1].element.depth - self._lowest if self.blocks else 0
            )
            self.blocks.append(Block(text, self._open[-1], self._linked, levels_up))
            self._lowest = self._open[-1].depth
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._add_text(" ")
            return
        cue_bits, hidden = _parse_attributes(attributes) if attributes else (0, False)
        hidden = (hidden or tag in _NON_TEXT_TAGS) and not attributes.endswith("/")
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        bits = _TAG_BITS.get(tag, 0)
        if bits and bits != BITS["control"]:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        # Ads and custom elements with a cue start a block even without a block-level tag.
        if bits or cue_bits & BITS["advert"] or "-" in tag:
            bits |= cue_bits
        if bits or hidden or self._open_tags.get(tag):
            parent, index = self._open[-1], len(self.elements)
            if bits and not parent.hidden:
                self._end_block()
            landmark = (
                index if bits & (CONTENT_BITS | BOILERPLATE_BITS) else parent.landmark
            )
            node_fields = (index, tag, parent.number, parent.depth + 1)
            element = Element(
                *node_fields,
                bits,
                bits | parent.path,
                landmark,
                hidden or parent.hidden,
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        if self._open[-1].own and not self._open[-1].hidden:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._lowest = min(self._lowest, element.depth - 1)
        return element.tag

    def _end(self, tag: str) -> None:
        if tag in ("a", "li", "td", "nav"):
            self._in_link = False
        if self._open_tags.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._add_text(" ")
