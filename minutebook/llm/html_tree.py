"""A lenient HTML parser that extracts block-level elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Text content elements, whose number and order vary between articles.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr caption figcaption summary address".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset ul ol dl menu table td th figure details dialog "
    "center button select svg".split()
)
# Map each start tag to the open elements it implicitly closes.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)


@dataclass(slots=True)
class Element:
    """A block-level element. `parent` and `children` index into `Page.elements`, where parents precede children."""

    tag: str
    attributes: str
    parent: int
    children: list[int] = field(default_factory=list)


class Block(NamedTuple):
    """A text block directly inside an element, with its link density."""

    element: int
    text: str
    link_share: float


class Page:
    """A parsed page with its `elements` (body first) and its text `blocks` in document order.

    Comments, scripts and styles are dropped. Inline tags do not split a block, but `<br>` and `<hr>` do. Missing
    end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", "", -1)]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False

        leading_text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._parts.append(leading_text)
        for closing_slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag:
                self._meet(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._parts.append(text)
                self._linked += len(text) * self._in_link
        self._end_block()

    def _meet(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag != "svg" or not attributes.endswith("/"):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self.elements[self._open[-1]].tag
        ) == "p" or innermost in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(innermost)
        self.elements[self._open[-1]].children.append(len(self.elements))
        self.elements.append(Element(tag, attributes, self._open[-1]))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self.elements[self._open.pop()].tag] -= 1
        self._in_link &= tag not in LAYOUT_TAGS and tag != "p"

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(map(unescape, self._parts)).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._linked / len(text), 1.0))
                )
            self._parts, self._linked = [], 0
