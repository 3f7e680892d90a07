"""Parse a page's visible text into blocks linked to the element tree. Malformed HTML never raises."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tag names from the HTML standard, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q rt ruby "
    "s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLICIT_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "a": {"a"}}
_IMPLICIT_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. Its ``number`` is always greater than its parent's."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: Element | None
    in_link: bool = False
    hidden: bool = False
    inline_within: Element | None = None

    @property
    def container(self) -> Element:
        """The nearest block-level ancestor if this element is inline, otherwise the element itself."""
        return self.inline_within or self


class Block(NamedTuple):
    """The text between two block boundaries, with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order, and all elements.

    Character references are decoded and whitespace is collapsed.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if tag in _RAW_TEXT_END:
            pos = pos if markup[1] else _RAW_TEXT_END[tag].search(page, pos).start()
        elif markup[1]:
            builder.close(tag)
        elif tag:
            builder.open(tag, markup[3])
    builder.add_text(page[pos:])
    builder.end_block()
    return builder.blocks, builder.elements


def tree_distance(left: Element, right: Element, limit: int) -> int:
    """Return the path length between two elements, capped at ``limit``."""
    distance = 0
    while left is not right and distance < limit:
        left, right = (
            (left.parent, right) if left.number > right.number else (left, right.parent)
        )
        distance += 1
    return distance


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element(0, "", {}, None)]
        self.blocks: list[Block] = []
        self._stack = self.elements[:]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Track the innermost element that encloses all of the current block's text.
        self._around = self._still_open = self.elements[0]

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        if element.hidden or (not self._pieces and not text.strip()):
            return
        if not self._pieces:
            self._still_open = element
        if not text.isspace():
            self._around = self._still_open
        self._pieces.append(text)
        self._linked += len(text.strip()) + 1 if element.in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._around, min(1.0, self._linked / len(text)))
            )
            self._pieces, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag != "br":
                self.close("p")
        while self._stack[-1].tag in _IMPLICIT_END_TAGS.get(tag, ()):
            self._pop()
        if tag in _VOID_TAGS or (tag in _NON_CONTENT_TAGS and raw_attrs.endswith("/")):
            return
        # Skip formatting tags without attributes: they carry no signal about a block and are often left unclosed.
        if (
            tag in _INLINE_TAGS
            and not raw_attrs
            and tag not in _NON_CONTENT_TAGS
            and not self._open[tag]
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        parent = self._stack[-1]
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        container = parent.container if tag in _INLINE_TAGS else None
        element = Element(
            len(self.elements),
            tag,
            attributes,
            parent,
            in_link,
            parent.hidden or hidden,
            container,
        )
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element is self._still_open:
            self._still_open = element.parent
        return element.tag
