"""Parse a web page into visible text blocks, each with its position in the DOM tree.

Crawled pages can be truncated or have unclosed tags, so the parser never raises on malformed
markup, and runs in time linear in the page length.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import batched
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>?
           | \Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)

# Block-level elements, line-break elements, and elements that contain no prose.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a `p`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or any element whose text is hidden."""

    tag: str
    attributes: str = ""
    parent: "Element | None" = None
    depth: int = 0
    is_hidden: bool = False

    @property
    def kind(self) -> tuple:
        """A grouping key shared by siblings with the same tag and attributes."""
        return self.parent, self.tag, self.attributes


class Block(NamedTuple):
    """Text between two line breaks. `distance` counts tree edges from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


def _decode_entities(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


class Page:
    """A parsed page with its `title`, `elements` in document order, and text `blocks`."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("body")]
        self.blocks = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = None
        self._shallowest = 0
        parts = MARKUP_PATTERN.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._add_text(parts[0])
        for raw_tag, raw_text, is_end, tag, attributes, text in batched(
            parts[1:], MARKUP_PATTERN.groups + 1
        ):
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(raw_text).split())
            if text:
                self._add_text(text)
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append(_decode_entities(text))
            if self._link_depth is not None:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def _finish_block(self) -> None:
        if self._current.is_hidden or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + self._current.depth - 2 * self._shallowest
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(Block(text, link_density, self._current, distance))
            self._shallowest = self._current.depth
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._finish_block()
        if tag in BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        elif tag in BREAK_TAGS or tag in VOID_TAGS or tag in ("html", "body"):
            return
        elif tag == "a":
            self._link_depth = (
                self._current.depth if "href" in attributes.lower() else None
            )
        hides_text = tag in IGNORED_TAGS or bool(
            attributes and HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
        )
        if (
            tag in BLOCK_TAGS
            or hides_text
            and not attributes.endswith("/")
            or self._open_tags[tag]
        ):
            parent = self._current
            is_hidden = hides_text or self._current.is_hidden
            self._current = Element(
                tag, attributes, parent, parent.depth + 1, is_hidden
            )
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._finish_block()

    def _close(self) -> str:
        self._finish_block()
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        self._shallowest = min(self._shallowest, self._current.depth)
        if self._link_depth == closed.depth:
            self._link_depth = None
        return closed.tag
