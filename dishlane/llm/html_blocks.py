"""Parse possibly malformed HTML into a sequence of text blocks, each with its containing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start a new text block, void tags have no end tag, and non-content tags contain no body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$|(?<=[A-Za-z]{4})\d+$")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds its classes, id and role; ``position`` is its index among siblings."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    position: int = 0
    n_children: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return all block-level elements (parents first) and non-empty blocks in document order, skipping hidden text."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenTag:
    tag: str
    holder: Element
    is_silent: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag not in _VOID_TAGS and tag not in ("html", "head"):
            self._start_inline(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag] and tag != "body":
            self._close(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._n_open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._open[-1].holder, text, self._link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _start_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        while (
            parent := self._open[-1].holder
        ).tag == "p" or parent.tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1].tag in _NON_CONTENT_TAGS:
                break
            self._close(parent.tag)
        self.end_block()
        element = Element(
            tag, _extract_identifiers(attributes), parent, parent.n_children
        )
        parent.n_children += 1
        self.elements.append(element)
        self._push(tag, element, tag != "body" and _is_hidden(attributes))

    def _start_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        """Open an inline tag. Plain formatting is not tracked, so a misnested ``</b>`` cannot end a block."""
        suppress_text = tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if suppress_text or self._n_open[tag] or (tag == "a" and "href" in attributes):
            self._push(tag, self._open[-1].holder, suppress_text)

    def _push(self, tag: str, container: Element, suppress_text: bool) -> None:
        self._open.append(
            _OpenTag(tag, container, suppress_text or self._open[-1].is_silent)
        )
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._open[-1].tag) in _BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1


def _extract_identifiers(attributes: dict[str, str | None]) -> tuple[str, ...]:
    if not attributes:
        return ()
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    return tuple(_NUMERIC_SUFFIX.sub("", name) for name in names)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
    )
