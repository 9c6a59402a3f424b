"""A tree of a page's root-to-leaf tag paths, with text and punctuation counts for each path.

Every block of the page counts towards its path. Tags and names never exclude a block: they only set the factors that
:mod:`dishlane.llm.html_text` uses to weight and smooth the path scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

from dishlane.llm.html_blocks import HEADINGS, Block, Element

# Tags for layout containers, boilerplate around the main content, and structured content.
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main menu nav section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_STRUCTURE_TAGS = frozenset("blockquote dl figure ol pre table ul".split())

# Words in element names that indicate boilerplate, in English, German, French and Spanish.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget "
    "anzeige kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad".split()
)
# Words that describe an element's position or layout rather than its purpose.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons col column container content entry form global inline "
    "inner item items left links list main mobile page panel post posts primary reader right secondary section site "
    "slot stories story text thread top unit user wrap wrapper".split()
)
_HEADER_WORDS = frozenset(["header"])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

# Weights for boilerplate and for elements whose name is only a partial match, such as "side-effects".
_FURNITURE_WEIGHT, _SUSPECT_WEIGHT = 0.01, 0.7
# Multipliers that boost text under the page title and penalize a standalone line outside any paragraph.
_TITLED_PULL, _LONE_LINE_PULL = 10.0, 0.05
# The fraction of a score that propagates across a layout container's boundary.
_BOUNDARY_FLOW = 0.25
# Blocks count as body text if their mean length is at least this fraction of that of the surrounding paragraphs.
_RUNNING_TEXT_RATIO = 0.6


@dataclass(slots=True, eq=False)
class TagPath:
    """A tag path from the root, with totals for the blocks at its end, which span ``n_holders`` containers.

    ``weight`` scales its score and, together with ``pull``, its contribution to neighbouring scores. ``flow`` is the
    fraction of a score that propagates between it and its ``parent``.
    """

    parent: TagPath | None
    flow: float = 1.0
    weight: float = 1.0
    pull: float = 1.0
    n_holders: int = 0
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0


@dataclass(slots=True)
class _ContentStats:
    """Statistics for an element's subtree, plus the block indices and total length of its direct child paragraphs."""

    tags: set[str]
    first: int = -1
    last: int = -1
    chars: int = 0
    n_paragraphs: int = 0
    own_paragraphs: list[int] = field(default_factory=list)
    own_chars: int = 0

    @property
    def n_blocks(self) -> int:
        return self.last - self.first + 1 if self.chars else 0

    def add(self, first: int, last: int, chars: int) -> None:
        self.first, self.last = min(self.first, first) if self.chars else first, max(
            self.last, last
        )
        self.chars += chars


@dataclass(frozen=True, slots=True)
class _InheritedContext:
    """State inherited from ancestors. ``holder`` is the innermost container that may repeat, such as a comment."""

    path: TagPath
    holder: Element
    weight: float = 1.0
    pull: float = 1.0
    in_article: bool = False
    in_header: bool = False


class PathTree:
    """A page's tag paths. ``paths`` lists parents first; ``of_blocks`` holds each block's path, in document order."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self._root = elements[0]
        self._content = _compute_content_stats(elements, blocks)
        self._titled = self._titled_elements(elements)
        contexts = {self._root: _InheritedContext(TagPath(None), self._root)}
        paths_by_key = {}
        for element in elements[1:]:
            if self._content[element].chars:
                contexts[element] = self._descend(
                    element, contexts[element.parent], paths_by_key
                )
        self.paths = [contexts[self._root].path, *paths_by_key.values()]
        self.of_blocks = [contexts[block.element].path for block in blocks]

        for path, _ in {
            (contexts[block.element].path, contexts[block.element].holder)
            for block in blocks
        }:
            path.n_holders += 1
        for block, path in zip(blocks, self.of_blocks):
            # A title often links to its own article, so don't count it as link text.
            is_title = (
                block.element.tag in HEADINGS and contexts[block.element].in_article
            )
            path.n_blocks += 1
            path.chars += len(block.text)
            path.link_chars += 0 if is_title else block.link_chars
            path.marks += len(_PUNCTUATION.findall(block.text))

    def end_of_scope(self, heading: Element) -> int:
        """Return the last block index of the heading's parent, or its grandparent if the parent has no other block."""
        parent = heading.parent
        is_only_block = (
            self._content[parent].n_blocks == 1 and parent.parent is not None
        )
        return self._content[parent.parent if is_only_block else parent].last

    def _titled_elements(self, elements: list[Element]) -> set[Element]:
        """Find the nearest ancestor of each ``h1`` that also contains body text."""
        titled = set()
        resolved = set()
        min_paragraphs = min(2, self._content[self._root].n_paragraphs)
        for element in reversed(elements):
            stats = self._content[element]
            has_text = element.tag == "article" or (
                element.tag in _CONTAINER_TAGS and stats.n_paragraphs >= min_paragraphs
            )
            if element not in resolved and "h1" in stats.tags and has_text:
                titled.add(element)
            if element in resolved or element in titled:
                resolved.add(element.parent)
        return titled

    def _descend(
        self,
        element: Element,
        inherited: _InheritedContext,
        paths_by_key: dict[tuple, TagPath],
    ) -> _InheritedContext:
        """Derive an element's context from its parent's. Containers and lists are keyed by name, or else by position.

        Unnamed containers with several paragraphs share a path, such as the parts of an article split by an image.
        """
        stats, tag = self._content[element], element.tag
        is_container = tag in _CONTAINER_TAGS and (
            element.n_children > 0 or (tag != "td" and bool(element.names))
        )
        is_multi_paragraph = len(stats.own_paragraphs) > 1
        use_position = (
            is_container and not is_multi_paragraph
        ) or tag in _STRUCTURE_TAGS

        weight = min(inherited.weight, self._own_weight(element))
        influence = _TITLED_PULL if element in self._titled else inherited.pull
        in_article = (
            inherited.in_article
            or tag == "article"
            or (element in self._titled and bool(stats.own_paragraphs))
        )
        is_header = tag == "header" or any(
            _name_weight(name, _HEADER_WORDS) < 0.5 for name in element.names
        )
        in_header = inherited.in_header or (is_header and tag not in HEADINGS)
        # Everything in a header is boilerplate except the article title.
        is_boilerplate = in_header and not (
            tag in HEADINGS and (in_article or inherited.pull > 1)
        )
        is_standalone_line = (
            tag in _CONTAINER_TAGS
            and tag != "article"
            and stats.n_blocks == 1
            and not element.n_children
        )

        factors = (
            self._flow(element, inherited) if is_container else 1.0,
            _FURNITURE_WEIGHT if is_boilerplate else weight,
        )
        path_key = (
            inherited.path,
            tag,
            element.names or (element.position if use_position else None),
            *factors,
        )
        path = paths_by_key.get(path_key) or paths_by_key.setdefault(
            path_key, TagPath(inherited.path, *factors, pull=0.0)
        )
        path.pull = max(
            path.pull, influence * (_LONE_LINE_PULL if is_standalone_line else 1.0)
        )
        container = (
            element if is_container and not is_multi_paragraph else inherited.holder
        )
        return _InheritedContext(
            path, container, weight, influence, in_article, in_header
        )

    def _own_weight(self, element: Element) -> float:
        """Weight an element by tag and names. A wrapper of the whole article is exempt from the name and form rules."""
        stats = self._content[element]
        if element.tag in _BOILERPLATE_TAGS:
            return _FURNITURE_WEIGHT**2
        if (
            element.tag == "body"
            or "main" in stats.tags
            or ("h1" in stats.tags and stats.n_paragraphs > 1)
        ):
            return 1.0
        has_most_text = 2 * stats.chars > self._content[self._root].chars
        if element.tag == "form" and not (
            has_most_text and stats.n_paragraphs and stats.n_blocks > 1
        ):
            return _FURNITURE_WEIGHT
        names = () if element.tag in HEADINGS else element.names
        return min(
            (_name_weight(name, _BOILERPLATE_WORDS) for name in names), default=1.0
        )

    def _flow(self, container: Element, inherited: _InheritedContext) -> float:
        """Return the propagation factor: 1 if the parent is only a wrapper or the container is part of its text."""
        stats = self._content[container]
        parent_stats = self._content[container.parent]
        if stats.chars == parent_stats.chars:
            return 1.0
        paragraphs = parent_stats.own_paragraphs
        follows_text = paragraphs and paragraphs[0] < stats.first
        precedes_text = paragraphs and stats.last < paragraphs[-1]
        is_titled_section = container.tag == "section" and not HEADINGS.isdisjoint(
            stats.tags
        )
        is_in_text = (
            inherited.in_article
            or (follows_text and precedes_text)
            or (is_titled_section and inherited.path.parent)
        )
        if container.tag == "article" or not is_in_text:
            return _BOUNDARY_FLOW
        is_body_text = (
            stats.chars * len(paragraphs)
            >= _RUNNING_TEXT_RATIO * parent_stats.own_chars * stats.n_blocks
        )
        is_structured = not _STRUCTURE_TAGS.isdisjoint(stats.tags) or (
            precedes_text and container.n_children
        )
        is_embedded_content = is_structured and self._own_weight(container) == 1
        return (
            1.0
            if is_body_text or is_titled_section or is_embedded_content
            else _BOUNDARY_FLOW
        )


def _compute_content_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _ContentStats]:
    stats_by_element = {element: _ContentStats({element.tag}) for element in elements}
    for index, block in enumerate(blocks):
        stats_by_element[block.element].add(index, index, len(block.text))
        if block.element.tag == "p":
            parent_stats = stats_by_element[block.element.parent]
            parent_stats.n_paragraphs += 1
            parent_stats.own_paragraphs.append(index)
            parent_stats.own_chars += len(block.text)
    for element in reversed(elements[1:]):
        if (stats := stats_by_element[element]).chars:
            parent_stats = stats_by_element[element.parent]
            parent_stats.add(stats.first, stats.last, stats.chars)
            parent_stats.n_paragraphs += stats.n_paragraphs
            parent_stats.tags |= stats.tags
    return stats_by_element


@lru_cache(maxsize=1 << 14)
def _name_weight(name: str, telling_words: frozenset[str]) -> float:
    """Return a low weight if a name's non-layout words all match, as in "left-sidebar" but not "has-sidebar"."""
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _LAYOUT_WORDS
    return (
        1.0
        if words.isdisjoint(telling_words)
        else _FURNITURE_WEIGHT if words <= telling_words else _SUSPECT_WEIGHT
    )
