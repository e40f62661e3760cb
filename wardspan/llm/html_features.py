"""Block classifier features, computed from a block's text, neighbours and enclosing markup.

Features are measurements only. The decision tree learns which blocks to keep.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from wardspan.llm.html_blocks import (
    CLEAR,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    parse_page,
)

# Number of neighbouring blocks on each side in a block's context window.
CONTEXT_RADIUS = 3
FURNITURE_WEIGHT, HEADLINE_WEIGHT = 0.05, 4
_PROSE_AND_CELLS = PROSE_TAGS | {"td", "th"}
_SENTENCE_ENDS = tuple(".!?:…。！？")
_CLOSING_MARKS = "\"')]»”’"


class Features(NamedTuple):
    """Feature vector of a block. ``NEIGHBOUR_FEATURES`` and ``MARKUP_FEATURES`` name two subsets.

    *Plain words* are words outside links. A *group* is the set of blocks that share a container,
    and the *wordiest* group has the highest weighted plain word count. Two blocks *meet* at their
    lowest common ancestor; if it contains most of the page's links, they are in different page
    sections. A block's *branch* is the child of that ancestor that contains it. *Scraps* are
    fragments that are neither prose nor sentences, such as bylines. *Furniture* is boilerplate.
    """

    words: int
    link_density: float

    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    plain_words_before: float
    plain_words_after: float
    group_link_density: float
    group_share_of_wordiest: float
    levels_above_wordiest: int
    links_where_it_meets_wordiest: float
    blocks_where_it_meets_wordiest: float
    branch_link_density: float
    branch_share_of_scraps: float

    ends_sentence: bool

    heading_rank: int
    group_heading_rank: int
    is_prose: bool
    content_hint: int
    shared_content_hint: int
    furniture_hint: int
    own_furniture_hint: int
    furniture_share_of_page: float
    side_of_headline: int
    levels_above_headline: int
    links_where_it_meets_headline: float


NEIGHBOUR_FEATURES = Features._fields[2:15]
MARKUP_FEATURES = Features._fields[16:]


class _CommonAncestor(NamedTuple):
    """Lowest common ancestor of an element and a reference element, such as the wordiest group.

    Attributes:
        levels: Number of levels from the reference element up to the ancestor.
        links: Fraction of the bare links outside the reference element that the ancestor contains.
        element: The common ancestor.
        branch: The ancestor's child on the path to the element, or the ancestor itself.
        furniture: Strongest boilerplate hint on that path. A form counts as ``CLEAR`` here, since
            it cannot be one that wraps the whole page.
    """

    levels: int
    links: float
    element: Element
    branch: Element
    furniture: int = 0


def _ends_sentence(block: Block) -> bool:
    return block.text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_ENDS)


def _is_bare_link(block: Block) -> bool:
    return block.link_density > 0.5 and not (
        _ends_sentence(block) or _heading_rank(block.element)
    )


def _is_fragment(block: Block) -> bool:
    return block.element.tag not in _PROSE_AND_CELLS and not _ends_sentence(block)


def _heading_rank(element: Element) -> int:
    return 7 - int(element.tag[1]) if element.tag in HEADING_TAGS else 0


def _get_group_container(element: Element, n_blocks: int) -> Element:
    if element.furniture:
        return element
    # Treat a <div> with a single block as a paragraph.
    return (
        element.parent if element.tag == "div" and n_blocks == 1 else element
    ).container


class _PageStats:
    """Per-element and per-group aggregates of a page, and each element's relative DOM position."""

    def __init__(self, blocks: list[Block], elements: list[Element]) -> None:
        self.blocks, self.elements = blocks, elements
        self.plain = self._totals(lambda block: block.plain_words)
        self.linked = self._totals(lambda block: block.words - block.plain_words)
        self.scraps, self.bare_links = self._totals(_is_fragment), self._totals(
            _is_bare_link
        )
        self.n_blocks = self._totals(lambda block: 1)
        self.groups = [
            _get_group_container(block.element, self.n_blocks[block.element])
            for block in blocks
        ]
        self.group_plain = Counter()
        self.group_words = Counter()
        self.group_heading = {}
        for group, block in zip(self.groups, blocks):
            self.group_plain[group] += block.plain_words
            self.group_words[group] += block.words
            self.group_heading.setdefault(group, _heading_rank(block.element))

        self.content, self.furniture, weights = self._inherited_hints()
        self.has_content = any(self.content[block.element] for block in blocks)
        self.wordiest = max(
            self.group_plain, key=lambda g: self.group_plain[g] * weights[g]
        )
        self.to_wordiest = self._meetings(self.wordiest)
        h1_distances = {
            index: self.to_wordiest[block.element].levels
            for index, block in enumerate(blocks)
            if block.element.tag == "h1"
        }
        self.headline = min(h1_distances, key=h1_distances.get, default=None)
        if self.headline is not None:
            self.to_headline = self._meetings(self.groups[self.headline])

    def _totals(self, metric: Callable[[Block], float]) -> dict[Element, float]:
        totals = dict.fromkeys(self.elements, 0)
        for block in self.blocks:
            totals[block.element] += metric(block)
        for element in reversed(self.elements[1:]):
            totals[element.parent] += totals[element]
        return totals

    def _inherited_hints(self) -> tuple[dict, dict, dict]:
        """Return each element's strongest content hint, likeliest boilerplate ancestor and weight.

        Words are upweighted under a headline and downweighted inside clear boilerplate, unless that
        element contains both a headline and most of the page's plain words.
        """
        root, *descendants = self.elements
        h1_counts = self._totals(lambda block: block.element.tag == "h1")
        content_hints = {root: 0}
        boilerplate = {root: root}
        weights = {root: 1.0}
        for element in descendants:
            outer = boilerplate[element.parent]
            content_hints[element] = max(element.content, content_hints[element.parent])
            boilerplate[element] = (
                element if element.furniture >= max(outer.furniture, 1) else outer
            )
            weights[element] = weights[element.parent]
            wraps_page = (
                h1_counts[element] and 2 * self.plain[element] > self.plain[root]
            )
            if element.furniture == CLEAR and not wraps_page:
                weights[element] *= FURNITURE_WEIGHT
            elif (
                h1_counts[element] and self.plain[element] < self.plain[element.parent]
            ):
                weights[element] *= HEADLINE_WEIGHT
        return content_hints, boilerplate, weights

    def _meetings(self, node: Element) -> dict[Element, _CommonAncestor]:
        links_inside = self.bare_links[node]
        common_ancestors = {}
        links_outside = max(self.bare_links[self.elements[0]] - links_inside, 1)
        while node:
            link_ratio = (self.bare_links[node] - links_inside) / links_outside
            common_ancestors[node] = _CommonAncestor(
                len(common_ancestors), link_ratio, node, node
            )
            node = node.parent
        for element in self.elements:
            if element not in common_ancestors:
                levels, link_ratio, ancestor, branch, hint = common_ancestors[
                    element.parent
                ]
                hint = max(hint, CLEAR if element.tag == "form" else element.furniture)
                branch = element if branch is ancestor else branch
                common_ancestors[element] = _CommonAncestor(
                    levels, link_ratio, ancestor, branch, hint
                )
        return common_ancestors

    def features(self, index: int) -> Features:
        block = self.blocks[index]
        group = self.groups[index]
        before = self.blocks[max(index - CONTEXT_RADIUS, 0) : index][::-1]
        after = self.blocks[index + 1 : index + 1 + CONTEXT_RADIUS]
        element = block.element
        boilerplate = self.furniture[block.element]
        to_wordiest = self.to_wordiest[element]
        branch = to_wordiest.branch
        headline_features = (0, -1, -1)
        if self.headline is not None:
            headline_features = -1 if index < self.headline else 1, *self.to_headline[
                element
            ][:2]
        return Features(
            block.words,
            block.link_density,
            *((before[0].words, before[0].link_density) if before else (0, 0.0)),
            *((after[0].words, after[0].link_density) if after else (0, 0.0)),
            *(
                sum(neighbour.plain_words for neighbour in side)
                for side in (before, after)
            ),
            1 - self.group_plain[group] / self.group_words[group],
            self.group_plain[group] / max(self.group_plain[self.wordiest], 1),
            to_wordiest.levels,
            to_wordiest.links,
            self.n_blocks[to_wordiest.element] / len(self.blocks),
            self.linked[branch] / (self.linked[branch] + self.plain[branch]),
            self.scraps[branch] / self.n_blocks[branch],
            _ends_sentence(block),
            _heading_rank(element),
            self.group_heading[group],
            element.tag in _PROSE_AND_CELLS,
            self.content[element] or -self.has_content,
            self.content[to_wordiest.element],
            boilerplate.furniture,
            to_wordiest.furniture,
            self.plain[boilerplate] / max(self.plain[self.elements[0]], 1),
            *headline_features,
        )


def extract_block_features(html: str) -> list[tuple[str, Features]]:
    """Return the text and features of each visible block, in document order."""
    blocks, elements = parse_page(html)
    if not blocks:
        return []
    stats = _PageStats(blocks, elements)
    return [(block.text, stats.features(index)) for index, block in enumerate(blocks)]
