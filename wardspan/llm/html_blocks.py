"""Parse a web page into a flat list of text blocks, each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup hr"
    " html legend main menu nav section summary table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id or role tokens that hint at an element's purpose.
ADVERT_NAMES = re.compile(r"ads?|adsbygoogle|advert\w*|promo\w*|sponsor\w*")
BOILERPLATE_NAMES = re.compile(
    ADVERT_NAMES.pattern
    + r"|aside|banner|breadcrumbs?|byline|comments?|commentlist|complementary"
    r"|contentinfo|cookies?|dialog|disqus|footer|gdpr|login|masthead|menu|menubar|modal|nav|navbar"
    r"|navigation|newsletter|notice|pager|pagination|popup|sidebar|signup|subscribe|teaser|toolbar"
    r"|topbar|widget"
)
AMBIGUOUS_NAMES = re.compile(
    r"alert|consent|discussion|foot|form|header|recommended|related|replies|reply|respond|search"
    r"|share|sharing|side|social|tags"
)
CONTENT_NAMES = re.compile(r"article|content|entry|main|post|story")
# Names with these tokens (e.g. "has-sidebar") describe adjacent content, not the element itself.
QUALIFIERS = frozenset(["has", "no", "with", "without"])
DOUBTFUL, CLEAR = 1, 2

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Thai, Japanese and Chinese are written without spaces, so count two characters as one word.
_UNSPACED_SCRIPT_PAIR = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2}")


@dataclass(eq=False)
class Element:
    """An HTML element with its nearest enclosing ``block`` and paragraph ``container``.

    ``furniture`` and ``content`` score how strongly its own tag and attributes indicate boilerplate
    and main content, respectively.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    unseen: bool = False
    linked: bool = False
    furniture: int = 0
    content: int = 0


class Block(NamedTuple):
    """A text block with its word count, link density (share of characters in links) and element."""

    text: str
    words: int
    link_density: float
    element: Element

    @property
    def plain_words(self) -> float:
        """The estimated number of words outside links."""
        return self.words * (1 - self.link_density)


class _BlockParser(HTMLParser):
    """Splits a page's visible text at block element boundaries, tolerating unclosed tags."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.block = root.container = root
        self.current = root
        self.elements = [root]
        self.open = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked_chars = 0
        self.after_break = False
        # Stack of buffered text for blocks interrupted by an inline advert.
        self.interrupted: list[tuple[list[str], int]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # Pages without paragraph elements use two line breaks instead.
            if self.after_break and self.current.block.tag not in PROSE_TAGS:
                self.end_block()
            self.handle_data(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS and (
            not self.current.unseen or self.current.block.unseen
        ):
            self.end_block()
            while (
                open_tag := self.current.block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, HEADING_TAGS):
                self.handle_endtag(open_tag)
        elif tag == "a" == self.current.tag:
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self.current = _new_element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self.open[tag] += 1
            if self.current.furniture and tag not in BLOCK_TAGS:
                self.interrupted.append((self.pieces, self.linked_chars))
                self.pieces, self.linked_chars = [], 0

    def handle_endtag(self, tag: str) -> None:
        while self.open[tag]:
            element = self.current
            if element.tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            elif element.furniture and element.tag not in BLOCK_TAGS:
                self.end_block()
                self.pieces, self.linked_chars = self.interrupted.pop()
            self.open[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            if self.current.linked:
                self.linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat marked sections as comments, whereas HTMLParser raises on unknown ones.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            n_words = len(words) + (
                0 if text.isascii() else len(_UNSPACED_SCRIPT_PAIR.findall(text))
            )
            link_density = self.linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, n_words, link_density, self.current.block))
        self.pieces, self.linked_chars = [], 0


def _new_element(tag: str, attributes: dict, parent: Element) -> Element:
    element = Element(tag, parent, parent.block, parent.container)
    element.linked = parent.linked or (tag == "a" and "href" in attributes)
    element.unseen = (
        parent.unseen
        or tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (
            "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"] or ""))
        )
    )
    # A heading's id is usually a slug of its text, which says nothing about its purpose.
    use_attributes = (
        attributes and tag not in HEADING_TAGS and tag not in ("html", "body")
    )
    token_lists = _tokenize_attributes(attributes) if use_attributes else []
    if tag in BLOCK_TAGS:
        element.block = element
        element.furniture = max(map(_boilerplate_hint, [[tag], *token_lists]))
        if tag not in PROSE_TAGS:
            element.container = element
            has_content_hint = any(
                CONTENT_NAMES.fullmatch(token)
                for tokens in [[tag], *token_lists]
                for token in tokens
            )
            element.content = CLEAR if tag == "article" else int(has_content_hint)
    elif any(
        ADVERT_NAMES.fullmatch(token) for tokens in token_lists for token in tokens
    ):
        element.block, element.furniture = element, CLEAR
    return element


def _tokenize_attributes(attributes: dict) -> list[list[str]]:
    """Split each class, id, role and itemprop value into lowercase tokens."""
    attribute_text = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    return [
        [token.lower() for token in _NAME_WORDS.findall(name)]
        for name in attribute_text.split()
    ]


def _boilerplate_hint(words: list[str]) -> int:
    if any(map(BOILERPLATE_NAMES.fullmatch, words)):
        return CLEAR if QUALIFIERS.isdisjoint(words) else DOUBTFUL
    return DOUBTFUL if any(map(AMBIGUOUS_NAMES.fullmatch, words)) else 0


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks (decoded, whitespace collapsed) and all elements, in page order."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    while parser.interrupted:
        parser.handle_endtag(parser.current.tag)
    parser.end_block()
    return parser.blocks, parser.elements
