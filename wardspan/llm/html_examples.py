"""Generate labelled training data for the default block classifier.

Examples are blocks from synthetic pages, built from typical article page components in four markup
styles. Only structure matters, so article text repeats one placeholder word and boilerplate repeats
another. That word determines the block's label.
"""

import random

from wardspan.llm.html_features import Features, extract_block_features

ARTICLE_WORD, OTHER_WORD = "article", "other"
# Semantic elements, divs with class names, plain divs, and no wrapper elements.
MARKUP_STYLES = ("semantic", "named", "anonymous", "flat")


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style = MARKUP_STYLES[seed % len(MARKUP_STYLES)]

    def page(self) -> str:
        content = self.part(
            "article", self.pick("post", "post", "post has-comments"), self.article()
        )
        if self.chance(0.03):
            return self.pick(self.sentence(ARTICLE_WORD, 1, 80), self.paragraph("p"))
        if self.chance(0.12):
            return self.wrapped(content)
        if self.style in MARKUP_STYLES[:2] and self.chance(0.3):
            return self.plain_page(
                self.pick(content, content, self.sentence(ARTICLE_WORD, 20, 200))
            )
        if self.style in MARKUP_STYLES[:2] and self.chance(0.04):
            text_menu = f"<nav>{self.words(OTHER_WORD, 1, 9)}</nav>"
            return self.pick(text_menu, self.header() + self.advert() + self.footer())
        comments = self.part(
            "section", self.pick("comments", "discussion"), self.comments()
        )
        # Comments longer than the article are indistinguishable from it without explicit markup.
        if content.count(ARTICLE_WORD) < comments.count(OTHER_WORD):
            comments = f'<div id="comments">{comments}</div>'
        content += self.maybe(0.3, self.teasers()) + self.maybe(0.5, comments)
        if self.chance(0.5):
            content = self.part("main", "content", content)
        columns = [content, self.maybe(0.5, self.sidebar())]
        self.random.shuffle(columns)
        top = (
            self.maybe(0.4, self.notice())
            + self.header()
            + self.maybe(0.4, self.advert())
        )
        bottom = (
            self.maybe(0.3, self.form())
            + self.footer()
            + self.maybe(0.2, self.notice())
        )
        body = (
            self.maybe(0.85, top)
            + self.wrapped("".join(columns))
            + self.maybe(0.8, bottom)
        )
        return f"<html><body>{self.wrapped(body)}</body></html>"

    def plain_page(self, content: str) -> str:
        """Build a page with explicit markup throughout, so even very short content is identifiable."""
        paragraphs = self.several(
            1, 3, lambda: f"<p>{self.sentence(ARTICLE_WORD, 1, 6)}</p>"
        )
        content = self.pick(
            content,
            f"<article>{self.maybe(0.8, self.headline())}{paragraphs}</article>",
        )
        top = f"<nav>{self.maybe(0.9, self.link_list(1, 2))}</nav>{self.maybe(0.6, self.advert())}"
        return f"{top}{content}<footer>{self.sentence(OTHER_WORD, 2, 30)}</footer>"

    def wrapped(self, inner_html: str) -> str:
        """Occasionally wrap the whole article in an element that looks like boilerplate."""
        class_names = "layout with-sidebar", "sidebar-left", "menu-closed"
        tag = self.pick(
            "form", "form", "nav", *(f'div class="{name}"' for name in class_names)
        )
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if self.chance(0.12)
            else inner_html
        )

    def article(self) -> str:
        use_nonstandard_markup = self.style != "flat" and self.chance(0.25)
        tag = self.pick("div", "div", "br", "boxed") if use_nonstandard_markup else "p"
        body = self.paragraph(tag)
        for _ in range(self.pick(0, 0, 1, 2, 4, 6, 10)):
            body += self.maybe(
                0.15, self.heading(self.pick("h2", "h3"))
            ) + self.paragraph(tag)
            items = self.several(2, 5, lambda: self.block("li", ARTICLE_WORD, 1, 15))
            body += self.maybe(0.08, f"<ul>{items}</ul>")
            body += self.maybe(0.05, self.block("blockquote", ARTICLE_WORD, 3, 40))
            body += self.maybe(0.05, self.paragraph("boxed")) + self.maybe(
                0.04, self.table()
            )
            body += self.maybe(0.06, self.advert()) + self.maybe(0.1, self.inset())
        if self.style != "flat" and self.chance(0.3):
            heading_tag = self.pick("h1", "h2", "h2", "h2", "h3")
            sections = self.several(1, 3, lambda: self.section(heading_tag))
            body = (
                self.pick(body, f"<div>{body}</div>", self.section(heading_tag))
                + sections
            )
        if self.chance(0.3):
            body = self.part("div", "entry-content", body)
        related_links = self.block("h3", OTHER_WORD, 1, 3) + self.link_list(3, 9)
        body += self.maybe(0.15, self.link_row()) + self.maybe(0.1, related_links)
        if self.style in MARKUP_STYLES[:2]:
            body += self.maybe(
                0.15, f'<section id="comments">{self.comments()}</section>'
            )
        table_of_contents = self.maybe(0.1, f"<nav>{self.link_list(1, 5)}</nav>")
        return self.maybe(0.75, self.headline()) + table_of_contents + body

    def headline(self) -> str:
        headline = self.heading(self.pick("h1", "h1", "h1", "h2"), 14)
        if self.style in MARKUP_STYLES[:2] and self.chance(0.25):
            byline = self.maybe(0.8, self.block("p", OTHER_WORD, 2, 8))
            return f"<header>{headline}{byline}</header>"
        return headline

    def heading(self, tag: str, max_words: int = 8) -> str:
        words = self.words(ARTICLE_WORD, 1, max_words)
        inner_html = self.pick(words, words, words, f'<a href="/">{words}</a>')
        return f"<{tag}>{inner_html}</{tag}>"

    def table(self) -> str:
        def make_row() -> str:
            return "<tr>" + self.several(
                2, 4, lambda: self.block("td", ARTICLE_WORD, 1, 4)
            )

        return f"<table>{self.several(1, 4, make_row)}</table>"

    def section(self, heading_tag: str) -> str:
        section_id = self.pick(
            "", "", "methods", "side-effects", "discussion", "related-work"
        )
        title = self.maybe(0.8, self.heading(heading_tag))
        text = self.several(1, 4, lambda: self.paragraph("p"))
        subsection = self.section("h4") if self.chance(0.15) else ""
        return f'<div id="{section_id}">{title}{text}{subsection}</div>'

    def inset(self) -> str:
        """Build boilerplate identifiable only by its markup, for semantic and named styles only."""
        aside = (
            f"<aside>{self.said(self.pick('div', 'p', 'p', 'h3', 'li'), 1, 90)}</aside>"
        )
        return self.maybe(
            self.style in MARKUP_STYLES[:2], self.pick(aside, self.form())
        )

    def paragraph(self, tag: str) -> str:
        text = self.sentence(
            ARTICLE_WORD, *self.pick((1, 4), (4, 30), (20, 70), (40, 200))
        )
        if self.chance(0.1):
            prefix = self.words(ARTICLE_WORD, 0, 3)
            link_text = self.words(ARTICLE_WORD, 4, 16)
            text = f'{prefix} <a href="/">{link_text}</a>.'
        elif self.chance(0.25):
            text = f'<a href="/">{self.words(ARTICLE_WORD, 1, 5)}</a> {text}'
        advert = f' <span class="advert">{self.sentence(OTHER_WORD, 1, 15)}</span>'
        text += self.maybe(0.02, advert)
        nonstandard_markup = {
            "br": f"{text}<br><br>",
            "boxed": f"<div><p>{text}</p></div>",
        }
        return nonstandard_markup.get(tag, f"<{tag}>{text}</{tag}>")

    def header(self) -> str:
        menu = self.link_list(1, 2) if self.chance(0.6) else self.link_row()
        tag = "h1" if self.style != "flat" and self.chance(0.4) else "div"
        site_name = self.pick(self.words(OTHER_WORD, 1, 7), self.link(1, 4))
        site_title = self.maybe(0.6, f"<{tag}>{site_name}</{tag}>")
        return self.part(
            "header", "header", site_title + self.part("nav", "menu", menu)
        )

    def footer(self) -> str:
        legal_text = self.said(
            "div" if self.style == "flat" else self.pick("div", "p"), 3, 25
        )
        return self.part(
            "footer", "footer", self.maybe(0.7, self.link_row()) + legal_text
        )

    def sidebar(self) -> str:
        about = self.maybe(0.5 * (self.style != "flat"), self.said("p", 8, 45))
        title = self.block("h3", OTHER_WORD, 1, 3)
        return self.part("aside", "sidebar", title + self.link_list(1, 8) + about)

    def teasers(self) -> str:
        def make_teaser() -> str:
            excerpt = self.said("div" if self.style == "flat" else "p", 5, 20)
            return self.part("div", "item", f"<h3>{self.link(3, 9)}</h3>{excerpt}")

        return self.part("section", "related", self.several(2, 4, make_teaser))

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.link(1, 2) if self.chance(0.5) else OTHER_WORD
            body = self.said(
                "div" if self.style == "flat" else "p", 2, self.pick(30, 60, 150)
            )
            inner_html = self.maybe(0.9, f"<div>{author} {OTHER_WORD}</div>") + body
            return self.part(self.pick("div", "div", "article"), "item", inner_html)

        title = self.block(self.pick("h2", "h3"), OTHER_WORD, 1, 3)
        if self.style in MARKUP_STYLES[:2] and self.chance(0.25):
            anonymous_comments = self.several(1, 9, lambda: self.said("p", 2, 120))
            return f'<div class="comments">{self.maybe(0.5, title)}{anonymous_comments}</div>'
        return title + self.several(1, 5, make_comment)

    def notice(self) -> str:
        text = f"<div>{self.sentence(OTHER_WORD, 8, 40)} {self.maybe(0.7, self.link(1, 3))}</div>"
        return self.part("div", "cookie-notice", text)

    def advert(self) -> str:
        if self.style in MARKUP_STYLES[:2] and self.chance(0.5):
            return f'<div class="ad">{self.sentence(OTHER_WORD, 2, 30)}</div>'
        return self.part("div", "ad", f"<div>{self.link(2, 12)}</div>")

    def form(self) -> str:
        return f"<form>{self.said('p', 3, 25)}<input></form>"

    def part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self.style == "flat":
            return inner_html
        # Even pages with good markup have components with no descriptive tag or class.
        if self.style == "anonymous" or (tag != "article" and self.chance(0.25)):
            return f"<div>{inner_html}</div>"
        tag = tag if self.style == "semantic" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def link_list(self, min_words: int, max_words: int) -> str:
        return (
            "<ul>"
            + self.several(2, 6, lambda: f"<li>{self.link(min_words, max_words)}</li>")
            + "</ul>"
        )

    def link_row(self) -> str:
        links = self.several(3, 7, lambda: f"{self.link(1, 2)} | ")
        return f"<div>{self.maybe(0.3, OTHER_WORD)} {links}</div>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(OTHER_WORD, min_words, max_words)}</a>'

    def block(self, tag: str, word: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.words(word, min_words, max_words)}</{tag}>"

    def said(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.sentence(OTHER_WORD, min_words, max_words)}</{tag}>"

    def sentence(self, word: str, min_words: int, max_words: int) -> str:
        return self.words(word, min_words, max_words) + self.maybe(0.9, ".")

    def words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self.random.randint(min_words, max_words))

    def several(self, min_count: int, max_count: int, make_html) -> str:
        return "".join(
            make_html() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *options):
        return self.random.choice(options)


def generate_labelled_blocks(seeds: range = range(5000)) -> list[tuple[Features, bool]]:
    """Generate one page per seed and return each block's features and main-content label."""
    blocks = (
        block
        for seed in seeds
        for block in extract_block_features(_PageGenerator(seed).page())
    )
    return [(features, text.startswith(ARTICLE_WORD)) for text, features in blocks]
