"""Tests for main-text extraction on synthetic pages outside the classifier's training set."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    collect_and_check_passthrough,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import queries
from wardspan.llm.decision_tree import Split, classify, fit_tree
from wardspan.llm.html_examples import generate_labelled_blocks
from wardspan.llm.html_extraction import extract_main_text, train_block_classifier
from wardspan.llm.html_features import (
    MARKUP_FEATURES,
    NEIGHBOUR_FEATURES,
    extract_block_features,
)
from wardspan.operators.frames import small_frame

FIRST, SECOND, THIRD, ASIDE = (
    generate_text(n, n, line_words=n) for n in (60, 45, 30, 25)
)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>The headline</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p><h2>Later</h2><p>{THIRD}</p>"
)
ARTICLE_BLOCKS = ["The headline", FIRST, "Yes.", SECOND, "Later", THIRD]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f'<div class="ad">{ASIDE}</div></article><section id="comments"><article><p>{FIRST} {FIRST}'
    f" {FIRST}</article></section></main><aside><p>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "named": f'<div id="cookieNotice">{ASIDE}</div><div class="top-menu">{MENU_HTML}</div>'
    f'<div class="layout with-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>'
    f'{ASIDE}</div></div><div class="comment-list"><p>{SECOND}</div>',
    "anonymous": f'<div class="x1">{ASIDE}</div><div>{MENU_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div>'
    f"<h3>Replies</h3><div><b>Ann</b><p>{FIRST}</div><div><b>Bo</b><p>{ASIDE}</div></div>"
    "<div>All of this is ours</div>",
    "table": f"<table><tr><td colspan=2>The site<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{ASIDE}</table>",
    "one form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><footer>{ASIDE}</footer></form>",
    "flat": f'{MENU_HTML}{ARTICLE_HTML}<div><a href="/a">Imprint</a> | <a href="/b">Privacy</a></div>',
    "bare": ARTICLE_HTML,
    "misleading name": f'<article class="has-comments">{ARTICLE_HTML}</article><div class="comments">'
    + f"<p>{FIRST}" * 9,
    "unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article><form><p>{ASIDE}<input></form>",
    "article header": f"{MENU_HTML}<article><header><h1>The headline</h1><p>By someone</header><section>"
    f"<p>{FIRST}<p>Yes.<p>{SECOND}</section><section><h2>Later</h2><p>{THIRD}</section></article>"
    f"<div><p>{ASIDE}</div>",
    "anonymous sections": f"<div>{MENU_HTML}</div><div><h1>The headline</h1><div><p>{FIRST}<p>Yes.<p>"
    f"{SECOND}</div><div><h2>Later</h2><p>{THIRD}</div></div><div><p>{ASIDE}</div>",
}
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
BODY_BLOCKS = [FIRST, SECOND]
LINK_TEXT = "the whole report of the committee on these matters"
ARTICLE_CASES = {
    **{
        f"no headline in {tag}": (f"<{tag}>{BODY}</{tag.split()[0]}>", BODY_BLOCKS)
        for tag in (
            'article class="post has-comments"',
            'div class="layout with-sidebar"',
            "form",
        )
    },
    **{
        f"section {name}": (
            f'<article><h1>Trial</h1>{BODY}<section id="{name}"><h2>More</h2><p>{THIRD}</article>',
            ["Trial", *BODY_BLOCKS, "More", THIRD],
        )
        for name in ("side-effects", "discussion", "social-history")
    },
    "linked headline": (
        f'<article><h1><a href="/story">The headline</a></h1>{BODY}</article>',
        ["The headline", *BODY_BLOCKS],
    ),
    "a sentence that is mostly a link": (
        f'<article><h1>News</h1>{BODY}<p>See <a href="/r">{LINK_TEXT}</a>.<p>{THIRD}</article>',
        ["News", *BODY_BLOCKS, f"See {LINK_TEXT}.", THIRD],
    ),
    "plain text": (FIRST, [FIRST]),
    "contents and linked subheadings": (
        f'<main><h1>Guide</h1><nav>{MENU_HTML}</nav>{BODY}<h2><a href="#next">Next</a></h2>'
        f"<p>{THIRD}</main>",
        ["Guide", *BODY_BLOCKS, "Next", THIRD],
    ),
    "nested sections, code and a table": (
        f"<main><h1>Guide</h1><section>{BODY}<section><h3>Use</h3><div><pre>make all</pre></div>"
        f"</section></section><table><tr><th>Key<th>Value<tr><td>a<td>1</table><p>{THIRD}</main>",
        ["Guide", *BODY_BLOCKS, "Use", "make all", "Key", "Value", "a", "1", THIRD],
    ),
    "inline adverts": (
        f'<article><h1>News</h1><p>{FIRST} <span class="advert">Buy this now!</span> {THIRD}</p>'
        f'<span class="advert">{ASIDE}</span><p>{SECOND}</article>',
        ["News", f"{FIRST} {THIRD}", SECOND],
    ),
    "form and comments within": (
        f'<article><h1>News</h1>{BODY}<form><p>{ASIDE}</form><section id="comments"><h2>Comments'
        f"</h2><p>{THIRD}</section></article>",
        ["News", *BODY_BLOCKS],
    ),
}


@pytest.fixture(scope="module")
def seen():
    return generate_labelled_blocks()


@pytest.fixture(scope="module")
def tree(seen):
    return train_block_classifier(seen)


def texts(page: str, tree=True) -> list[str]:
    return [
        text
        for text, features in extract_block_features(page)
        if classify(tree, features)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_blocks(tree, layout):
    page = f"<html><head><title>Title</title></head><body>{LAYOUTS[layout]}"
    assert texts(page, tree) == ARTICLE_BLOCKS


@pytest.mark.parametrize("framed", [False, True])
@pytest.mark.parametrize("case", ARTICLE_CASES)
def test_text_and_link_features_override_misleading_markup(tree, case, framed):
    article, expected = ARTICLE_CASES[case]
    page = (
        f"<body><nav>{MENU_HTML}</nav>{article}<footer>{ASIDE}</footer>"
        if framed
        else article
    )
    assert texts(page, tree) == expected


def test_held_out_accuracy(tree):
    held_out = generate_labelled_blocks(range(5000, 5200))
    assert (
        np.mean([classify(tree, features) == label for features, label in held_out])
        > 0.98
    )


def test_neighbour_features_reduce_error_without_markup_features(seen):
    held_out = generate_labelled_blocks(range(5000, 5200))

    def error_rate_without(*ablated_features: str) -> float:
        zeroed = dict.fromkeys(ablated_features, 0)
        tree = train_block_classifier(
            [(row._replace(**zeroed), label) for row, label in seen]
        )
        return np.mean([classify(tree, row) != label for row, label in held_out])

    assert error_rate_without(*MARKUP_FEATURES) < 0.4 * error_rate_without(
        *MARKUP_FEATURES, *NEIGHBOUR_FEATURES
    )


def test_sample_page_text_matches_article_element(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", re.sub("</?b>", "", inner_html).replace("<br>", " ")
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist()
    actual = (
        queries.page_texts(spark, str(data_dir / "sf0.1")).orderBy("page_id").collect()
    )
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"])) for row in pages
    ]
    assert list(map(tuple, actual)) == sorted((*row, len(row[2])) for row in expected)


def test_block_extraction_decodes_entities_and_strips_markup():
    page = (
        '<style>p{}</style><script>var t="</p>";</script><!-- no --><![odd[ no ]]>'
        "<p title='a>b'> A &amp;lt; <b>b</b>old&nbsp;&#233;\n\t&copy;<br>line<p hidden>no</p>"
        "<div>1 < 2<br><br>next<button><div>no</div></button> on</div></span></div><p>open"
    )
    assert texts(page) == ["A &lt; bold é © line", "1 < 2", "next on", "open"]


def test_neighbour_features():
    _, (_, middle), _ = extract_block_features(
        '<p>a b c<p>dd <a href="/">ee</a><p><a href="/">f</a>'
    )
    assert middle[:6] == (2, 0.5, 3, 0.0, 1, 1.0)


def test_fit_tree_selects_lowest_impurity_split():
    features = np.array([[5, 1], [6, 2], [5, 4], [6, 8.0]])
    labels = np.arange(4) >= 2
    assert fit_tree(features, labels, 3, 1) == Split(1, 3.0, False, True)
    assert fit_tree(features[:, :1], labels, 3, 1) is True
    assert train_block_classifier([]) is True


def test_edge_case_rows(spark, tree):
    nested_page = "<div>" * 5000 + f"<article>{f'<p>{FIRST}' * 3000}"
    expected_by_html = {
        None: "",
        "": "",
        "<nav>Only a menu": "",
        nested_page: "\n\n".join([FIRST] * 3000),
    }
    records = [(None, page) for page in [*expected_by_html, nested_page]]
    pages = small_frame(spark, records, "page_id long, html string")
    pages = with_conflicting_columns(pages).withColumn("text", lit(1))
    actual = collect_and_check_passthrough(extract_main_text(pages, tree))
    assert len(actual) == 5 and all(
        row.text == expected_by_html[row.html] for row in actual
    )
    assert extract_main_text(pages.limit(0), tree).collect() == []
