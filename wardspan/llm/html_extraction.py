"""Extract the main text of web pages by classifying each text block with a decision tree."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardspan.llm.decision_tree import Tree, classify, fit_tree
from wardspan.llm.html_examples import generate_labelled_blocks
from wardspan.llm.html_features import Features, extract_block_features
from wardspan.llm.text import PackedTexts, map_texts, to_utf8_bytes


def train_block_classifier(
    labelled_blocks: Sequence[tuple[Features, bool]] | None = None,
    max_depth: int = 16,
    min_leaf: int = 5,
    leaf_cost: float = 2.0,
) -> Tree:
    """Fit a decision tree to a small training set of ``(features, is_main_text)`` pairs.

    Defaults to the built-in examples. Use ``extract_block_features`` to generate rows to label.
    """
    examples = (
        generate_labelled_blocks() if labelled_blocks is None else labelled_blocks
    )
    feature_matrix = np.array([features for features, _ in examples], float)
    labels = np.array([label for _, label in examples], bool)
    return fit_tree(feature_matrix, labels, max_depth, min_leaf, leaf_cost)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is
    parsed much as in a browser, with no limit on page length or nesting depth. Null pages and pages
    without an article yield an empty string. Duplicate rows are preserved, and empty input returns
    no rows. Does not shuffle.
    """
    tree = train_block_classifier() if tree is None else tree

    def extract_page_text(html: bytes) -> str:
        blocks = extract_block_features(html.decode(errors="replace"))
        return "\n\n".join(
            text for text, features in blocks if classify(tree, features)
        )

    def extract_batch(texts: PackedTexts) -> pa.Array:
        return pa.array(map(extract_page_text, texts.each()), pa.string())

    return pages.withColumn(
        "text", map_texts(extract_batch, "string", to_utf8_bytes("html"))
    )
