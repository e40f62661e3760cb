"""Test line deduplication against a brute-force reference and passage deduplication on synthetic text."""

import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import frames, queries
from wardspan.llm.substring_dedup import DedupRules, remove_duplicate_spans

LINE_DEDUP_RULES = DedupRules(passage_words=None)


def without(text: str, spans: list) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def reference_deduplicate(texts: dict[int, str]) -> dict[int, list[str]]:
    """Deduplicate spans sequentially under the default rules and return each document's remaining words."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, spans, offset = brute_force.words(brute_force.lower(text)), set(), 0
        for line in text.split("\n"):
            spans.add((offset, offset := offset + len(brute_force.words(line))))
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) >> 32 for word in words]
        for window_start in range(len(words) - 49):
            window_hashes = hashes[window_start : window_start + 50]
            start = window_start + window_hashes.index(min(window_hashes)) % 10
            spans.add((start, start + 41))
        removed_indices = set()
        for start, end in sorted(spans):
            if (dedup_key := " ".join(words[start:end])) in seen:
                removed_indices.update(range(start, end))
            seen.add(dedup_key)
        indexed_words = enumerate(brute_force.words(text))
        remaining_words[doc_id] = [
            word for index, word in indexed_words if index not in removed_indices
        ]
    return remaining_words


def test_job_matches_reference_and_leaves_no_duplicate_lines(spark, data_dir):
    table = pq.read_table(
        data_dir / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    texts = dict(zip(*table.to_pydict().values()))
    actual = queries.deduplicated_texts(spark, str(data_dir / "sf0.01")).collect()
    assert {
        row.doc_id: brute_force.words(row.text) for row in actual
    } == reference_deduplicate(texts)
    intact_lines = []
    for row in actual:
        assert row.text == without(texts[row.doc_id], row.removed_spans)
        for line in re.finditer(r"\S.*", texts[row.doc_id]):
            if all(
                end <= line.start() or line.end() <= start
                for start, end in row.removed_spans
            ):
                intact_lines.append(line[0])
    assert len(actual) == len(texts) and len(set(intact_lines)) == len(intact_lines)


def test_line_dedup_keeps_only_first_occurrence(spark):
    rng = random.Random(5)
    lines = [generate_text(seed, 1 + seed % 4, "bb") for seed in range(60)]
    lines += [f"  {brute_force.lower(line)}\r" for line in lines[:20]] + [""]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 8)))
        for doc_id in rng.sample(range(-50, 50), 40)
    }
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        expected[doc_id] = []
        for line in text.split("\n"):
            if (
                dedup_key := tuple(brute_force.words(brute_force.lower(line)))
            ) not in seen:
                seen.add(dedup_key)
                expected[doc_id] += line.split()
    actual = remove_duplicate_spans(
        documents(spark, texts.items()), LINE_DEDUP_RULES
    ).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected
    for row in actual:
        assert row.text == without(texts[row.doc_id], row.removed_spans)
        assert row.n_removed_chars == len(texts[row.doc_id]) - len(row.text)


def test_passage_dedup_ignores_line_breaks_and_preserves_unique_text(spark):
    texts = {}
    for seed in range(30):
        passage_words = generate_text(seed, 50 + seed, "cc").split()
        for doc_id, separator in ((seed, "\n"), (100 + seed, " ")):
            passage = separator.join(
                [" ".join(passage_words[:20]), " ".join(passage_words[20:])]
            )
            texts[doc_id] = (
                f"{generate_text(1000 + doc_id, 33)} {passage} {generate_text(2000 + doc_id, 20)}"
            )
    short_quote = generate_text(7, 40, "bb", line_words=40)
    texts |= {
        n: f"A common heading\n{generate_text(n, 100)} {short_quote}"
        for n in (200, 201)
    }
    texts |= {
        300: generate_text(300, 60_000),
        301: f"Start\n{generate_text(300, 120)}\nEnd",
    }
    actual = {
        row.doc_id: row
        for row in remove_duplicate_spans(documents(spark, texts.items())).collect()
    }
    for doc_id in (*range(30), 200, 300):
        assert (actual[doc_id].text, actual[doc_id].removed_spans) == (
            texts[doc_id],
            [],
        )
    for seed in range(30):
        ((start, end),) = actual[100 + seed].removed_spans
        removed_words = texts[100 + seed][start:end].split()
        assert len(removed_words) >= max(41, 32 + seed) and not any(
            map(str.isascii, removed_words)
        )
    assert actual[201].text == texts[201].removeprefix("A common heading\n")
    assert actual[301].text == "Start\nEnd"


def test_paragraph_dedup_handles_tied_and_null_ranks(spark):
    rows = [
        (1, "a b\nc", "x", None),
        (3, "A b c\n\nd", "x", "5"),
        (2, "a\nb c\n \ne", "x", "5"),
    ]
    rules = DedupRules("paragraph", passage_words=None)
    result_df = remove_duplicate_spans(documents(spark, rows), rules, col("source"))
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "a\nb c\n \ne",
        3: "d",
    }


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "same"),
        (8, "same"),
        (None, "same\nown"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "removed_spans", lit(1)
    )
    actual = [
        (row.doc_id, row.text)
        for row in collect_and_check_passthrough(
            remove_duplicate_spans(docs, LINE_DEDUP_RULES)
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        [*rows[:-2], (None, "own"), (None, None)], key=repr
    )


def test_handles_null_text_and_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [(1, None)])).first().text is None
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_most_documents_without_findings_bypass_join(spark):
    docs = spark.range(5000).toDF("doc_id")
    candidates_df, passthrough_df = frames.split_by_findings(
        docs, docs.filter("doc_id % 50 = 0")
    )
    assert passthrough_df.filter("doc_id % 50 = 0").isEmpty()
    assert candidates_df.count() == 5000 - passthrough_df.count() < 250
