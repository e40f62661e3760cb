"""Tests for the sparse, tiled audit against dense sums over all sources and vocabulary terms."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import frames, source_divergence
from wardspan.llm.source_divergence import audit_sources, term_counts


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", brute_force.lower(text))


def reference_divergence_audit(
    rows: list[tuple], min_documents: int, weight: int = 1
) -> list[tuple]:
    docs = [
        (tokenize(text), lang or "", source or "") for _, text, lang, source in rows
    ]
    result = []
    for lang, source in {row[1:] for row in docs}:
        lang_docs = [row for row in docs if row[1] == lang]
        doc_freqs = Counter(term for terms, *_ in lang_docs for term in set(terms))
        vocabulary = [
            term for term, count in doc_freqs.items() if count >= min_documents
        ]

        def count_terms(*sources: str) -> list[int]:
            term_freqs = Counter(
                term
                for terms, _, name in lang_docs
                if name in sources
                for term in terms
            )
            return [weight * term_freqs[term] for term in vocabulary]

        def smoothed_freqs(*sources: str) -> list[int]:
            total = sum(count_terms(*sources)) + 2 * len(vocabulary)
            return [1 + 10**9 * (count + 2) // total for count in count_terms(*sources)]

        sources = {row[2] for row in lang_docs}
        scores_by_part = {
            "pair": {
                other: sum(
                    (p - q) ** 2 // (p + q)
                    for p, q in zip(smoothed_freqs(source), smoothed_freqs(other))
                )
                for other in sources - {source}
            },
            "term": {
                term: (p - q) ** 2 // (p + q)
                for term, count, p, q in zip(
                    vocabulary,
                    count_terms(source),
                    smoothed_freqs(source),
                    smoothed_freqs(*sources),
                )
                if count and p > q
            },
        }
        for part, scores in scores_by_part.items():
            ranked = sorted(
                scores.items(), key=lambda item: (-item[1], item[0].encode())
            )
            reported = ranked[:10] if part == "term" else ranked
            result += [
                (lang, source, part, *item, rank)
                for rank, item in enumerate(reported, 1)
            ]
    return sorted(result)


ROWS = [
    *((n, generate_text(n, 5 + n % 60), "aa", f"site {n % 7 % 5}") for n in range(120)),
    *(
        (n, generate_text(n, 40, "cc"), ["", None][n % 2], [None, "", "é", "z"][n % 4])
        for n in range(40)
    ),
    *((None, text, "aa", "odd") for text in EDGE_CASE_TEXTS),
    *[(1, "Tied É ～ 🙂 z9z_Z", "aa", "ties")] * 10,
    (2, None, "aa", "no terms"),
    (3, generate_text(3, 40_000), "aa", "site 0"),
    *[
        (4, "too few", "rare", "one"),
        (5, "too few", "rare", "other"),
        (6, "text", "alone", "one"),
    ],
]


@pytest.mark.parametrize("tiled", [False, True])
def test_audit_matches_dense_reference(spark, monkeypatch, tiled):
    if tiled:
        for name, size in {
            "TILE_SOURCES": 3,
            "TILE_TERMS": 20,
            "BUFFERED_COUNTS": 100,
        }.items():
            monkeypatch.setattr(source_divergence, name, size)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    actual = audit_sources(with_conflicting_columns(documents(spark, ROWS))).collect()
    assert sorted(map(tuple, actual)) == reference_divergence_audit(ROWS, 10)
    assert ("rare", "one", "pair", "other", 0, 1) in actual


def test_relative_frequencies_stay_exact_for_trillions_of_words(spark, monkeypatch):
    def scaled_term_counts(docs):
        return term_counts(docs).withColumn("count", col("count") * 10**12)

    monkeypatch.setattr(source_divergence, "term_counts", scaled_term_counts)
    actual = audit_sources(documents(spark, ROWS[:30]), min_documents=2).collect()
    assert sorted(map(tuple, actual)) == reference_divergence_audit(
        ROWS[:30], 2, weight=10**12
    )


def test_counts_term_and_document_frequencies_separately(spark):
    actual = term_counts(
        documents(spark, [(1, "Ab ab1Éa", "x", "s"), (2, "aB", "x", "s")])
    )
    assert sorted(actual.select("term", "count", "documents").collect()) == [
        ("", 0, 2),
        ("ab", 3, 2),
        ("Éa", 1, 1),
    ]


def test_empty_table(spark):
    assert audit_sources(documents(spark, [])).collect() == []
