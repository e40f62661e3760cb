"""Tests for the license scan against brute-force matching of every template at every position."""

import math
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    edited,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from wardspan.llm import queries
from wardspan.llm.license_templates import TEMPLATES
from wardspan.llm.licenses import (
    BAND_ROWS,
    MAX_SPAN_RATIO,
    LicenseIndex,
    required_band_count,
    scan_licenses,
)

NOTICES = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


@cache
def pairs_of(text: str | None) -> list[tuple]:
    return brute_force.ngrams(brute_force.alphanumeric_words(text), 2)


def find_matching_spans(text: str | None, template: str) -> list[tuple]:
    """Return the score, containment and first and last bigram index of each matching span."""
    bigrams = pairs_of(text)
    template_bigrams = set(pairs_of(template))
    matches = []
    required = {
        bigram
        for phrase in re.findall("{(.*?)}", template)
        for bigram in pairs_of(phrase)
    }
    for first in (
        position
        for position, bigram in enumerate(bigrams)
        if bigram in template_bigrams
    ):
        window = bigrams[
            first : first + math.ceil(MAX_SPAN_RATIO * len(pairs_of(template)))
        ]
        shared = template_bigrams & set(window)
        if required <= shared and 5 * len(shared) >= 4 * len(template_bigrams):
            last = first + max(map(window.index, shared))
            matches.append(
                (
                    2 * len(shared) - len(template_bigrams),
                    len(shared) / len(template_bigrams),
                    first,
                    last,
                )
            )
    return matches


def best_containment(text: str, template: str) -> float:
    return max(
        (containment for _, containment, *_ in find_matching_spans(text, template)),
        default=0,
    )


def reference_license_matches(text: str | None) -> list[tuple[str, float]]:
    candidates = sorted(
        (-score, -containment, last - first, first, name)
        for name, template in NOTICES
        for score, containment, first, last in find_matching_spans(text, template)
    )
    covered, selected = set(), []
    for _, neg_containment, length, first, name in candidates:
        if covered.isdisjoint(span := range(first, first + length + 1)):
            covered.update(span)
            selected.append((first, name, -neg_containment))
    return [match[1:] for match in sorted(selected)]


def test_job_matches_brute_force_on_sample_table(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    actual = {
        row.doc_id: [
            (match.license, match.containment) for match in row.license_matches
        ]
        for row in queries.document_licenses(spark, str(data_dir / "sf0.01")).collect()
    }
    assert any(actual.values())
    assert actual == {
        row["doc_id"]: reference_license_matches(row["text"]) for row in docs
    }


BSD_TWO_CLAUSE_TEXT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
# The copyright holder is fictional.
BSD_THIRD_CLAUSE = """3. Neither the name of the Example Widget Company nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("licensed under the GNU General Public License, version 1", ["GPL-1.0"]),
        ("licensed under the GNU General Public License, version 7", []),
        (
            "licensed under the GNU Lesser General Public License, version 2",
            ["LGPL-2.0"],
        ),
        (
            "licensed under the GNU Lesser General Public License, version 2.1",
            ["LGPL-2.1"],
        ),
        ("Licensed under the Apache License, Version 3.0", []),
        (BSD_TWO_CLAUSE_TEXT, ["BSD-2-Clause"]),
        (f"{BSD_TWO_CLAUSE_TEXT}\n{BSD_THIRD_CLAUSE}", ["BSD-3-Clause"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("Text is available under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic",
            ["CC-BY-NC-ND-2.5"],
        ),
    ],
)
def test_distinguishes_similar_licenses(notice, expected):
    (matches,) = (
        LicenseIndex()
        .scan(make_texts(f"{generate_text(1, 30)} {notice} {generate_text(2, 9)}"))
        .to_pylist()
    )
    assert [match["license"] for match in matches] == expected


def test_each_template_matches_only_its_own_license():
    notices = (text.upper() for _, text in NOTICES)
    texts = [
        f"{generate_text(n, n)} {notice} {generate_text(n, n % 3)}"
        for n, notice in enumerate(notices)
    ]
    results = LicenseIndex().scan(make_texts(*texts)).to_pylist()
    actual = [
        [(match["license"], match["containment"]) for match in matches]
        for matches in results
    ]
    assert actual == [[(name, 1.0)] for name, _ in NOTICES]


def test_lsh_banding_has_no_false_negatives_on_edited_notices():
    rng, outcomes = random.Random(4), set()
    for name, notice in NOTICES:
        texts = [
            f"{generate_text(seed, rng.randrange(40))} {edited(notice, seed % 4, seed)} {generate_text(seed, 9)}"
            for seed in range(24)
        ]
        results = LicenseIndex({name: [notice]}).scan(make_texts(*texts)).to_pylist()
        for text, matches in zip(texts, results):
            containment = best_containment(text, notice)
            assert [match["containment"] for match in matches] == [containment] * (
                containment >= 0.8
            )
            outcomes.add((containment >= 0.8) + (containment == 1))
    assert outcomes == {0, 1, 2}


@pytest.mark.parametrize("similarity", [0.2, 0.5])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    n_bands = required_band_count(similarity, 1e-4)
    band_miss_rate = 1 - similarity**BAND_ROWS
    assert band_miss_rate**n_bands <= 1e-4 < band_miss_rate ** (n_bands - 1)


def test_edge_case_rows_and_match_offsets(spark):
    two_license_text = f"{generate_text(1, 60_000, 'cc')} 🙂 All rights\nreserved; released under the MIT license"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "All rights"),
        (11, "reserved"),
        (None, two_license_text),
        (None, two_license_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "licenses", lit(0)
    )
    actual = collect_and_check_passthrough(scan_licenses(docs))
    assert len(actual) == len(rows)
    for row in actual:
        matched_texts = [
            row.text[match.start : match.end] for match in row.license_matches
        ]
        if row.text == two_license_text:
            assert matched_texts == [
                "All rights\nreserved",
                "released under the MIT license",
            ]
            assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
        else:
            assert matched_texts == row.licenses == []


def test_breaks_ties_by_name_and_rejects_single_word_templates():
    index = LicenseIndex({"b": ["free to use"], "a": ["free to use"]})
    assert [
        match["license"] for match in index.scan(make_texts("Free to use"))[0].as_py()
    ] == ["a"]
    with pytest.raises(ValueError, match="fewer than 2 words"):
        LicenseIndex({"a": ["free"]})


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
