"""Tests for quality metrics against brute force, and for thresholds per language and source."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import frames, quantile_sketch, queries
from wardspan.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_thresholds,
    fit_thresholds,
    evaluate_quality,
    filter_by_quality,
    compute_quality_metrics,
)
from wardspan.operators.frames import small_frame
from wardspan.sources.scratch import materialize


def with_symbols(text: str) -> str:
    return text.replace(" ", "# ")


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    unique_words = [f"w{number}" for number in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aA é#<\n\n\r \t  ", k=60)) for _ in range(50)),
        *(" ".join(unique_words[:count]) for count in (49, 50)),
        *(" ".join(unique_words[:25] + ["x"] * count) for count in (25, 26)),
        generate_text(1, 60_000),
    ]
    actual = compute_quality_metrics(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    actual = actual.select(*COUNT_COLUMNS, "base_failed").collect()
    assert list(map(tuple, actual)) == list(map(brute_force.quality_counts, texts))


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_thresholds_adapt_to_source(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    # The low-quality texts are synthetic.
    rows = [
        *((n, generate_text(n, 80), "aa", "news") for n in range(300)),
        *((n, with_symbols(generate_text(n, 80)), "aa", None) for n in range(300, 360)),
        (1000, with_symbols(generate_text(1, 80)), "aa", "news"),
        (1001, generate_text(2, 80).upper(), "aa", "news"),
        (1002, with_symbols(generate_text(3, 80)), "aa", "rare source"),
        (1003, " ".join(word * 5 for word in generate_text(4, 80).split()), None, None),
        (1004, generate_text(5, 80), "rare language", "news"),
    ]
    rejected = (
        evaluate_quality(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    expected = {
        1000: ["symbols"],
        1001: ["capitals"],
        1002: ["symbols"],
        1003: ["word_length"],
    }
    assert dict(rejected.collect()) == expected


def test_small_edge_case_corpus_falls_back_to_base_rule(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 60)),
        (20, generate_text(1, 60)),
        (None, generate_text(2, 60)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "kept", lit("mine")
    )
    assert sum(row.kept for row in evaluate_quality(docs).collect()) == 3
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    actual = [
        (row.doc_id, row.kept)
        for row in collect_and_check_passthrough(filtered.orderBy("doc_id"))
    ]
    assert actual == [(None, "mine"), (20, "mine"), (20, "mine")]


def test_many_exact_and_near_duplicates_cause_no_rejections(spark):
    duplicates = [
        (n, f"{generate_text(1, 600)} {n * (n % 2)}") for n in range(100, 800)
    ]
    docs = documents(
        spark, [*duplicates, *((n, generate_text(n, 100 + 3 * n)) for n in range(60))]
    )
    assert filter_by_quality(docs).count() == 760


def test_same_text_can_pass_in_one_source_and_fail_in_another(spark):
    rows = [(n, generate_text(n, 60 + n), "aa", "news") for n in range(60)]
    rows += [
        (n, with_symbols(generate_text(n, 60 + n)), "aa", "code") for n in range(60)
    ]
    filtered = filter_by_quality(documents(spark, [*rows, (*rows[-1][:3], "news")]))
    assert sorted(map(tuple, filtered.collect())) == sorted(rows)


def test_merged_sketch_bounds_contain_exact_quantiles(spark):
    values = np.random.default_rng(1).lognormal(0, 4, 3000)
    values_df = small_frame(
        spark, enumerate([*values, 0.0, None]), "place int, value double"
    )
    keyed_df = values_df.selectExpr("0 AS whole", "place % 7 AS part", "value")
    sketches = quantile_sketch.build_sketch(keyed_df, ["whole", "part"], col("value"))
    probabilities = {"first": 0.001, "lower": 0.25, "last": 1.0}
    merged = quantile_sketch.merge(sketches, ["whole"])
    bounds = quantile_sketch.quantile_bounds(merged, ["whole"], probabilities).first()
    assert bounds["count"] == 3000
    for name, probability in probabilities.items():
        lower, upper = bounds[name]
        assert (
            lower
            <= np.quantile(values, probability, method="inverted_cdf")
            <= upper
            < 1.0051 * lower
        )


def reference_signal_ratios(text: str) -> tuple:
    """Return the numerators and denominators of the default quality signals."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeats, _ = (
        brute_force.quality_counts(text)
    )
    n_lines = sum(bool(brute_force.words(line)) for line in text.split("\n"))
    counts = (
        word_chars,
        n_symbols,
        len(re.findall("[A-Z]", text)),
        n_dup_lines,
        n_repeats,
    )
    return counts, (n_words, n_words, word_chars, n_lines, n_words)


def test_verdicts_match_exact_quantiles_outside_sketch_error_margin(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.1" / "documents.parquet").to_pylist()
    verdicts = queries.quality_verdicts(spark, data_dir / "sf0.1").collect()
    verdict_by_id = {row.doc_id: row for row in verdicts}
    docs = [row for row in docs if not verdict_by_id[row["doc_id"]].base_failed]
    doc_ratios = [(row, reference_signal_ratios(row["text"])) for row in docs]
    groups = defaultdict(set)
    for row, ratios in doc_ratios:
        for level in range(3):
            labels = row["lang"], row["source"]
            groups[labels[:level]].add((labels, row["text"], ratios))
    quartiles, steps = {}, np.array([1, 1, 1, 1, 6])
    for group, members in groups.items():
        counts, denominators = np.array([ratios for *_, ratios in members]).swapaxes(
            0, 1
        )
        values = np.maximum(counts, steps) / denominators
        if len(members) >= 50:
            quartiles[group] = np.quantile(
                values, [0.25, 0.75], axis=0, method="inverted_cdf"
            )

    n_borderline = 0
    for row, ratios in doc_ratios:
        fallback_order = (row["lang"], row["source"]), (row["lang"],), ()
        q1, q3 = next(
            quartiles[group] for group in fallback_order if group in quartiles
        )
        margin = 4 * np.maximum(q3 - q1, np.sqrt(steps * q3 / ratios[1]))
        values = np.divide(*ratios)
        excess = np.maximum(values - q3, (q1 - values) * [1, 0, 0, 0, 0]) - margin
        # A threshold combines nine quartile terms, each with up to 0.5% error that only widens it.
        if (excess <= 0).all() or (excess > 0.045 * q3).any():
            assert verdict_by_id[row["doc_id"]].kept == (excess <= 0).all()
        else:
            n_borderline += 1
    assert n_borderline < len(doc_ratios) / 100
    assert not any(row.kept for row in verdict_by_id.values() if row.base_failed)
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    eligible_labels = [
        row for row in labels if not verdict_by_id[row["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [
                verdict_by_id[row["doc_id"]].kept == row["quality"]
                for row in eligible_labels
            ]
        )
        > 0.98
    )


def test_thresholds_vary_by_group_and_are_independent_of_partitioning(spark, data_dir):
    metrics = materialize(
        compute_quality_metrics(
            queries.read_table(spark, data_dir / "sf0.1", "documents")
        )
    )
    first_run, second_run = (
        dict(fit_thresholds(metrics.repartition(n)).collect()) for n in (2, 7)
    )
    assert first_run == second_run
    for signal_index in range(5):
        assert (
            len({thresholds[signal_index].high for thresholds in first_run.values()})
            >= 10
        )


def test_saved_thresholds_apply_to_new_batch(spark, tmp_path):
    training_docs = documents(spark, [(n, generate_text(n, 60 + n)) for n in range(60)])
    fit_thresholds(compute_quality_metrics(training_docs)).write.parquet(
        str(tmp_path / "limits")
    )
    batch_metrics = compute_quality_metrics(
        documents(
            spark,
            enumerate([generate_text(70, 70), with_symbols(generate_text(71, 70))]),
        )
    )
    verdicts = apply_thresholds(
        batch_metrics, spark.read.parquet(str(tmp_path / "limits"))
    )
    assert dict(verdicts.select("doc_id", "kept").collect()) == {0: True, 1: False}


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
