"""Tests for benchmark overlap detection and for document-level and span-level decontamination."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import decontamination, queries
from wardspan.llm.decontamination import (
    CHUNK_WORDS,
    compute_benchmark_overlap,
    drop_contaminated,
    probe_windows,
    remove_benchmark_spans,
)
from wardspan.operators.frames import small_frame
from wardspan.sources.scratch import materialize

QUESTION = generate_text(1, 30, "bb")
THIRTEEN = generate_text(2, 13, "bb")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION),
    (2, THIRTEEN),
    (3, "Short, Émigré item"),
    (4, ""),
    (5, None),
    (6, "?!"),
    (None, "nameless"),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        small_frame(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_overlap_matches_brute_force(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(decontamination, "HASHES_PER_SCAN", 8)
        monkeypatch.setattr(
            decontamination, "_hash", lambda words: xxhash64(words) % 40
        )
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        " ".join(words[:12]),
        "-".join(words[3:16]) + " gap " + "_".join(words[10:]),
        f"{THIRTEEN} {THIRTEEN} nameless",
        "a SHORT Émigré ITEM but no short émigré item",
        *(f"{generate_text(n, CHUNK_WORDS - n)} {THIRTEEN}" for n in (0, 1, 12, 13)),
        *(f"{THIRTEEN} {generate_text(n, n)}" for n in (247, 248)),
        f"{generate_text(5, 50_000)} {QUESTION}",
    ]
    rows = [*enumerate(texts), (7, THIRTEEN), (None, QUESTION)]
    docs = with_conflicting_columns(documents(spark, rows + rows[7:9]))
    overlap_df = compute_benchmark_overlap(docs, items(spark))
    assert "Python" not in overlap_df._jdf.queryExecution().executedPlan().toString()

    windows = brute_force.benchmark_windows(BENCHMARK_ITEMS)
    expected = []
    for doc_id, text in rows:
        n_words, hit_positions, item_ids = brute_force.benchmark_hits(text, windows)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                item_ids,
                is_contaminated,
                sorted(hit_positions),
            )
        )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "spans"
    actual = [
        (*row, [position for span in spans for position in range(*span)])
        for *row, spans in overlap_df.select(*columns).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_multi_scan_probe_filters_windows_without_shuffle(spark, monkeypatch):
    plans = []

    def materialize_and_capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(decontamination, "HASHES_PER_SCAN", 6)
    monkeypatch.setattr(decontamination, "materialize", materialize_and_capture_plan)
    windows = [
        (list(window),) for window in brute_force.benchmark_windows([(1, QUESTION)])
    ]
    docs = documents(
        spark,
        [
            (1, f"{generate_text(1, 3000, 'cc')} {QUESTION}"),
            (2, generate_text(3, 3000, "bb")),
        ],
    )
    result_df = probe_windows(
        docs, small_frame(spark, windows, "window array<string>"), 13
    )
    assert result_df.selectExpr("count(window)", "count(*)").first() == (
        18,
        18 + 2 * len(plans),
    )
    assert len(plans) == 3
    for plan in plans:
        assert plan.count("BroadcastHashJoin") == 2
        assert "Exchange" not in plan.partition("BroadcastExchange")[0]


def test_contamination_job_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    benchmark = pq.read_table(
        source_dir / "benchmark.parquet", columns=["item_id", "text"]
    )
    windows = brute_force.benchmark_windows(zip(*benchmark.to_pydict().values()))
    expected = []
    for row in pq.read_table(source_dir / "documents.parquet").to_pylist():
        n_words, hit_positions, item_ids = brute_force.benchmark_hits(
            row["text"], windows
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert sorted(
        queries.benchmark_contamination(spark, source_dir).collect()
    ) == sorted(expected)


def test_drops_only_contaminated_documents(spark):
    rows = [(n, f"{THIRTEEN} {generate_text(n, n)}") for n in (247, 248, 248)]
    rows += [(None, QUESTION), (1, None)]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)), items(spark)
    )
    assert sorted(row.doc_id for row in collect_and_check_passthrough(clean_df)) == [
        1,
        248,
        248,
    ]


def test_removes_benchmark_spans_from_original_text(spark):
    texts = [
        f"« Keep,\nthis: {THIRTEEN} And THAT nameless end.",
        f"({QUESTION})",
        "Clean!",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_and_check_passthrough(
        remove_benchmark_spans(docs, items(spark)).orderBy("doc_id")
    )
    assert [row.text for row in actual] == [
        "« Keep,\nthis: And THAT end.",
        "(",
        "Clean!",
        None,
    ]


def test_empty_tables(spark):
    assert compute_benchmark_overlap(documents(spark, []), items(spark)).collect() == []
    row = compute_benchmark_overlap(
        documents(spark, [(1, QUESTION)]), items(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        30,
        0,
        [],
        False,
    )
