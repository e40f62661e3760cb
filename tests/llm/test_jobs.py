"""Tests for the corpus jobs on sample tables and the pipeline on synthetic cases."""

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql_definition, run_jobs_concurrently
from wardspan.llm import bpe, queries
from wardspan.operators.frames import small_frame
from wardspan.sources import files
from wardspan.sources.scratch import materialize, get_shared_directory


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_contamination", "source_divergence"]
)
def test_job_matches_sql_definition(spark, data_dir, name):
    source = str(data_dir / "sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
    assert (
        assert_matches_sql_definition(
            getattr(queries, name)(spark, source), connection, name
        )
        > 0
    )


@pytest.mark.parametrize(
    ("job", "table", "right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, data_dir, job, table, right):
    source = str(data_dir / "sf0.01")
    ground_truth = queries.read_table(spark, source, table)
    labelled = job(spark, source).filter("held_out").join(ground_truth, "doc_id")
    assert labelled.selectExpr(f"avg(CAST({right} AS int))").first()[0] > 0.95


@pytest.mark.parametrize(
    ("job", "table", "finding"),
    [
        (queries.document_licenses, "documents", "n_matches > 0"),
        (queries.deduplicated_texts, "documents", "n_removed_chars > 0"),
        (queries.page_texts, "pages", "n_chars > 0"),
        (queries.document_shards, "documents", "n_bytes > 0"),
        (queries.quality_verdicts, "documents", "NOT kept AND NOT base_failed"),
    ],
)
def test_job_preserves_row_count(spark, small_source, job, table, finding):
    n_rows, n_matches = (
        job(spark, small_source).selectExpr("count(*)", f"count_if({finding})").first()
    )
    assert (
        n_rows == queries.read_table(spark, small_source, table).count()
        and n_matches > 0
    )


def test_each_stage_drops_expected_injected_rows(spark, tmp_path):
    question = generate_text(1, 30, "bb")
    passage = generate_text(2, 72, "bb")
    clean = {n: generate_text(n, 200) for n in range(100, 170)} | {
        170: f"{generate_text(170, 96)}\n{passage}"
    }
    # The low-quality texts, duplicates and leaked benchmark question are synthetic.
    injected = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        200: generate_text(200, 200).replace(" ", "### "),
        201: clean[100],
        202: edited(clean[101], 2, 0),
        203: f"{passage}\n{generate_text(203, 96)}",
        204: f"{clean[102]}\n{clean[103]}",
        205: f"{generate_text(205, 200)} {question}",
    }
    texts = clean | injected
    benchmark = small_frame(spark, [(1, question)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, texts.items()).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs = with_conflicting_columns(docs)

    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = [{*range(len(EDGE_CASE_TEXTS)), 200}, {201, 202}, {204}, {205}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= dropped_ids
        rows = collect_and_check_passthrough(docs)
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in rows} == remaining_ids
        )
        assert all(row.n_chars == len(row.text) for row in rows)

    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    decoded = bpe.decode("token_ids", queries.load_multilingual_vocabulary()).cast(
        "string"
    )
    actual = dict(tokens.select("doc_id", decoded.alias("text")).collect())
    assert actual == clean | {203: generate_text(203, 96)}


LONG = generate_text(20, 60_000, "bb")
TWICE = generate_text(21, 80, "cc")
NAMELESS = generate_text(22, 80)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS[:-1]),
    (20, LONG),
    (21, TWICE),
    (None, NAMELESS),
    (21, TWICE),
]
EXPECTED_EDGE_CASE_ROWS = {
    "quality_rules": EDGE_CASE_ROWS[-4:],
    "jaccard_join": EDGE_CASE_ROWS[:-1],
    "substring_dedup": EDGE_CASE_ROWS,
    "decontamination": EDGE_CASE_ROWS,
    "bpe_encoding": [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
}


@pytest.fixture(scope="module")
def stages_alone(request, spark, small_source):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    def run_stage(name: str) -> list:
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_source)
        if name != "bpe_encoding":
            return collect_and_check_passthrough(result)
        decoded = bpe.decode("token_ids", queries.load_multilingual_vocabulary())
        return result.select("doc_id", decoded.cast("string").alias("text")).collect()

    yield from run_jobs_concurrently(request, run_stage)


@pytest.mark.parametrize("job", EXPECTED_EDGE_CASE_ROWS)
def test_isolated_stage_handles_null_empty_long_and_duplicate_rows(stages_alone, job):
    actual = stages_alone[job].result()
    assert sorted((row[:2] for row in actual), key=repr) == sorted(
        EXPECTED_EDGE_CASE_ROWS[job], key=repr
    )


def test_pipeline_handles_empty_tables_and_cleans_up_intermediates(spark, tmp_path):
    scratch_pattern = files.join(get_shared_directory(spark), "*", "*")
    initial_count = len(files.glob(spark, scratch_pattern))
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = small_frame(spark, [], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(files.glob(spark, scratch_pattern)) == initial_count + 1
