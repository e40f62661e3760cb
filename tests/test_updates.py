"""Tests that incremental updates are order-independent, idempotent and safe to interrupt."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    connect_duckdb,
    collect_rows,
)
from tests.ward import Ward
from wardspan import ClinicalTables
from wardspan.operators.frames import small_frame
from wardspan.sources.schemas import INPUT_SCHEMAS, to_ddl
from wardspan.stays.monitoring import COUNT_COLUMNS
from wardspan.updates import queries
from wardspan.updates.chain_store import MarkerStore
from wardspan.updates.visit_store import VisitStore


def test_superseded_corrections_are_ignored_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_df(table, *rows):
        return small_frame(spark, rows, to_ddl(INPUT_SCHEMAS[table]))

    older = datetime(2025, 1, 1)
    newer = datetime(2025, 1, 2)
    store = VisitStore(spark, str(tmp_path))
    store.load_extract(make_df("visit_occurrence", (1, 10), (2, 20), (3, 30), (4, 40)))
    batches = [
        [(5, newer, "delete", 1), (6, newer, "upsert", 2, 21), (7, older, "delete", 3)],
        [
            (8, older, "upsert", 1, 11),
            (4, newer, "upsert", 2, 22),
            (9, newer, "upsert", 3, 31),
        ],
        [
            (10, newer, "upsert", 5, 50),
            (11, newer, "upsert", 4, None),
            (11, newer, "upsert", 4, None),
        ],
    ]
    for batch in batches:
        store.commit(store.prepare(make_df("visit_correction", *batch)))
    assert_same_rows(
        collect_rows(
            store.visits().select("visit_occurrence_id", "person_id", "origin")
        ),
        [
            (2, 21, "replaced"),
            (3, 31, "replaced"),
            (4, 40, "kept"),
            (5, 50, "inserted"),
        ],
    )
    assert collect_rows(store.quarantine.read().select("correction_id")) == [(11,)]


def test_chain_refresh_is_crash_safe_and_idempotent(
    spark, small_source, tmp_path, monkeypatch
):
    def refresh():
        return queries.refresh_chains_after_corrections(
            spark, small_source, output=str(tmp_path)
        )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VisitStore, "commit", simulate_crash)
        refresh()
    connection = connect_duckdb(small_source)
    for _ in range(2):
        assert_matches_sql_definition(refresh(), connection, "chains_after_corrections")

    affected_ids_sql = """
        SELECT person_id FROM visit_correction
        UNION SELECT person_id FROM visit_occurrence
        SEMI JOIN visit_correction USING (visit_occurrence_id)
    """
    first_delta, last_delta = (
        Path(tmp_path, "chains", f"{n:010d}-{n + 1:010d}") for n in (1, 3)
    )
    rewritten_ids = collect_rows(
        spark.read.parquet(str(first_delta)).select("person_id").dropna()
    )
    assert rewritten_ids and set(rewritten_ids) <= set(
        connection.sql(affected_ids_sql).fetchall()
    )
    assert spark.read.parquet(str(last_delta)).isEmpty()


def test_late_measurement_refresh_is_idempotent(spark, small_source, tmp_path):
    out_dir = str(tmp_path)
    for _ in range(2):
        changes_df = queries.refresh_markers_late_measurements(
            spark, small_source, output=out_dir
        )
    assert (
        assert_matches_sql_definition(
            changes_df, connect_duckdb(small_source), "late_measurement_changes"
        )
        > 0
    )


def test_marker_store_applies_batches_without_rereading_source_events(spark, tmp_path):
    def make_batch(*hours_and_codes):
        rows = [(1, at(hour), code, True) for hour, code in hours_and_codes]
        schema = "person_id long, charted_at timestamp_ntz, code long, measured boolean"
        return small_frame(spark, rows, schema)

    ward = (
        Ward()
        .patient("only")
        .visits((0, 2000))
        .vitals((1, 7), (1900, 8))
        .observations(3)
    )
    store = MarkerStore(spark, str(tmp_path))
    store.build(ClinicalTables(spark, ward.write(tmp_path / "source")))
    Ward().write(tmp_path / "source")
    store.deliver(make_batch((1, 7), (2, 9)), 1)
    store.deliver(make_batch((2, 9), (2000, 5)), 2)
    store.deliver(make_batch((1, 7), (2, 9)), 1)
    assert collect_rows(store.current().select(*COUNT_COLUMNS)) == [(5, 3, 3, 1, 1)]
    with pytest.raises(ValueError, match="held other events"):
        store.deliver(make_batch((1, 7), (2, 9), (3, 9)), 1)
