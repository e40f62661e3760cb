"""Tests for exactly-once streaming results with out-of-order rows and interrupted batches."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    run_jobs_concurrently,
)
from tests.test_definitions import SQL_DEFINITIONS
from tests.ward import Ward
from wardspan import Namespace
from wardspan.sources.catalog import publish_table
from wardspan.sources.files import COMPLETE_MARKER
from wardspan.sources.schemas import INPUT_SCHEMAS
from wardspan.sources.tables import scan_table
from wardspan.streaming import queries
from wardspan.streaming.ingest import QUARANTINE_TABLE, MEASUREMENTS_TABLE

JOB_INPUT_TABLES = {
    "stream_measurement_ingest": ["measurement"],
    "stream_visit_chains": ["visit_occurrence"],
    "stream_chain_monitoring": ["measurement", "observation"],
    "stream_monitoring_alerts": ["measurement"],
    "stream_first_day_glucose": ["measurement"],
    "stream_hypoglycemia_after_insulin": ["drug_exposure", "measurement"],
}


def run_with_crash_recovery(spark, source: str, work_dir: Path, job: str):
    """Stream two thirds of the rows, delete the last batch's commit, then resume with the rest."""
    landing_dir = work_dir / "landing"
    state_dir = work_dir / "state"
    streamed_files = [f"{table}.parquet" for table in JOB_INPUT_TABLES[job]]
    shutil.copytree(source, landing_dir, ignore=shutil.ignore_patterns(*streamed_files))

    def write_parts(*parts: int) -> None:
        for name in streamed_files:
            table = pq.read_table(Path(source, name))
            order = random.Random(1).sample(range(len(table)), len(table))
            (landing_dir / name).mkdir(exist_ok=True)
            for part in parts:
                pq.write_table(
                    table.take(order[part::3]), landing_dir / name / f"{part}.parquet"
                )

    write_parts(0, 1)
    getattr(queries, job)(spark, str(landing_dir), output=str(state_dir))
    commits_dir = state_dir / "progress" / "commits"
    for commit_file in [*commits_dir.glob("1"), *commits_dir.glob("*1.crc*")]:
        commit_file.unlink()
    write_parts(2)
    result_df = getattr(queries, job)(spark, str(landing_dir), output=str(state_dir))
    assert (commits_dir / "2").exists()
    return result_df


@pytest.fixture(scope="module")
def resumed(request, spark, source, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    yield from run_jobs_concurrently(
        request, lambda job: run_with_crash_recovery(spark, source, root / job, job)
    )


@pytest.mark.parametrize("job", JOB_INPUT_TABLES)
def test_resumed_stream_matches_batch_result(resumed, sql, job):
    assert (
        assert_matches_sql_definition(resumed[job].result(), sql, SQL_DEFINITIONS[job])
        > 0
    )


def ingest(spark, work_dir: Path, *records: tuple) -> list:
    """Ingest a new file of (ID, hour, load date) records and return the cumulative report."""
    landing_dir = work_dir / "measurement.parquet"
    landing_dir.mkdir(exist_ok=True)
    rows = (
        dict(
            measurement_id=record_id,
            measurement_datetime=hour and at(hour),
            load_date=load_date,
        )
        for record_id, hour, load_date in records
    )
    pq.write_table(
        make_arrow_table("measurement", rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.pq",
    )
    report_df = queries.stream_measurement_ingest(
        spark, work_dir, output=str(work_dir / "job")
    )
    return report_df.select("load_date", "n_stored", "n_quarantined").collect()


def test_ingest_rereads_written_ids_only_for_indexing(spark, tmp_path, scans):
    assert ingest(spark, tmp_path, (1, 5, None), (2, None, None)) == [(None, 1, 1)]
    # One scan for the index, one seen-ID lookup shared by both tables, and two for the report.
    assert scans.count("parquet") == 1 + 1 + 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_ingest_deduplicates_each_table_separately_within_batch(spark, tmp_path):
    records = [(1, 5, None), (1, None, None), (None, 5, None), (None, None, None)]
    assert ingest(spark, tmp_path, *records, *records) == [(None, 2, 2)]
    for name, timestamp in ((MEASUREMENTS_TABLE, at(5)), (QUARANTINE_TABLE, None)):
        df = spark.read.parquet(str(tmp_path / "job" / name))
        assert df.columns == [*INPUT_SCHEMAS["measurement"], "batch"]
        written_rows = df.select("measurement_id", "measurement_datetime").collect()
        assert_same_rows(written_rows, [(1, timestamp), (None, timestamp)])


@pytest.mark.parametrize("unfinished", [MEASUREMENTS_TABLE, QUARANTINE_TABLE])
def test_ingest_recovers_batch_committed_to_only_one_table(spark, tmp_path, unfinished):
    job_dir = tmp_path / "job"
    ingest(spark, tmp_path, (1, 5, None), (2, None, None))
    # Simulate a mid-batch crash by corrupting a part file and deleting the commit markers.
    next(job_dir.glob(f"{unfinished}/batch=0/part-*")).write_bytes(b"PAR1")
    for marker in [
        job_dir / unfinished / "batch=0" / COMPLETE_MARKER,
        *job_dir.glob("progress/commits/*0*"),
    ]:
        marker.unlink()
    assert ingest(spark, tmp_path, (1, 5, None), (3, 5, None)) == [(None, 2, 1)]
    assert not list(job_dir.glob("staging-*"))


def test_ingest_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    day = date(2024, 1, 1)
    first = [
        (1, 5, day),
        (1, 5, day),
        (2, None, day),
        (3, 5, None),
        (None, 5, day),
        (None, 6, day),
    ]
    assert ingest(spark, tmp_path) == []
    assert_same_rows(ingest(spark, tmp_path, *first), [(day, 2, 1), (None, 1, 0)])
    # A resent ID is dropped even if it lost or gained a timestamp. Null IDs match no earlier batch.
    second = [
        (1, None, day),
        (2, 5, day),
        (3, 5, None),
        (4, None, None),
        (None, 5, day),
    ]
    assert_same_rows(ingest(spark, tmp_path, *second), [(day, 3, 1), (None, 1, 1)])


def test_chain_monitoring_handles_stay_spanning_months_without_events(spark, tmp_path):
    source = (
        Ward().patient("only").visits((0, 5000)).vitals((1, 7), (2, 8)).write(tmp_path)
    )
    (stay,) = queries.stream_chain_monitoring(spark, source).collect()
    assert (stay.num_measurements, stay.num_measurement_types) == (2, 2)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_rerun_ingests_rows_appended_to_single_table(spark, tmp_path, in_catalog):
    def run_stream(*readings: tuple) -> list[float]:
        source = (
            Ward()
            .patient("only")
            .insulin(23)
            .glucose(*readings)
            .write(tmp_path / "source")
        )
        if in_catalog:
            for name in ("measurement", "drug_exposure", "code_list"):
                publish_table(scan_table(spark, source, name), "growing", name)
            source = Namespace("growing")
        pairs_df = queries.stream_hypoglycemia_after_insulin(
            spark, source, output=str(tmp_path)
        )
        return sorted(pair.glucose for pair in pairs_df.collect())

    assert run_stream((23, 40), (23.5, 50)) == [50]
    assert run_stream((23, 40), (23.5, 50), (29, 60), (29.1, 65)) == [50, 60]
    with pytest.raises(ValueError, match="no longer has all the rows"):
        run_stream((23, 40))


def test_batch_bytes_limits_micro_batch_size(spark, tmp_path):
    ward = Ward().patient("only").visits((0, 1), (2, 3), (4, 5), (20, 21), (9, 15))
    source = ward.write(tmp_path)
    visits = pq.read_table(Path(source, "visit_occurrence.parquet"))
    landing_dir = tmp_path / "landing" / "visit_occurrence.parquet"
    landing_dir.mkdir(parents=True)
    for row_index in range(5):
        pq.write_table(visits.slice(row_index, 1), landing_dir / f"{row_index}.parquet")
    state_dir = tmp_path / "state"
    chains_df = queries.stream_visit_chains(
        spark, landing_dir.parent, output=str(state_dir), batch_bytes=1
    )
    assert [chain.n_visits for chain in chains_df.collect()] == [5]
    assert (state_dir / "progress" / "commits" / "4").exists()
