"""Tests that the cost of a batch of new and returning patients stays flat as history grows."""

import random
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import make_arrow_table, assert_same_rows, at, collect_rows
from tests.ward import GLUCOSE, Ward
from wardspan.sources import batch_log
from wardspan.stays.queries import chain_visits
from wardspan.streaming import evidence, queries, recall

JOBS = (
    "stream_visit_chains",
    "stream_chain_monitoring",
    "stream_monitoring_alerts",
    "stream_first_day_glucose",
)
PATIENTS_PER_WEEK = 300
SHORT, LONG = 6, 48


def generate_admissions(weeks: Iterable[int]) -> list[tuple[int, int]]:
    """Return synthetic (person ID, admission hour) pairs. After week 0, half are readmissions."""

    def get_person_id(week: int, index: int) -> int:
        if week and index % 2:
            return (
                random.Random(week * index).randrange(week) * PATIENTS_PER_WEEK
                + index
                - 1
            )
        return week * PATIENTS_PER_WEEK + index

    arrivals = product(weeks, range(PATIENTS_PER_WEEK))
    return [
        (get_person_id(week, index), 168 * week + index % 100)
        for week, index in arrivals
    ]


def deliver(source: Path, table: str, weeks: range) -> None:
    if table == "visit_occurrence":
        records = (
            dict(person_id=person_id, visit_concept_id=9201, src_name="1")
            | dict(visit_start_datetime=at(hour), visit_end_datetime=at(hour + 30))
            for person_id, hour in generate_admissions(weeks)
        )
    else:
        records = (
            dict(
                person_id=person_id,
                measurement_concept_id=GLUCOSE + n % 12,
                value_as_number=99,
            )
            | dict(measurement_datetime=at(hour + n / 30))
            for (person_id, hour), n in product(generate_admissions(weeks), range(24))
        )
    (source / f"{table}.parquet").mkdir(exist_ok=True, parents=True)
    pq.write_table(
        make_arrow_table(table, records),
        source / f"{table}.parquet" / f"{weeks[0]}.parquet",
    )


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory) -> dict[tuple, int]:
    """Map (job, weeks of history) to the stored rows read or written to process one more week."""
    root = tmp_path_factory.mktemp("costs")
    io_row_counts = Counter()
    original_read = DataFrameReader.parquet
    original_write = DataFrameWriter.parquet

    def record_row_counts(*locations: str) -> None:
        for path in (Path(urlparse(location).path) for location in locations):
            if path.is_relative_to(root / "jobs"):
                part_files = path.glob("*.parquet") if path.is_dir() else [path]
                run_id = path.relative_to(root / "jobs").parts[0]
                io_row_counts[run_id] += sum(
                    pq.read_metadata(part).num_rows for part in part_files
                )

    def tracked_read(reader, *paths):
        # Skip the result table, which is opened for the caller. Its merges are counted as writes.
        record_row_counts(*(path for path in paths if "/current/" not in path))
        return original_read(reader, *paths)

    def tracked_write(writer, path, **options) -> None:
        original_write(writer, path, **options)
        record_row_counts(path)

    def measure_cost(job: str, weeks: int) -> int:
        run_id = f"{job}-{weeks}"
        source = root / run_id
        output = str(root / "jobs" / run_id)
        input_table = (
            "visit_occurrence" if job == "stream_visit_chains" else "measurement"
        )
        deliver(source, input_table, range(weeks))
        if input_table == "measurement":
            deliver(source, "visit_occurrence", range(weeks + 1))
        for name in ("code_list", "observation"):
            pq.write_table(
                make_arrow_table(name, Ward().records[name]), source / f"{name}.parquet"
            )
        count_before = getattr(queries, job)(spark, source, output=output).count()
        io_row_counts[run_id] = 0
        deliver(source, input_table, range(weeks, weeks + 1))
        count_after = getattr(queries, job)(spark, source, output=output).count()
        assert count_after - count_before == count_before / weeks >= PATIENTS_PER_WEEK
        return io_row_counts[run_id]

    runs = list(product(JOBS, (SHORT, LONG)))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(runs)) as pool:
        patch.setattr(batch_log, "ROWS_PER_FILE", 1000)
        patch.setattr(DataFrameReader, "parquet", tracked_read)
        patch.setattr(DataFrameWriter, "parquet", tracked_write)
        return dict(zip(runs, pool.map(lambda run: measure_cost(*run), runs)))


@pytest.mark.parametrize("job", JOBS)
def test_batch_cost_stays_nearly_constant_as_history_grows(costs, job):
    assert 0 < costs[job, LONG] < 1.5 * costs[job, SHORT]


def test_streamed_chains_match_batch_above_and_below_state_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recall, "STATE_ROWS", 4)
    ward = Ward()
    landing_dir = tmp_path / "visit_occurrence.parquet"
    for n_visits in (3, 4, 5, 60):
        intervals = [(7 * n - n % 3 * 1e-9, 7 * n + 1) for n in range(n_visits - 1)]
        ward.patient(str(n_visits)).visits(*intervals, intervals[0])
    landing_dir.mkdir()
    for part in range(2):
        visits = make_arrow_table(
            "visit_occurrence", ward.records["visit_occurrence"][part::2]
        )
        pq.write_table(visits, landing_dir / f"{part}.parquet")
    streamed_df = queries.stream_visit_chains(
        spark, tmp_path, output=str(tmp_path / "job")
    )
    assert_same_rows(
        collect_rows(streamed_df), collect_rows(chain_visits(spark, tmp_path))
    )


def test_alert_task_size_is_bounded_for_long_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(evidence, "ROWS_PER_TASK", 100, raising=False)
    deliver(tmp_path, "measurement", range(12))
    alerts_df = queries.stream_monitoring_alerts(
        spark, tmp_path, output=str(tmp_path / "job")
    )
    expected = [
        (person_id, at(6 * (hour // 6 - window_offset)), 24, 12)
        for (person_id, hour), window_offset in product(
            generate_admissions(range(12)), range(4)
        )
    ]
    assert_same_rows(collect_rows(alerts_df), expected)
    # Each task writes one file, and each evidence row produces at most four alerts.
    output_files = (tmp_path / "job" / "current").rglob("*.parquet")
    assert max(pq.read_metadata(part).num_rows for part in output_files) <= 4 * 100
