"""Test the query plan properties that let the jobs scale to large and skewed data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_matches_sql_definition, at
from wardspan import ClinicalTables
from wardspan.cohort.assembly import merged_cohort
from wardspan.operators import intervals
from wardspan.operators.frames import small_frame
from wardspan.reports.diagnostics import chart_review_sample, earliest_icu_chains
from wardspan.session import temporary_settings
from wardspan.sources.scratch import materialize
from wardspan.stays.markers import chain_markers
from wardspan.stays.monitoring import compute_charting_counts
from wardspan.stays.queries import monitoring_intensity
from wardspan.vocabulary.audit import concept_usage_rollup

WINDOW_SCHEMA = (
    "stay int, person_id long, chain_start timestamp_ntz, chain_end timestamp_ntz"
)


def get_physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.fixture(scope="module")
def tables(spark, small_source):
    return ClinicalTables(spark, small_source)


@pytest.fixture(scope="module")
def markers(tables):
    return chain_markers(tables)


def test_chain_markers_scans_large_tables_once_and_prunes_columns(markers):
    plan = get_physical_plan(markers)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    (measurement_scan,), (_,) = scans(plan, "measurement"), scans(plan, "observation")
    assert measurement_scan.partition("ReadSchema")[2].count(",") == 2


def test_chain_markers_uses_hash_aggregates_for_distinct_counts(markers):
    plan = get_physical_plan(markers)
    assert "partial_bit_or" in plan
    assert not re.search("ObjectHashAggregate|SortAggregate|collect_", plan)


def test_chain_markers_shuffles_narrow_events_and_wide_rows_once(spark, tables):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, no_broadcast_conf), redirect_stdout(
        StringIO()
    ) as plan:
        chain_markers(tables).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    shuffle_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    (event_columns,) = (
        columns for columns in shuffle_columns if "charted_at" in columns
    )
    assert event_columns == {"person_id", "charted_at", "code", "measured", "_cell"}
    assert sum(columns.count("#") > 16 for columns in exchange_inputs) == 1


def test_treatment_joins_use_semi_join_prefilter_above_broadcast_limit(
    spark, monkeypatch, source, sql
):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_CELLS", 0)
    markers = chain_markers(ClinicalTables(spark, source))
    assert (
        len(
            re.findall(
                "BroadcastHashJoin .*_word.* LeftSemi", get_physical_plan(markers)
            )
        )
        == 2
    )
    assert assert_matches_sql_definition(markers, sql, "chain_markers") > 0


def test_minute_shared_by_multiple_segments_is_counted_once(spark):
    def at_second(seconds: int):
        return at(seconds / 3600)

    bounds = [(0, 300), (70, 80), (100, 190), (240, 300)]
    stays = [
        (stay, 1, at_second(start), at_second(end))
        for stay, (start, end) in enumerate(bounds)
    ]
    charted = [
        (1, at_second(n), n // 100, measured)
        for n in range(0, 310, 5)
        for measured in (True, False)
    ]
    schema = "person_id long, charted_at timestamp_ntz, code long, measured boolean"
    windows = small_frame(spark, stays, WINDOW_SCHEMA)
    events = small_frame(spark, charted, schema)
    assert sorted(
        compute_charting_counts(windows, events, ["stay"])
        .drop("first_minute")
        .collect()
    ) == [
        (0, 60, 3, 5, 60, 5),
        (1, 2, 1, 1, 2, 1),
        (2, 18, 1, 3, 18, 3),
        (3, 12, 1, 1, 12, 1),
    ]


def test_cohort_pushes_down_code_filters_and_scans_diagnoses_once(tables, markers):
    plan = get_physical_plan(merged_cohort(materialize(markers), tables))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert len(scans(plan, "condition_occurrence")) == 1
    (measurement_scan,), (drug_scan,) = scans(plan, "measurement"), scans(
        plan, "drug_exposure"
    )
    assert "In(measurement_concept_id" in measurement_scan.partition("PushedFilters")[2]
    assert "In(drug_concept_id" in drug_scan.partition("PushedFilters")[2]


def test_samples_are_limited_before_shuffle(markers):
    assert "TakeOrderedAndProject" in get_physical_plan(earliest_icu_chains(markers))
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(chart_review_sample(markers))
    )


@pytest.mark.parametrize(
    "limit, join", [(1024, "BroadcastHashJoin"), (1023, "SortMergeJoin")]
)
def test_windows_are_broadcast_only_within_cell_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_CELLS", limit)
    open_ended_stay = small_frame(spark, [(1, 1, at(0), at(6e7))], WINDOW_SCHEMA)
    events = small_frame(spark, [(1, at(5))], "person_id long, time timestamp_ntz")
    assert join in get_physical_plan(
        intervals.events_in_window(open_ended_stay, events, "time")
    )


def test_skew_join_splits_duplicate_events_and_preserves_counts(spark):
    stays = small_frame(
        spark, [(n, n, at(0), at(48)) for n in range(50)], WINDOW_SCHEMA
    )
    events = spark.range(300_000, numPartitions=12).selectExpr(
        "if(id % 3 > 0, 0, id % 50) AS person_id",
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS charted_at",
        "xxhash64(id) % 1000 AS code",
        "true AS measured",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_conf):
        counts = compute_charting_counts(stays, materialize(events), ["stay"])
        totals = counts.agg(F.sum("num_measurements"), F.max("distinct_minute_events"))
        assert [tuple(row) for row in totals.collect()] == [(300_000, 1)]
    assert "SortMergeJoin(skew=true)" in get_physical_plan(totals)


def test_skewed_patients_get_shorter_blocks_without_changing_counts(
    spark, monkeypatch, source, sql
):
    monkeypatch.setattr("wardspan.operators.scans.CROWDED_ROWS", 3)
    stays = [
        (n, person, at(n), at(n + 1))
        for n in range(0, 700, 100)
        for person in (1, 2 + n)
    ]
    windows = small_frame(spark, stays, WINDOW_SCHEMA)
    admissions = windows.selectExpr("person_id", "chain_start AS time").filter(
        "person_id = 1"
    )
    located = intervals.Segments(windows).locate(admissions, "time")
    assert located.select(intervals.BLOCK).distinct().count() >= 7
    assert_matches_sql_definition(
        monitoring_intensity(spark, source), sql, "monitoring_intensity"
    )


def test_usage_rollup_avoids_collect_aggregates_and_partitioning_by_person_only(
    spark, tables
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(concept_usage_rollup(tables))
    assert not re.search(r"collect_|hashpartitioning\(person_id#\d+L, \d+\)", plan)
