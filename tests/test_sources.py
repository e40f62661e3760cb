"""Test reads and writes: schema validation, CSV, the catalog, JDBC and stored tables."""

from datetime import datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, collect_rows
from tests.ward import Ward
from wardspan import ClinicalTables, Database, Namespace, StudyConfig
from wardspan.operators.frames import small_frame
from wardspan.quality.queries import visit_screening
from wardspan.sources import jdbc
from wardspan.sources.catalog import TableLayout, publish_table
from wardspan.sources.csv_files import read_csv, write_csv
from wardspan.sources.job_folder import resolve_job_directory
from wardspan.sources.schemas import SchemaError, to_ddl
from wardspan.stays.chaining import eligible_visits
from wardspan.stays.queries import extract_database_visits
from wardspan.streaming.feeds import read_parquet_stream
from wardspan.streaming.job import StreamJob
from wardspan.vocabulary.code_lists import load_code_lists
from wardspan.vocabulary.codes import PROTOCOL_CODE_LISTS

COLUMNS = {"id": "bigint", "time": "timestamp_ntz", "rate": "double", "flag": "boolean"}
EDGE_CASE_ROWS = [
    (2**53 + 1, datetime(2024, 3, 10, 2, 30, 0, 1), 0.1 + 0.2, True),
    (-(2**63), datetime(1899, 11, 3, 1, 30, 59, 999999), 1e-300, False),
    (None, None, None, None),
]


@pytest.fixture
def database():
    """Return an in-memory Derby database embedded in the test JVM; no server is needed."""
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", "omop", connections=3
    )


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"person_id": [1]}, "Table death has no column death_date"),
        (
            {"person_id": ["1"], "death_date": ["x"]},
            "Column person_id of table death is string",
        ),
        (
            {"person_id": [1.0], "death_date": ["x"]},
            "Column person_id of table death is double",
        ),
    ],
)
def test_schema_error_names_missing_or_incompatible_column(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), tmp_path / "death.parquet")
    with pytest.raises(SchemaError, match=complaint):
        ClinicalTables(spark, tmp_path).read("death")


@pytest.mark.parametrize(
    "lacking", ["person_id", "value_as_number", "measurement_datetime"]
)
def test_read_fails_if_any_file_lacks_a_requested_column(spark, tmp_path, lacking):
    full_table = pa.table(
        {
            "person_id": [1],
            "value_as_number": [1.5],
            "measurement_datetime": [datetime(2024, 1, 1)],
        }
    )
    table_dir = tmp_path / "measurement.parquet"
    table_dir.mkdir()
    pq.write_table(full_table, table_dir / "a.parquet")
    pq.write_table(full_table.drop_columns(lacking), table_dir / "z.parquet")
    tables = ClinicalTables(spark, tmp_path)
    assert (
        tables.read(
            "measurement", *full_table.drop_columns(lacking).column_names
        ).count()
        == 2
    )

    expected_error = f"Table measurement has no column {lacking}"
    with pytest.raises(Exception, match=expected_error):
        tables.read("measurement", *full_table.column_names).dropna().filter(
            "person_id = 1"
        ).count()
    stream_tables = tables.replacing(
        measurement=read_parquet_stream(spark, str(table_dir), "measurement")
    )
    stream_df = stream_tables.read("measurement", *full_table.column_names)
    with pytest.raises(Exception, match=expected_error):
        StreamJob(
            stream_df, lambda batch, _: batch.count(), str(tmp_path), lambda: None
        ).catch_up()


def test_timezone_aware_timestamps_are_read_as_utc_from_path_and_namespace(
    spark, tmp_path
):
    times = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1969, 7, 1, 15, 56), None]
    columns = {"observation_datetime": pa.array(times, pa.timestamp("us", "UTC"))}
    pq.write_table(pa.table(columns), tmp_path / "observation.parquet")
    publish_table(
        spark.read.parquet(str(tmp_path / "observation.parquet")),
        "zoned",
        "observation",
    )
    for source in (tmp_path, Namespace("zoned")):
        actual = ClinicalTables(spark, source).read(
            "observation", "observation_datetime"
        )
        assert_same_rows(collect_rows(actual), zip(times))


def test_read_requires_only_requested_columns_and_widens_types(spark, tmp_path):
    columns = {
        "PERSON_ID": pa.array([1, 2], pa.int32()),
        "value_as_number": pa.array([1.5, float("nan")], pa.float32()),
        "unit_source_value": pa.array([7, None], pa.int16()),
        "comment": ["a", "b"],
    }
    pq.write_table(pa.table(columns), tmp_path / "measurement.parquet")
    requested_columns = "person_id", "value_as_number", "unit_source_value"
    df = ClinicalTables(spark, tmp_path).read("measurement", *requested_columns)
    assert df.dtypes == list(zip(requested_columns, ["bigint", "double", "string"]))
    assert collect_rows(df) == [(1, 1.5, "7"), (2, None, None)]


def test_missing_code_list_table_falls_back_to_protocol_lists(spark, small_source):
    built_in = load_code_lists(ClinicalTables(spark), *PROTOCOL_CODE_LISTS)
    stored = ClinicalTables(spark, small_source).read("code_list")
    assert_same_rows(collect_rows(built_in), collect_rows(stored))


def test_csv_round_trip_preserves_values_and_overwrites_previous_output(
    spark, tmp_path
):
    df = small_frame(spark, EDGE_CASE_ROWS, to_ddl(COLUMNS))
    write_csv(df.union(df).repartition(5), str(tmp_path))
    write_csv(df.repartition(2), str(tmp_path))
    assert set(collect_rows(read_csv(spark, str(tmp_path), COLUMNS))) == set(
        EDGE_CASE_ROWS
    )
    lines = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert lines.count("NA,NA,NA,NA") == 1


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_accepts_external_files_and_rejects_mismatched_header(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("id,time,rate,flag\n1,2024-01-01T10:00:00Z,2,TRUE\n")
    (row,) = collect_rows(read_csv(spark, str(path), COLUMNS))
    assert row == (1, datetime(2024, 1, 1, 10), 2.0, True)
    path.write_text("rate,time,id,flag\n1,2024-01-01T10:00:00Z,2,TRUE\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(path), COLUMNS).collect()


def test_publish_overwrites_table_and_applies_partitioning_and_bucketing(spark):
    schema = "site int, person long, flag boolean"
    layout = TableLayout("site", "person", ("flag",), 4)
    publish_table(
        small_frame(spark, [(1, 1, True), (2, 2, True)], schema),
        "ward",
        "stays",
        layout,
    )
    table = publish_table(
        small_frame(spark, [(1, 3, False)], schema), "ward", "stays", layout
    )
    assert collect_rows(table) == [(1, 3, False)]
    columns = spark.catalog.listColumns("ward.stays")
    assert [column.name for column in columns if column.isPartition] == ["site"]
    assert [column.name for column in columns if column.isBucket] == ["person"]
    assert publish_table(table, None, "stays") is None


def test_publish_overwrites_orphaned_files_of_dropped_table(spark, tmp_path):
    publish_table(spark.range(5), "forgotten", "stays", folder=str(tmp_path))
    spark.sql("DROP TABLE forgotten.stays")
    assert list(tmp_path.rglob("*.parquet"))
    assert (
        publish_table(
            spark.range(2), "forgotten", "stays", folder=str(tmp_path)
        ).count()
        == 2
    )


def test_publish_on_cluster_supports_shared_warehouse_with_default_name(
    spark, cluster_warehouse
):
    schema = "site int, person long, flag boolean"
    layout = TableLayout("site", "person", ("flag",), 4)
    stays = [(1, 2**53 + 1, True), (2, 2, False)]
    table = publish_table(small_frame(spark, stays, schema), "mounted", "stays", layout)
    assert_same_rows(collect_rows(table), stays)
    assert len(list(cluster_warehouse.glob("mounted.db/stays/site=*"))) == 2


def test_publish_fails_if_written_files_are_missing_from_table(
    spark, monkeypatch, tmp_path
):
    df = spark.range(5)
    original_save = DataFrameWriter.saveAsTable

    def save_empty_table(writer, name, **options) -> None:
        original_save(df.limit(0).write, name, path=str(tmp_path), **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_empty_table)
    with pytest.raises(OSError, match="that all executors share"):
        publish_table(df, "unshared", "stays")


def test_tables_can_be_read_from_a_catalog_namespace(spark, small_source):
    deaths = ClinicalTables(spark, small_source).read("death")
    publish_table(deaths, "records", "death")
    tables = ClinicalTables(spark, Namespace("records"))
    assert tables.has("death") and not tables.has("code_list")
    assert_same_rows(collect_rows(tables.read("death")), collect_rows(deaths))
    before = collect_rows(tables.identity("death").select("path"))
    publish_table(deaths, "records", "death")
    after = ClinicalTables(spark, Namespace("records")).identity("death")
    assert before and collect_rows(after.select("path")) != before


def test_job_rejects_directory_created_with_different_config(spark, tmp_path):
    for gap_hours in (6, 6.0):
        assert resolve_job_directory(
            spark, str(tmp_path), StudyConfig(gap_hours)
        ) == str(tmp_path)
    with pytest.raises(ValueError, match="other settings"):
        resolve_job_directory(spark, str(tmp_path), StudyConfig(gap_hours=12))


def test_jdbc_round_trip_preserves_values_for_table_and_query_reads(spark, database):
    df = small_frame(spark, EDGE_CASE_ROWS, to_ddl(COLUMNS)).toDF(
        "id", "taken", "rate", "flag"
    )
    jdbc.write_jdbc(df.limit(1), database, "delicate")
    jdbc.write_jdbc(df, database, "delicate", indexes=[["flag", "id"]])
    table_df = jdbc.scan_jdbc(spark, database, table="delicate", split_by="id")
    assert table_df.dtypes == df.dtypes
    assert_same_rows(collect_rows(table_df), EDGE_CASE_ROWS)
    query_df = jdbc.scan_jdbc(
        spark, database, query="SELECT id, taken FROM omop.delicate WHERE flag"
    )
    assert collect_rows(query_df) == [EDGE_CASE_ROWS[0][:2]]
    assert jdbc.table_exists(spark, database, "delicate")
    assert not jdbc.table_exists(spark, database, "other")


def test_visits_from_database_match_visits_from_files(spark, source, database):
    tables = ClinicalTables(spark, source)
    jdbc.write_jdbc(tables.read("visit_occurrence"), database, "visit_occurrence")
    for query in (
        None,
        "SELECT * FROM omop.visit_occurrence WHERE visit_concept_id > 0",
    ):
        extract = extract_database_visits(spark, database, query=query)
        assert_same_rows(collect_rows(extract), collect_rows(eligible_visits(tables)))


def test_connection_is_closed_after_failure(spark, database):
    with pytest.raises(Exception, match="Syntax error"), jdbc.connect(
        spark, database
    ) as conn:
        conn.createStatement().execute("nonsense")
    assert conn.isClosed()


def test_database_loads_from_environment_and_repr_hides_password():
    # The host and credentials are dummy values for this test.
    environment = {
        "PGHOST": "db.invalid",
        "PGDATABASE": "icu",
        "PGPASSWORD": "not-a-password",
    }
    database = Database.from_environment({**environment, "OMOP_SCHEMA": "cdm"})
    assert database.url == "jdbc:postgresql://db.invalid:5432/icu?sslmode=require"
    assert database.qualified("person") == "cdm.person"
    assert "not-a-password" not in repr(database)
    with pytest.raises(ValueError, match="OMOP_JDBC_URL"):
        Database.from_environment({})


def test_screening_quarantines_visits_that_would_fail_chaining(spark, tmp_path):
    ward = (
        Ward()
        .patient("only")
        .visits((0, 0), site=" 03")
        .visits((2, 1), (None, 1), site="3b")
    )
    visit_screening(spark, ward.write(tmp_path / "source"), output=str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "eligible_visits"))
    assert collect_rows(accepted.select("src_name", "warning")) == [(3, "zero_length")]
    rejected = spark.read.parquet(str(tmp_path / "quarantined_visits"))
    assert_same_rows(
        collect_rows(rejected.select("src_name", "reasons", "warning")),
        [
            ("3b", "site_not_integer", "reversed"),
            ("3b", "no_start,site_not_integer", None),
        ],
    )
