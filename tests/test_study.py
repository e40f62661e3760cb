"""End-to-end study tests covering the CLI, failure handling and restarts."""

import csv
import logging
import os
import subprocess
import sys
from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    write_source,
)
from tests.ward import Ward
from wardspan import Database, Study, StudyConfig, resume_study
from wardspan.cli import jobs, main
from wardspan.definitions import build_definition_query
from wardspan.plans import outputs
from wardspan.plans.queries import publish_chain_table, study_from_chain_file
from wardspan.plans.resume import STAGES
from wardspan.plans.study import PUBLISHED_TABLE, StepFailed
from wardspan.sources import files, jdbc, scratch
from wardspan.sources.schemas import OMOP_SCHEMAS, SchemaError
from wardspan.sources.tables import scan_table


def make_two_site_ward() -> Ward:
    ward = Ward().patient("first").visits((0, 10), (18, 30), site="10")
    return ward.procedure(1).glucose((1, 99)).patient("second").visits((0, 5), site="2")


def read_csv_rows(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("part-*"))
    return [
        row
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def resume_and_get_outcomes(study: Study, *stages: str) -> list[str]:
    return [result.outcome for result in resume_study(study, stages)]


@pytest.fixture
def ward_source(tmp_path):
    return make_two_site_ward().write(tmp_path / "source")


def test_cli_runs_study_and_follow_up_steps(spark, ward_source, tmp_path, caplog):
    out_dir = tmp_path / "new" / "folder"
    options = ["--source", ward_source, "--output", str(out_dir)]
    with caplog.at_level(logging.INFO, "wardspan"):
        assert (
            main(
                [
                    "run",
                    *options,
                    "--gap-hours",
                    "8",
                    "--no-cohort",
                    "--publish",
                    "trial",
                ]
            )
            == 0
        )
    assert "The chain table has 2 chains" in caplog.text
    assert [
        row["src_name"] for row in read_csv_rows(out_dir / outputs.SITE_SUMMARY)
    ] == ["2", "10"]
    assert spark.table(f"trial.{PUBLISHED_TABLE}").count() == 2
    assert not (out_dir / outputs.COHORT).exists()

    assert main(["step", "icu_cohort", *options]) == 0
    (stay,) = read_csv_rows(out_dir / outputs.COHORT)
    assert (stay["global_chain_id"], stay["hospital_los_hours"]) == ("1-10-1", "30.0")

    study = Study(spark, None, output=str(out_dir))
    database = Database(f"jdbc:derby:memory:{uuid4().hex};create=true", "scratch")
    study.publish_to_database(database)
    exported_df = jdbc.scan_jdbc(spark, database, table=PUBLISHED_TABLE)
    assert_same_rows(
        collect_rows(exported_df), collect_rows(study.read(outputs.CHAIN_TABLE))
    )


def test_cli_lists_and_runs_jobs(spark, ward_source, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs())
    assert (
        main(
            ["job", "chain_visits", "--source", ward_source, "--output", str(tmp_path)]
        )
        == 0
    )
    assert len(read_csv_rows(tmp_path / "chain_visits" / "result")) == 3


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"- `{name}`: " not in readme] == []


def test_failed_step_aborts_run_and_preserves_existing_output(spark, tmp_path):
    invalid_source = (
        make_two_site_ward().visits((0, 1), site="annex").write(tmp_path / "broken")
    )
    out_dir = tmp_path / "out"
    assert main(["run", "--source", invalid_source, "--output", str(out_dir)]) == 1
    assert not out_dir.exists()

    existing_file = out_dir / outputs.CHAIN_TABLE / "part-0.csv"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("earlier")
    with pytest.raises(StepFailed, match="Could not build the chain table"):
        Study(spark, invalid_source, output=str(out_dir)).build_chain_table()
    assert list(get_file_mtimes(out_dir)) == [existing_file]
    with pytest.raises(StepFailed, match="no complete output"):
        Study(spark, invalid_source, output=str(out_dir)).build_site_summary()


def test_rejects_stale_cohort_after_chain_table_rebuild(spark, ward_source, tmp_path):
    study = Study(spark, ward_source, output=str(tmp_path))
    study.build_chain_table()
    study.build_cohort()
    assert study.read(outputs.COHORT).count() == 1
    Study(
        spark, ward_source, StudyConfig(gap_hours=12), str(tmp_path)
    ).build_chain_table()
    with pytest.raises(FileNotFoundError, match="stale"):
        study.read(outputs.COHORT)


def test_downstream_steps_accept_user_supplied_chain_file(spark, ward_source, tmp_path):
    chain_file = tmp_path / "chains.csv"
    out_dir = str(tmp_path / "out")
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    reordered_pdf = chains_pdf[chains_pdf.columns[::-1]].assign(note="extra")
    reordered_pdf.to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")
    options = ["--chains", str(chain_file), "--output", out_dir]
    assert main(["step", "site_summary", *options]) == 0
    assert main(["publish", "--namespace", "named", *options]) == 0
    assert_matches_sql_definition(
        spark.table(f"named.{PUBLISHED_TABLE}").select(*chains_pdf),
        connect_duckdb(ward_source),
        "chain_markers",
    )
    study = Study(spark, None, output=out_dir, chain_file=str(chain_file))
    assert sorted(collect_rows(study.read(outputs.SITE_SUMMARY).select("chains"))) == [
        (1,),
        (2,),
    ]

    chains_pdf.drop(columns="has_drugs").to_csv(chain_file, index=False)
    with pytest.raises(SchemaError, match="chains.csv has no column has_drugs"):
        study.read(outputs.CHAIN_TABLE)
    with pytest.raises(FileNotFoundError, match="stale"):
        study.read(outputs.SITE_SUMMARY)
    with pytest.raises(StepFailed, match="absent.csv"):
        Study(spark, None, chain_file=str(tmp_path / "absent.csv")).build_site_summary()


def test_study_from_chain_file_runs_on_cluster(
    spark, ward_source, tmp_path, cluster_warehouse
):
    chain_file = tmp_path / "chains.csv"
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    chains_pdf.to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")
    sites_df = study_from_chain_file(
        spark, ward_source, str(chain_file), namespace="clustered"
    )
    counts_df = sites_df.select("src_name", "chains", "published_rows", "cohort_rows")
    assert_same_rows(collect_rows(counts_df), [(2, 1, 1, 0), (10, 2, 2, 1)])
    assert (cluster_warehouse / "clustered.db" / PUBLISHED_TABLE).is_dir()


def test_study_from_chain_file_ignores_mtime_changes(
    spark, ward_source, tmp_path, monkeypatch
):
    chain_file = tmp_path / "chains.csv"
    original_listing = files.listing
    mtimes = count(1)
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    chains_pdf.to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")

    def list_with_mtime_drift(*args):
        # Simulate hosts that report different modification times for a shared file.
        os.utime(chain_file, (0, next(mtimes)))
        return original_listing(*args)

    monkeypatch.setattr(files, "listing", list_with_mtime_drift)
    sites_df = study_from_chain_file(
        spark, ward_source, str(chain_file), namespace="drifting"
    )
    counts_df = sites_df.select("src_name", "chains", "published_rows", "cohort_rows")
    assert_same_rows(collect_rows(counts_df), [(2, 1, 1, 0), (10, 2, 2, 1)])


def test_chain_file_is_parsed_once_for_all_steps(spark, ward_source, tmp_path, scans):
    chain_file = tmp_path / "chains.csv"
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    chains_pdf.to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")
    scratch_glob = files.join(scratch.get_shared_directory(spark), "*", "table-*")
    tables_before = files.glob(spark, scratch_glob)
    scratch.delete_materialized(
        study_from_chain_file(spark, ward_source, str(chain_file), namespace="once")
    )
    # One scan of the chain file, plus four to read totals from the three reports and the cohort.
    assert scans.count("csv") == 1 + 4
    assert files.glob(spark, scratch_glob) == tables_before


@pytest.mark.parametrize("copies", [0, 2])
def test_chain_file_can_be_empty_or_have_duplicates_and_nulls(
    spark, ward_source, tmp_path, copies
):
    chain_file = tmp_path / "chains.csv"
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    header, *lines = chains_pdf.to_csv(
        index=False, date_format="%Y-%m-%dT%H:%M:%SZ"
    ).splitlines()
    null_line = ",".join("NA" for _ in chains_pdf.columns)
    chain_file.write_text("\n".join([header, *[*lines, null_line] * copies]))
    sites_df = study_from_chain_file(
        spark, ward_source, str(chain_file), namespace="odd"
    )
    counts_df = sites_df.select("src_name", "chains", "published_rows", "cohort_rows")
    expected = [(2, 2, 2, 0), (10, 4, 4, 2), (None, 2, 0, 0)] if copies else []
    assert_same_rows(collect_rows(counts_df), expected)


def test_detects_chain_file_edit_during_run(spark, ward_source, tmp_path, monkeypatch):
    chain_file = tmp_path / "chains.csv"
    original_publish = Study.publish
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    chains_pdf.to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")

    def edit_and_publish(*args):
        chains_pdf[:1].to_csv(chain_file, index=False, date_format="%Y-%m-%dT%H:%M:%SZ")
        return original_publish(*args)

    monkeypatch.setattr(Study, "publish", edit_and_publish)
    with pytest.raises(FileNotFoundError, match="stale"):
        study_from_chain_file(spark, ward_source, str(chain_file), namespace="edited")


def test_detects_chain_file_edit_with_same_size_and_mtime(spark, ward_source, tmp_path):
    chain_file = tmp_path / "chains.csv"
    out_dir = str(tmp_path / "out")
    chains_pdf = (
        connect_duckdb(ward_source).sql(build_definition_query("chain_markers")).df()
    )
    csv_text = chains_pdf.to_csv(index=False, date_format="%Y-%m-%dT%H:%M:%SZ")

    def make_study(content: str) -> Study:
        chain_file.write_text(content)
        os.utime(chain_file, (1, 1))
        return Study(spark, None, output=out_dir, chain_file=str(chain_file))

    make_study(csv_text).build_site_summary()
    assert make_study(csv_text).read(outputs.SITE_SUMMARY).count() == 2
    with pytest.raises(FileNotFoundError, match="stale"):
        make_study(csv_text.replace(",10,", ",11,")).read(outputs.SITE_SUMMARY)


def test_published_table_persists_after_application_exits(spark, ward_source, tmp_path):
    script = (
        "import sys, wardspan, wardspan.plans.queries as jobs;"
        "spark = wardspan.build_session('local[2]', {'spark.sql.shuffle.partitions': '2'});"
        "jobs.publish_chain_table(spark, sys.argv[1])"
    )
    environment = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", script, ward_source]
    subprocess.run(
        command, cwd=tmp_path, env=environment, check=True, capture_output=True
    )
    warehouse_dir = tmp_path / "spark-warehouse"
    table_path = str(warehouse_dir / "scratch.db" / PUBLISHED_TABLE)
    assert sorted(collect_rows(spark.read.parquet(table_path).select("src_name"))) == [
        (2,),
        (10,),
        (10,),
    ]

    new_source = (
        Ward().patient("only").visits((0, 1), site="7").write(tmp_path / "later")
    )
    publish_chain_table(spark, new_source, output=str(warehouse_dir))
    assert collect_rows(spark.read.parquet(table_path).select("src_name")) == [(7,)]


def test_empty_source_tables_produce_empty_outputs(spark, tmp_path):
    inventory_df = Study(
        spark, write_source(tmp_path / "source"), output=str(tmp_path)
    ).run()
    expected = [
        (name, 0, len(columns), 0) for name, columns in outputs.output_columns().items()
    ]
    assert_same_rows(collect_rows(inventory_df), expected)


def test_resume_rebuilds_only_corrupt_or_stale_stages(spark, ward_source, tmp_path):
    out_dir = tmp_path / "out"

    def resume(*stages: str, **settings) -> list[str]:
        return resume_and_get_outcomes(
            Study(spark, ward_source, StudyConfig(**settings), str(out_dir)), *stages
        )

    assert resume("site_summary", "icu_cohort") == ["built"] * 3
    mtimes = get_file_mtimes(out_dir)
    summary = read_csv_rows(out_dir / outputs.SITE_SUMMARY)
    assert resume("site_summary", "icu_cohort") == ["reused"] * 3
    assert get_file_mtimes(out_dir) == mtimes

    # Truncate the file to simulate a crash mid-write.
    (part_file,) = (out_dir / outputs.SITE_SUMMARY).glob("part-*")
    part_file.write_text(part_file.read_text()[:-20])
    assert resume("site_summary", "icu_cohort") == ["reused", "built", "reused"]
    assert read_csv_rows(out_dir / outputs.SITE_SUMMARY) == summary

    Path(ward_source, "death.parquet").touch()
    assert resume("site_summary", "icu_cohort") == ["reused", "reused", "built"]
    Path(ward_source, "observation.parquet").touch()
    assert resume("site_summary") == ["built", "built"]
    assert resume("site_summary", gap_hours=12) == ["built", "built"]
    assert len(read_csv_rows(out_dir / outputs.CHAIN_TABLE)) == 2


def test_resume_parses_chain_table_at_most_once(spark, ward_source, tmp_path, scans):
    out_dir = tmp_path / "out"
    stages = ("site_summary", "site_thresholds", "icu_cohort")
    scratch_glob = files.join(scratch.get_shared_directory(spark), "*", "table-*")
    tables_before = files.glob(spark, scratch_glob)
    results = resume_study(Study(spark, ward_source, output=str(out_dir)), stages)
    assert [result.n_rows for result in results] == [3, 2, 2, 1]
    assert scans.count("csv") == 0

    for stage in stages:
        (out_dir / "_stages" / f"{stage}.json").unlink()
    assert (
        resume_and_get_outcomes(
            Study(spark, ward_source, output=str(out_dir)), *stages
        )[1:]
        == ["built"] * 3
    )
    assert scans.count("csv") == 1
    assert files.glob(spark, scratch_glob) == tables_before


def test_resume_validates_all_files_in_one_spark_job(
    spark, ward_source, tmp_path, monkeypatch
):
    study = Study(spark, ward_source, output=str(tmp_path))
    assert resume_and_get_outcomes(study, "site_summary") == ["built", "built"]
    df_class, calls = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: calls.append(df) or original_collect(df)
    )
    assert resume_and_get_outcomes(study, "site_summary") == ["reused", "reused"]
    assert len(calls) == 1

    for pattern in ("part-*", files.COMPLETE_MARKER):
        next((tmp_path / outputs.SITE_SUMMARY).glob(pattern)).unlink()
        assert resume_and_get_outcomes(study, "site_summary") == ["reused", "built"]


@pytest.mark.parametrize("empty", [False, True])
def test_outputs_from_stored_chains_match_standalone_steps(
    spark, source, tmp_path, empty
):
    source = write_source(tmp_path / "empty") if empty else source
    study = Study(spark, source, output=str(tmp_path))
    names = list(outputs.output_columns())
    results = resume_study(study)
    rows_by_output = {name: collect_rows(study.read(name)) for name in names}
    assert [result.n_rows for result in results] == [
        len(rows_by_output[name]) for name in names
    ]
    for stage in list(STAGES.values())[1:]:
        stage.build(study)
        assert_same_rows(
            collect_rows(study.read(stage.output)), rows_by_output[stage.output]
        )


def test_rejects_output_built_from_stale_stored_chains(spark, ward_source, tmp_path):
    study = Study(spark, ward_source, output=str(tmp_path))
    stored_chains_study = study.with_stored_chains(study.build_chain_table())
    Study(
        spark, ward_source, StudyConfig(gap_hours=12), str(tmp_path)
    ).build_chain_table()
    stored_chains_study.build_site_summary()
    with pytest.raises(FileNotFoundError, match="stale"):
        study.read(outputs.SITE_SUMMARY)


def test_study_runs_on_standard_omop_database(
    spark, small_source, monkeypatch, tmp_path
):
    monkeypatch.setenv("OMOP_JDBC_URL", f"jdbc:derby:memory:{uuid4().hex};create=true")
    monkeypatch.setenv("OMOP_SCHEMA", "omop")
    database = Database.from_environment()
    for name in OMOP_SCHEMAS:
        df = scan_table(spark, small_source, name).drop("load_date")
        jdbc.write_jdbc(df, database, f"stored_{name}")
        # Spark writes strings to Derby as CLOBs, which Derby can't compare, so cast to VARCHAR.
        columns = ", ".join(
            (
                f"CAST({column} AS VARCHAR(30000)) AS {column}"
                if dtype == "string"
                else column
            )
            for column, dtype in df.dtypes
        )
        with jdbc.connect(spark, database) as connection:
            view_ddl = (
                f"CREATE VIEW omop.{name} AS SELECT {columns} FROM omop.stored_{name}"
            )
            connection.createStatement().execute(view_ddl)
    assert (
        main(["run", "--resume", "--source", "database", "--output", str(tmp_path)])
        == 0
    )
    cohort_df = Study(spark, None, output=str(tmp_path)).read(outputs.COHORT)
    assert (
        assert_matches_sql_definition(
            cohort_df, connect_duckdb(small_source), "icu_cohort"
        )
        > 0
    )
