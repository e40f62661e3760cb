"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardspan import build_session
from wardspan.definitions import build_definition_query
from wardspan.sources.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def start_session(folder: Path) -> SparkSession:
    """Start a local Spark session in a time zone with DST; results must not depend on the time zone."""
    java_options = (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -Xms2g -XX:+UseParallelGC"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -XX:MetaspaceSize=512m -Duser.timezone=UTC -Dderby.stream.error.file={folder}/derby.log"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", spark_conf)


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for the ``job`` parameter of each selected test that uses the requesting fixture.

    A job on small tables leaves most cores idle, so running jobs concurrently is much faster.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_job, job)
        for job in (item.callspec.params["job"] for item in dependent_tests)
    }
    pool.shutdown(cancel_futures=True)


def at(hours: float) -> datetime:
    """Return the timestamp at the given offset in hours from 2024-01-01 00:00."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing fields with null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in INPUT_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(list(records), schema)


def write_source(folder: Path, **records_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each source table loaded under its own name."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{source}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, using Arrow to avoid conversion to the local time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, definition_name: str
) -> int:
    """Assert that a DataFrame's columns, types and rows match a SQL definition; return its row count."""
    expected = connection.cursor().sql(build_definition_query(definition_name))
    expected_types = (
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, expected_types)), df.dtypes
    actual = collect_rows(df)
    assert_same_rows(actual, expected.fetchall())
    return len(actual)
