"""Materialize intermediate results as tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics. Spark then broadcasts it only if it is small and otherwise shuffles it.

A table is deleted when its replacement is written, on request, when its scope exits, or when the
application ends. A long job therefore needs scratch space for only one step at a time.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from wardspan.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass
class Scope:
    """Tracks the tables materialized within a block so they can be deleted on exit."""

    outer: "Scope | None"
    tables: list[DataFrame] = field(default_factory=list)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude ``table`` from this scope's cleanup and move it to the outer scope, if any."""
        self.tables.remove(table)
        if self.outer:
            self.outer.tables.append(table)
        return table


_run_directories: dict[tuple[str, str], str] = {}
_run_directories_lock = threading.Lock()
_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)
_removers: WeakKeyDictionary[DataFrame, Callable[[], None]] = WeakKeyDictionary()


def get_shared_directory(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if directory:
        return directory
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    parent = get_shared_directory(spark)
    run_key = spark.sparkContext.applicationId, parent
    with _run_directories_lock:
        if run_key not in _run_directories:
            directory = files.join(parent, f"wardspan-{uuid4().hex}")
            files.create_temp_directory(spark, directory)
            _run_directories[run_key] = directory
    return files.join(_run_directories[run_key], f"{prefix}-{uuid4().hex}")


def materialize(
    rows: DataFrame, name: str | None = None, replacing: DataFrame | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    If ``name`` is given, also create or replace a temp view; named tables are exempt from scope
    cleanup. ``replacing`` is deleted only after the write, so ``rows`` may be derived from it.
    A failed write cleans up its partial output and leaves ``replacing`` intact.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, name or "table")
    with ExitStack() as on_failure:
        cleanup = on_failure.callback(files.make_folder(spark, path))
        rows.write.option(_SUCCESS_MARKER, False).parquet(path, mode="append")
        on_failure.pop_all()
    materialized = spark.read.schema(rows.schema).parquet(path)
    _removers[materialized] = cleanup
    if name:
        materialized.createOrReplaceTempView(name)
    elif scope := _scope.get():
        scope.tables.append(materialized)
    if replacing is not None:
        delete_materialized(replacing)
    return materialized


def materialize_and_count(
    rows: DataFrame, condition: Column, replacing: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass.

    Retried tasks may be counted twice, so rely only on whether the count is zero or nonzero.
    """
    observation = Observation()
    observed = rows.observe(observation, count_if(condition).alias("rows"))
    return materialize(observed, replacing=replacing), observation.get["rows"]


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. The tables must not be read again.

    Other DataFrames, such as inputs or those derived from a materialized table, are ignored.
    """
    for table in tables:
        if cleanup := _removers.pop(table, None):
            cleanup()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the block's materialized tables on exit or error, except those passed to ``keep``."""
    scope = Scope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        delete_materialized(*scope.tables)


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize and cache ``rows`` for repeated reads within a block, then clean up.

    Cached partitions lost with an executor are reloaded from the materialized table.
    """
    cached = materialize(rows).persist()
    try:
        yield cached
    finally:
        delete_materialized(cached.unpersist())
