"""File utilities that work on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"
_STATE = "_STATE"


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``, since Spark's ``_SUCCESS`` can be disabled."""
    write_text(spark, join(folder, COMPLETE_MARKER), "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return exists(spark, join(folder, COMPLETE_MARKER))


@contextmanager
def rewriting(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as unfinished until the writes in the ``with`` block succeed."""
    write_text(spark, join(folder, _STATE), "writing")
    yield
    write_text(spark, join(folder, _STATE), "finished")


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Return whether a ``rewriting`` block for ``folder`` is still in progress or has failed."""
    state_path = join(folder, _STATE)
    return exists(spark, state_path) and read_text(spark, state_path) != "finished"


def was_rewritten(spark: SparkSession, folder: str) -> bool:
    """Return whether a ``rewriting`` block was ever started for ``folder``."""
    return exists(spark, join(folder, _STATE))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the path, size and modification time of every data file in ``paths``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", "modificationTime")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directory if needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new directory and return a callback that deletes it.

    This module can only delete directories that it created.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def try_rename_directory(spark: SparkSession, path: str, target: str) -> bool:
    """Rename a directory unless ``target`` exists, and return whether the rename succeeded."""
    fs, source_path = _resolve(spark, path)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        return False
    fs.mkdirs(target_path.getParent())
    return fs.rename(source_path, target_path)


def create_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    make_folder(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
