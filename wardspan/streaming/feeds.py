"""Read the input tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardspan.operators.frames import content_fingerprint
from wardspan.sources import files
from wardspan.sources.schemas import INPUT_SCHEMAS, build_sentinel_schema
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables

MAX_BATCH_BYTES = 32 << 30
MIN_BATCHES = 3
_MIN_ROWS_PER_TASK = 100_000
_SOURCE_FINGERPRINT_FILE = "_SOURCE"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, to be read through ``ClinicalTables``.

    Each batch is limited to ``batch_bytes``, except that a larger file forms a batch of its own.
    """
    reader = spark.readStream.schema(build_sentinel_schema(INPUT_SCHEMAS[table]))
    # The default maxFileAge skips files modified more than a week before the newest file.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        folder
    )


def replay(
    tables: ClinicalTables,
    table: str,
    folder: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    follow: bool = True,
) -> DataFrame:
    """Replay a stored table as a stream of several batches to backfill a streaming job.

    A directory is streamed in place if it has enough files, or if ``follow`` is set so that later
    runs pick up new files. Any other table is copied to files under ``folder``, and each later run
    appends only the table's new rows.

    Raises:
        ValueError: if previously streamed rows of a copied table were deleted or modified.
    """
    spark, path = tables.spark, tables.path(table)
    df = tables.read(table, keep_nan=True)
    is_directory = path is not None and files.is_folder(spark, path)
    if not (
        is_directory and (follow or files.listing(spark, [path]).count() >= MIN_BATCHES)
    ):
        copy_dir = files.join(folder, "feeds", table)
        _copy_new_rows(df, content_fingerprint(tables.identity(table)), copy_dir)
        path = files.join(copy_dir, "*")
    total_bytes = files.listing(spark, [path]).agg(F.sum("length")).first()[0] or 1
    return read_parquet_stream(
        spark, path, table, min(math.ceil(total_bytes / MIN_BATCHES), batch_bytes)
    )


def _copy_new_rows(df: DataFrame, fingerprint: str, copy_dir: str) -> None:
    """Write rows missing from ``copy_dir`` to a new numbered subdirectory if ``fingerprint`` changed."""
    spark = df.sparkSession
    markers = files.glob(spark, files.join(copy_dir, "*", files.COMPLETE_MARKER))
    completed_dirs = [marker.rpartition("/")[0] for marker in markers]
    if completed_dirs:
        if (
            files.read_text(
                spark, files.join(completed_dirs[-1], _SOURCE_FINGERPRINT_FILE)
            )
            == fingerprint
        ):
            return
        copied_rows = spark.read.schema(df.schema).parquet(*completed_dirs)
        if not copied_rows.exceptAll(df).isEmpty():
            raise ValueError(
                f"The source no longer has all the rows in {copy_dir}; use a new folder"
            )
        df = materialize(df.exceptAll(copied_rows))
    increment_dir = files.join(copy_dir, f"{len(completed_dirs):06d}")
    _split_into_files(df, increment_dir)
    files.write_text(
        spark, files.join(increment_dir, _SOURCE_FINGERPRINT_FILE), fingerprint
    )
    files.mark_complete(spark, increment_dir)


def _split_into_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` in row order to enough files for each batch to fully utilize the cluster."""
    rows_per_batch = math.ceil(df.count() / MIN_BATCHES)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = min(
        rows_per_batch, max(rows_per_batch // parallelism, _MIN_ROWS_PER_TASK)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder, mode="overwrite"
    )
