"""Start, stop and resume a streaming job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardspan.operators.frames import empty_frame
from wardspan.session import temporary_settings
from wardspan.sources import files
from wardspan.sources.scratch import scratch_scope

# Keep keyed state on the executors' local disks and checkpoint only the changelog to shared storage.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with one directory per batch, so that replaying a batch is idempotent."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's directory."""
        return files.join(self.path, f"batch={batch_id}")

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.is_complete(self.spark, self.folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has(batch_id):
            df.select(self.schema.names).write.parquet(
                self.folder(batch_id), mode="overwrite"
            )
            files.mark_complete(self.spark, self.folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = files.glob(
            self.spark, files.join(self.path, "batch=*", files.COMPLETE_MARKER)
        )
        if not markers:
            return empty_frame(self.spark, self.schema)
        batch_dirs = (marker.rpartition("/")[0] for marker in markers)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)


def append_routed(
    tables: Mapping[str, AppendOnlyTable],
    df: DataFrame,
    route: Column,
    batch_id: int,
    folder: str,
) -> None:
    """Append each row of a batch to the table named by ``route``, evaluating ``df`` only once.

    Rows are written to a staging directory under ``folder``, which must be on the same file system
    as the tables. Each partition is then moved into its target table.
    """
    if all(table.has(batch_id) for table in tables.values()):
        return
    spark = df.sparkSession
    staging_dir = files.join(folder, f"staging-{uuid4().hex}")
    # One extra writer lets tasks skip sorting by route. This only affects the stream's own session.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(tables) + 1)
    remove_staging = files.make_folder(spark, staging_dir)
    try:
        df.withColumn("route", route).write.partitionBy("route").parquet(
            staging_dir, mode="append"
        )
        for name, table in tables.items():
            partition_dir, partition_df = files.join(
                staging_dir, f"route={name}"
            ), empty_frame(spark, table.schema)
            if files.exists(spark, partition_dir):
                partition_df = spark.read.schema(table.schema).parquet(partition_dir)
                if files.try_rename_directory(
                    spark, partition_dir, table.folder(batch_id)
                ):
                    files.mark_complete(spark, table.folder(batch_id))
            # No-op unless the partition is empty or an interrupted attempt left the target directory.
            table.append(partition_df, batch_id)
    finally:
        remove_staging()


@dataclass(frozen=True)
class StreamJob:
    """An input stream, its per-batch ``update`` callback, and the result table stored in ``folder``.

    A job started on a previously used folder resumes from the last checkpoint.
    """

    feed: DataFrame
    update: Callable[[DataFrame, int], None]
    folder: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.update(batch, batch_id)

        checkpoint_dir = files.join(self.folder, "progress")
        writer = self.feed.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        with temporary_settings(self.feed.sparkSession, _STATE_STORE_SETTINGS):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .outputMode("update")
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
