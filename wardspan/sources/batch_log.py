"""An append-only table, sharded by patient so that reads can skip irrelevant files."""

import json
from bisect import bisect_left, bisect_right
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import StructType

from wardspan.operators.frames import empty_frame
from wardspan.sources import files
from wardspan.sources.scratch import materialize
from wardspan.sources.tiers import TieredStore

SHARDS = 1 << 18
PERIODS = 1024
ROWS_PER_FILE = 1_000_000


def shard_id(patient: Column | str, period: Column | None = None) -> Column:
    """Hash the patient to a shard, within the range for ``period`` modulo ``PERIODS`` if given.

    A period confines a batch to a small part of the log; without one, its patients hash across
    all shards.
    """
    if period is None:
        return pmod(F.hash(patient), lit(SHARDS))
    buckets = SHARDS // PERIODS
    return pmod(period, lit(PERIODS)) * buckets + pmod(F.hash(patient), lit(buckets))


class BatchLog:
    """A log of batches numbered from 0, stored in files that each cover a narrow shard range.

    Each directory holds consecutive batches, sorted by shard, and a file index. Directories are
    compacted using ``TieredStore``, and superseded ones are deleted if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tiers = TieredStore(spark, path)
        self._shards: WeakKeyDictionary[DataFrame, list[int]] = WeakKeyDictionary()

    def __len__(self) -> int:
        return self._tiers.end()

    def append(
        self, rows: DataFrame, shard: Column, batch_id: int, store: bool = True
    ) -> DataFrame:
        """Append ``rows`` with ``shard`` and ``batch`` columns and return them materialized.

        Appends are idempotent per batch id, because Spark replays interrupted batches.
        With ``store=False``, the rows are written directly to the log and returned unmaterialized.
        Use this for shuffle output that the caller only passes to ``read_near``.
        """
        metadata_cols = {
            "shard": shard.cast("int"),
            "batch": lit(batch_id).cast("long"),
        }
        batch_df = rows.withColumns(metadata_cols)
        next_batch_id = len(self)
        if store:
            batch_df = materialize(batch_df)
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.path} expects batch {next_batch_id} next, not {batch_id}"
            )
        if batch_id == next_batch_id:
            self._shards[batch_df] = self._write(batch_df, batch_id, batch_id + 1)
            if runs := self._tiers.due():
                merged = self.spark.read.schema(batch_df.schema).parquet(
                    *(run.path for run in runs)
                )
                self._write(merged, runs[0].first, runs[-1].end)
                self._tiers.remove_superseded()
        return batch_df

    def read_near(self, rows: DataFrame, schema: StructType) -> DataFrame:
        """Read all rows from the log files whose range covers any ``shard`` in ``rows``."""
        if (target_shards := self._shards.get(rows)) is None:
            target_shards = sorted(
                rows.select("shard").distinct().toArrow()["shard"].to_pylist()
            )
        paths = [
            files.join(run.path, name)
            for run in self._tiers.live()
            for name, low, high in json.loads(
                files.read_text(self.spark, _index_path(run.path))
            )
            if bisect_left(target_shards, low) < bisect_right(target_shards, high)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, first: int, end: int) -> list[int]:
        """Write a batch directory and its index, and return its sorted shard ids."""
        folder = self._tiers.claim(first, end)
        # The row hash lets a skewed shard be split across tasks.
        partitioned = rows.repartitionByRange("shard", F.hash(*rows.columns))
        writer = partitioned.sortWithinPartitions("shard").write
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            folder, mode="overwrite"
        )
        written = self.spark.read.schema(rows.schema).parquet(folder)
        # Shard ranges barely overlap between files, so this collects at most about SHARDS values.
        file_shards = (
            written.groupBy("_metadata.file_name").agg(collect_set("shard")).collect()
        )
        ranges = [(name, min(shards), max(shards)) for name, shards in file_shards]
        files.write_text(self.spark, _index_path(folder), json.dumps(ranges))
        files.mark_complete(self.spark, folder)
        return sorted({shard for _, shards in file_shards for shard in shards})


def _index_path(folder: str) -> str:
    return files.join(folder, "_shards.json")
