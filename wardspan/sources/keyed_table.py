"""Upserts and deletes on plain Parquet, for the incremental and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from wardspan.operators.frames import distinct_keys, empty_frame, union_by_name
from wardspan.sources import files
from wardspan.sources.schemas import Columns, to_ddl
from wardspan.sources.tiers import BatchRange, TieredStore


class KeyedTable:
    """A versioned, merge-on-read table that supports upserts and deletes by key.

    Each update is a numbered version in its own directory and becomes visible only once marked
    complete, so an interrupted job leaves the table unchanged. A version holds only the changed
    keys, so write cost scales with the size of the change. Versions are compacted using
    ``TieredStore`` to bound read amplification; superseded ones are needed only for time travel.
    With ``keep_history=False``, those written by this instance are deleted at the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        keep_history: bool = True,
    ):
        self.spark = spark
        self.columns = columns
        self.keys = list(keys)
        self.keep_history = keep_history
        self._tiers = TieredStore(spark, path)

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if the table was never written."""
        return end - 1 if (end := self._tiers.end()) else None

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot of the latest version or of ``as_of``. Later updates don't affect it."""
        runs = self._tiers.live(None if as_of is None else as_of + 1)
        if not runs:
            return empty_frame(self.spark, StructType.fromDDL(to_ddl(self.columns)))
        return self._merged(runs).select(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df.select(*self.columns), 0, self._tiers.end() + 1)

    def upsert(
        self,
        df: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete all existing rows whose key is in ``df`` or ``deletes``, then insert ``df``.

        Streaming jobs pass their batch id as ``version`` so that replayed batches are skipped.
        """
        next_version = self._tiers.end()
        version = next_version if version is None else version
        if version < next_version:
            return
        delete_keys = [] if deletes is None else [distinct_keys(deletes, self.keys)]
        tombstones = [keys.withColumn("_removal", lit(True)) for keys in delete_keys]
        self._commit(
            union_by_name([df.select(*self.columns), *tombstones]),
            next_version,
            version + 1,
        )
        self._merge(self._tiers.due())

    def compact(self) -> None:
        """Compact the current rows into one Parquet directory, omitting superseded rows."""
        self._merge(self._tiers.live())

    def _merge(self, runs: list[BatchRange]) -> None:
        if len(runs) > 1:
            if not self.keep_history:
                self._tiers.remove_superseded()
            self._commit(self._merged(runs), runs[0].first, runs[-1].end)

    def _merged(self, runs: list[BatchRange]) -> DataFrame:
        """Return each key's rows from its latest run, keeping tombstones if older runs remain."""
        reader = self.spark.read.schema(to_ddl({**self.columns, "_removal": "boolean"}))
        df = reader.parquet(runs[0].path)
        if len(runs) > 1:
            deltas = union_by_name(
                reader.parquet(run.path).withColumn("_run", lit(run.end))
                for run in runs[1:]
            )
            latest_runs = deltas.groupBy(self.keys).agg(F.max("_run").alias("_run"))
            latest_deltas = deltas.join(
                latest_runs, [*self.keys, "_run"], "left_semi"
            ).drop("_run")
            df = union_by_name(
                [df.join(latest_runs, self.keys, "left_anti"), latest_deltas]
            )
        return (
            df if runs[0].first else df.filter(isnull("_removal")).select(*self.columns)
        )

    def _commit(self, df: DataFrame, first: int, end: int) -> None:
        folder = self._tiers.claim(first, end)
        df.write.parquet(folder, mode="overwrite")
        files.mark_complete(self.spark, folder)
