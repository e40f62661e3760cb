"""Maintain monitoring counts incrementally, without rereading events from earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.config import StudyConfig
from wardspan.functions.times import DAY, time_bucket
from wardspan.operators.frames import content_fingerprint, distinct_keys
from wardspan.operators.intervals import Segments
from wardspan.sources import files
from wardspan.sources.batch_log import BatchLog, shard_id
from wardspan.sources.job_folder import load_or_compute_json
from wardspan.stays import digests, monitoring
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS


def load_or_compute_frequent_codes(folder: str, events: DataFrame) -> list[int]:
    """Return the frequent codes from a job's first batch, which all of its digests must use."""
    codes_path = files.join(folder, "_common_codes")
    return load_or_compute_json(
        events.sparkSession, codes_path, lambda: digests.find_frequent_codes(events)
    )


class ChartingLog:
    """A log of each batch's event digests, sharded by chain start day."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path)

    def recount(
        self,
        chains: DataFrame,
        events: DataFrame,
        config: StudyConfig,
        batch_id: int,
        how: str = "inner",
    ) -> DataFrame:
        """Log a batch of ``events`` and return the affected chains with cumulative counts.

        ``chains`` must be a stored table containing at least the affected chains, and their bounds
        must never change. With ``how="left"``, intended for the first batch, the remaining chains
        are also returned, with counts of 0.

        Raises:
            ValueError: if ``batch_id`` was already logged with different events.
        """
        is_replay = batch_id < len(self._log)
        segments = Segments(chains.select(*CHAIN_WINDOW_COLUMNS))
        frequent_codes = load_or_compute_frequent_codes(self._log.path, events)
        batch_digests = monitoring.compute_window_digests(
            segments, events, [CHAIN_KEY, "chain_start"], frequent_codes
        )
        appended_digests = self._log.append(
            batch_digests,
            shard_id(CHAIN_KEY, time_bucket("chain_start", DAY)),
            batch_id,
        )
        shard_digests = self._log.read_near(appended_digests, appended_digests.schema)
        if is_replay and content_fingerprint(appended_digests) != content_fingerprint(
            shard_digests.filter(f"batch = {batch_id}")
        ):
            raise ValueError(
                f"Batch {batch_id} of {self._log.path} held other events before"
            )
        history = shard_digests.join(
            distinct_keys(appended_digests, [CHAIN_KEY]), CHAIN_KEY, "left_semi"
        )
        counts = digests.counts(digests.merge(history, [CHAIN_KEY]), [CHAIN_KEY])
        return monitoring.with_counts(chains, counts, config, how)
