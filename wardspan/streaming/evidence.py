"""Log the evidence from a stream and recompute the results affected by each new batch."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from wardspan.sources import files
from wardspan.sources.batch_log import BatchLog
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import Columns
from wardspan.streaming.job import StreamJob

ROWS_PER_TASK = 200_000


def create_evidence_job(
    feed: DataFrame,
    folder: str,
    columns: Columns,
    keys: Sequence[str],
    extract_evidence: Callable[[DataFrame], DataFrame],
    shard: Column,
    compute_results: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Create a job that logs each batch's evidence and upserts results for the affected ``keys``.

    ``compute_results`` receives the full evidence history for a batch's keys and returns their
    result rows, so the table is independent of arrival order and batch boundaries. ``shard`` must
    be the same for all evidence with the same key.
    """
    spark = feed.sparkSession
    table = KeyedTable(
        spark, files.join(folder, "current"), columns, keys, keep_history=False
    )
    log = BatchLog(spark, files.join(folder, "evidence"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        added = log.append(extract_evidence(batch), shard, batch_id)
        history = log.read_near(added, added.schema).drop("shard", "batch")
        table.upsert(
            compute_results(_get_affected_history(history, added, table.keys)),
            version=batch_id,
        )

    return StreamJob(feed, process_batch, folder, table.read)


def _get_affected_history(
    history: DataFrame, added: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``history`` for the keys in ``added``, repartitioned by key.

    Partitions are explicitly sized to at most about ``ROWS_PER_TASK`` rows. Spark would size them
    by compressed bytes, which greatly underestimates the memory the evidence needs once grouped.
    """
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(history.count() / ROWS_PER_TASK), parallelism)
    affected_keys = added.select(keys).repartition(num_partitions, *keys).distinct()
    # Use an inner join: Spark would push a semi-join below the repartition and shuffle history twice.
    return history.repartition(num_partitions, *keys).join(affected_keys, keys)
