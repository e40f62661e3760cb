"""Ingest the measurement feed into a deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    first,
    lit,
    struct,
    unix_date,
    when,
)

from wardspan.operators.frames import union_by_name
from wardspan.sources import files
from wardspan.sources.batch_log import BatchLog, shard_id
from wardspan.streaming.job import AppendOnlyTable, StreamJob, append_routed

MEASUREMENTS_TABLE = "measurements"
QUARANTINE_TABLE = "quarantine"


def create_measurement_ingest_job(feed: DataFrame, folder: str) -> StreamJob:
    """Create a job that deduplicates ``feed`` into ``MEASUREMENTS_TABLE``.

    Records without a timestamp go to ``QUARANTINE_TABLE`` instead. A redelivered record can arrive
    arbitrarily late, but it is an exact copy with the same ``load_date``, so seen IDs are logged
    by that date. The job's result is the union of both tables.
    """
    spark = feed.sparkSession
    id_col = "measurement_id"
    tables = {
        name: AppendOnlyTable(spark, files.join(folder, name), feed.schema)
        for name in (MEASUREMENTS_TABLE, QUARANTINE_TABLE)
    }
    log = BatchLog(spark, files.join(folder, "seen"))
    shard = shard_id(id_col, coalesce(unix_date("load_date"), lit(0)))
    route = when(col("measurement_datetime").isNotNull(), MEASUREMENTS_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    payload = struct(*(name for name in feed.columns if name != id_col))
    first_payloads = [
        first(when(route == name, payload), ignorenulls=True) for name in tables
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_ids = log.append(
            batch.select(id_col, "load_date").distinct(), shard, batch_id, store=False
        )
        seen_ids = log.read_near(incoming_ids, incoming_ids.schema).filter(
            col("batch") < batch_id
        )
        # Keep one record per ID and table. Grouping by the ID alone lets the join reuse the shuffle.
        new_records = (
            batch.groupBy(id_col)
            .agg(array(*first_payloads).alias("copies"))
            .join(seen_ids, id_col, "left_anti")
            .select(id_col, explode("copies").alias("copy"))
            .filter(col("copy").isNotNull())
            .select(id_col, "copy.*")
        )
        append_routed(
            tables, new_records.select(batch.columns), route, batch_id, folder
        )

    return StreamJob(
        feed,
        process_batch,
        folder,
        lambda: union_by_name(table.read() for table in tables.values()),
    )


def ingest_report(ingested: DataFrame) -> DataFrame:
    """Count stored and quarantined records per load date, plus stored ones that lack a value or are late."""
    is_stored = col("measurement_datetime").isNotNull()
    delay_days = datediff("load_date", col("measurement_datetime").cast("date"))
    return ingested.groupBy("load_date").agg(
        count_if(is_stored).alias("n_stored"),
        count_if(~is_stored).alias("n_quarantined"),
        count_if(is_stored & col("value_as_number").isNull()).alias("n_no_value"),
        count_if(delay_days > 1).alias("n_late"),
    )
