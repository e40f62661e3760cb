"""Streaming jobs that track monitoring intensity from measurements and observations."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import meets_monitoring_rule
from wardspan.functions.times import DAY, HOUR, bucket_start, time_bucket
from wardspan.sources import files
from wardspan.sources.batch_log import shard_id
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA
from wardspan.stays import digests, monitoring
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.streaming.chain_calendar import ChainCalendar
from wardspan.streaming.evidence import create_evidence_job
from wardspan.streaming.job import StreamJob
from wardspan.updates.charting_log import ChartingLog, load_or_compute_frequent_codes

ALERT_WINDOW = DAY
ALERT_SLIDE = timedelta(hours=6)
_PANES_PER_WINDOW = ALERT_WINDOW // ALERT_SLIDE
_WINDOWS_PER_PERIOD = 4 * DAY // ALERT_SLIDE

_MONITORING_COLUMNS = (
    CHAIN_KEY,
    *monitoring.COUNT_COLUMNS,
    "combined_min_events_per_hour",
    "icu_by_monitoring",
)
_ALERT_SCHEMA = {
    "person_id": "bigint",
    "window_start": "timestamp_ntz",
    "distinct_minutes": "bigint",
    "measurement_types": "bigint",
    "period": "bigint",
}


def create_chain_monitoring_job(
    calendar: ChainCalendar,
    events: DataFrame,
    folder: str,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> StreamJob:
    """Maintain the monitoring counts and flag for the chains in ``calendar`` from a stream of events.

    Each batch logs digests for the chains it affects, then recomputes those chains' totals from
    all of their digests.
    """
    spark = events.sparkSession
    columns = {name: CHAIN_MARKER_SCHEMA[name] for name in _MONITORING_COLUMNS}
    table = KeyedTable(
        spark, files.join(folder, "current"), columns, [CHAIN_KEY], keep_history=False
    )
    log = ChartingLog(spark, files.join(folder, "digests"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        chain_counts = log.recount(
            calendar.around(batch, "charted_at"), batch, config, batch_id
        )
        table.upsert(
            monitoring.with_monitoring_rates(chain_counts, config), version=batch_id
        )

    return StreamJob(events, process_batch, folder, table.read)


def monitoring_alerts(
    measurements: DataFrame, folder: str, config: StudyConfig = PROTOCOL_CONFIG
) -> StreamJob:
    """Maintain the 24-hour sliding windows in which a patient's charting meets the monitoring rule.

    No visit data is needed, so this works before a stay has ended. Rows are pre-aggregated once per
    pane (the interval between consecutive window starts), and each window combines its four panes.
    """
    keys = "person_id", "period"
    first_window = col("pane") - (_PANES_PER_WINDOW - 1)
    last_window = col("pane")
    period_bounds = (
        floor(window / _WINDOWS_PER_PERIOD) for window in (first_window, last_window)
    )
    periods = explode(sequence(*period_bounds))

    def compute_alert_windows(history: DataFrame) -> DataFrame:
        panes = digests.compact_digests(digests.merge(history, [*keys, "pane"]))
        windowed = panes.withColumn(
            "window", explode(sequence(first_window, last_window))
        )
        period_windows = windowed.filter(
            floor(col("window") / _WINDOWS_PER_PERIOD) == col("period")
        )
        window_counts = digests.aggregate_compacted_counts(
            period_windows, [*keys, "window"]
        ).select(
            *keys,
            bucket_start("window", ALERT_SLIDE).alias("window_start"),
            col("distinct_minute_events").alias("distinct_minutes"),
            col("num_measurement_types").alias("measurement_types"),
        )
        rate = col("distinct_minutes") / (ALERT_WINDOW / HOUR)
        return window_counts.filter(
            meets_monitoring_rule(rate, col("measurement_types"), config)
        )

    def build_pane_digests(batch: DataFrame) -> DataFrame:
        panes = digests.digest(
            batch, ["person_id", "pane"], load_or_compute_frequent_codes(folder, batch)
        )
        return panes.withColumn("period", periods)

    pane = time_bucket("charted_at", ALERT_SLIDE)
    bucketed_events = digests.with_minute(
        measurements.dropna(subset="charted_at")
    ).withColumn("pane", pane)
    shard = shard_id("person_id", col("period"))
    job = create_evidence_job(
        bucketed_events,
        folder,
        _ALERT_SCHEMA,
        keys,
        build_pane_digests,
        shard,
        compute_alert_windows,
    )
    return replace(job, result=lambda: job.result().drop("period"))
