"""Streaming jobs for glucose readings and insulin doses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, sequence
from pyspark.sql.types import StructType

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.times import DAY, MICROSECOND, time_bucket
from wardspan.glucose import first_day
from wardspan.glucose.course import RESPONSE_WINDOW
from wardspan.operators.frames import distinct_keys, union_by_name
from wardspan.operators.intervals import events_in_window
from wardspan.operators.timeseries import with_hold_durations, deduplicate_readings
from wardspan.sources import files
from wardspan.sources.batch_log import BatchLog, shard_id
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.streaming.chain_calendar import ChainCalendar
from wardspan.streaming.evidence import create_evidence_job
from wardspan.streaming.job import AppendOnlyTable, StreamJob

_DOSE_READING_SCHEMA = (
    "drug_exposure_id bigint, measurement_id bigint, person_id bigint, dose_time timestamp_ntz,"
    " reading_time timestamp_ntz, glucose double"
)
_FIRST_DAY_GLUCOSE_SCHEMA = {
    CHAIN_KEY: "string",
    "twa_glucose": "double",
    "first_measurement": "timestamp_ntz",
    "glucose_category_twa": "string",
}


def first_day_glucose(
    calendar: ChainCalendar,
    readings: DataFrame,
    folder: str,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> StreamJob:
    """Maintain first-day glucose for the chains in ``calendar`` from a stream of ``readings``.

    A late reading changes the previous reading's hold duration, so the time-weighted average can't
    be updated incrementally. First-day readings are logged, and a chain's average is recomputed
    whenever it receives a new one.
    """
    reading_cols = "reading_time", "glucose"

    def compute_weighted_average(history: DataFrame) -> DataFrame:
        deduplicated = deduplicate_readings(
            history, [CHAIN_KEY, "window_end"], *reading_cols
        )
        return first_day.first_day_glucose(
            with_hold_durations(deduplicated, [CHAIN_KEY], *reading_cols), config
        )

    def extract_first_day_readings(batch: DataFrame) -> DataFrame:
        deduplicated = materialize(
            deduplicate_readings(batch, ["person_id"], *reading_cols)
        )
        chains = calendar.around(deduplicated, "reading_time")
        matched = first_day.join_first_day_readings(chains, deduplicated, config)
        return matched.select(CHAIN_KEY, "window_end", *reading_cols)

    shard = shard_id(CHAIN_KEY, time_bucket("window_end", DAY))
    return create_evidence_job(
        readings,
        folder,
        _FIRST_DAY_GLUCOSE_SCHEMA,
        [CHAIN_KEY],
        extract_first_day_readings,
        shard,
        compute_weighted_average,
    )


def hypoglycemia_after_insulin(
    doses: DataFrame,
    readings: DataFrame,
    folder: str,
    config: StudyConfig = PROTOCOL_CONFIG,
    response_window: timedelta = RESPONSE_WINDOW,
) -> StreamJob:
    """Join each dose to low readings up to ``response_window`` later, regardless of arrival order.

    Doses and low readings are logged by patient and day, with each dose repeated for every day its
    window overlaps. A pair is written by the first batch in which both records are available.
    """
    spark = doses.sparkSession
    join_keys = ["person_id", "day"]
    log = BatchLog(spark, files.join(folder, "evidence"))
    pairs_table = AppendOnlyTable(
        spark, files.join(folder, "pairs"), StructType.fromDDL(_DOSE_READING_SCHEMA)
    )
    # The window excludes the dose time and includes its end time.
    window_start = col("dose_time") + MICROSECOND
    window_bounds = {
        "watch_from": window_start,
        "watch_to": window_start + response_window,
    }
    window_days = explode(
        sequence(*(time_bucket(bound, DAY) for bound in window_bounds.values()))
    )
    low_readings = readings.filter(col("glucose") < config.normal_glucose[0])
    streams = (
        doses.withColumn("day", window_days),
        low_readings.withColumn("day", time_bucket("reading_time", DAY)),
    )

    def deduplicate_with_first_batch(
        history: DataFrame, stream: DataFrame, time_col: str
    ) -> DataFrame:
        rows = history.filter(col(time_col).isNotNull())
        return rows.groupBy(stream.columns).agg(
            F.min("batch").alias(f"{time_col}_batch")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        added = log.append(batch, shard_id("person_id", col("day")), batch_id)
        candidates = log.read_near(added, added.schema)
        history = materialize(
            candidates.join(distinct_keys(added, join_keys), join_keys, "left_semi")
        )
        dose_windows = deduplicate_with_first_batch(
            history, streams[0], "dose_time"
        ).withColumns(window_bounds)
        logged_readings = deduplicate_with_first_batch(
            history, streams[1], "reading_time"
        )
        matched = events_in_window(
            dose_windows,
            logged_readings,
            "reading_time",
            *window_bounds,
            keys=join_keys,
        )
        is_new = greatest("dose_time_batch", "reading_time_batch") == batch_id
        pairs_table.append(matched.filter(is_new), batch_id)

    return StreamJob(union_by_name(streams), process_batch, folder, pairs_table.read)
