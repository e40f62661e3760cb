"""Monitoring evidence of intensive care: counts and hourly rates of charted events per stay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import combined_rate, meets_monitoring_rule
from wardspan.functions.numbers import hourly_rate
from wardspan.functions.times import elapsed
from wardspan.operators.frames import fill_zero, union_by_name
from wardspan.operators.intervals import SEGMENT, Segments
from wardspan.session import run_concurrently
from wardspan.sources.tables import ClinicalTables
from wardspan.stays import digests
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS

COUNT_COLUMNS = (
    "num_measurements",
    "num_measurement_types",
    "distinct_minute_events",
    "num_observations",
    "obs_distinct_minute_events",
)


def read_charted_measurements(tables: ClinicalTables) -> DataFrame:
    """Read measurements as ``person_id``, ``charted_at`` and ``code``, with ``measured`` true."""
    columns = "person_id", "measurement_datetime", "measurement_concept_id"
    events = tables.read("measurement", *columns).toDF(
        "person_id", "charted_at", "code"
    )
    return events.withColumn("measured", lit(True))


def read_charted_events(tables: ClinicalTables) -> DataFrame:
    """Read the union of measurements and observations. Observation codes are not used."""
    observations = tables.read("observation", "person_id", "observation_datetime")
    observation_events = observations.toDF("person_id", "charted_at").withColumn(
        "measured", lit(False)
    )
    return union_by_name([read_charted_measurements(tables), observation_events])


def _assign_events_to_segments(segments: Segments, events: DataFrame) -> DataFrame:
    # Segment assignment may shuffle every event, so add the minute column afterwards.
    return digests.with_minute(segments.locate(events, "charted_at"))


def compute_window_digests(
    segments: Segments,
    events: DataFrame,
    keys: Sequence[str],
    frequent_codes: Sequence[int],
) -> DataFrame:
    """Compute merged digests per window, processing each event once even if windows overlap."""
    segment_events = _assign_events_to_segments(segments, events)
    return digests.merge(
        segments.per_window(digests.digest(segment_events, SEGMENT, frequent_codes)),
        keys,
    )


def compute_charting_counts(
    windows: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``first_minute`` for each window with at least one event.

    Minute bitmaps are reduced to counts per segment before the rollup to windows, so they are
    shuffled only once.
    """
    segments, frequent_codes = run_concurrently(
        events.sparkSession,
        lambda: Segments(windows),
        lambda: digests.find_frequent_codes(events),
    )
    minute = col("minute")
    shared_minute = when(segments.holds_bound(minute), minute)
    segment_events = _assign_events_to_segments(segments, events).withColumn(
        "shared_minute", shared_minute
    )
    segment_digests = digests.digest(
        segment_events, [*SEGMENT, "shared_minute"], frequent_codes
    )
    compacted_digests = digests.compact_digests(segment_digests, "shared_minute")
    return digests.aggregate_compacted_counts(
        segments.per_window(compacted_digests), keys
    )


def with_counts(
    chains: DataFrame, counts: DataFrame, config: StudyConfig, how: str
) -> DataFrame:
    """Join ``COUNT_COLUMNS`` to chains, counting measurements once or per visit as configured."""
    joined = fill_zero(
        chains.join(counts.select(CHAIN_KEY, *COUNT_COLUMNS), CHAIN_KEY, how),
        COUNT_COLUMNS,
    )
    if config.count_measurements_once:
        return joined
    return joined.withColumn(
        "num_measurements", col("num_measurements") * col("n_visits")
    )


def monitoring_intensity(
    chains: DataFrame, events: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` to every chain, using ``events`` from ``read_charted_events``."""
    counts = compute_charting_counts(
        chains.select(*CHAIN_WINDOW_COLUMNS), events, [CHAIN_KEY]
    )
    return with_counts(chains, counts, config, "left")


def with_monitoring_rates(
    chains: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add length of stay, the four hourly rates and the monitoring flag to chains with counts."""
    los_hours = col("hospital_los_hours")
    measurement_rate = hourly_rate(col("distinct_minute_events"), los_hours)
    observation_rate = hourly_rate(col("obs_distinct_minute_events"), los_hours)
    overall_rate = combined_rate(measurement_rate, observation_rate)
    chains_with_los = chains.withColumn(
        "hospital_los_hours", elapsed("chain_start", "chain_end")
    )
    return chains_with_los.withColumns(
        {
            "meas_per_hour": hourly_rate(col("num_measurements"), los_hours),
            "meas_min_events_per_hour": measurement_rate,
            "obs_min_events_per_hour": observation_rate,
            "combined_min_events_per_hour": overall_rate,
            "icu_by_monitoring": meets_monitoring_rule(
                overall_rate, col("num_measurement_types"), config
            ),
        }
    )
