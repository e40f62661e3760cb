"""Find each stay's peak 24-hour monitoring window, which the whole-stay rate can mask in long stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    row_number,
    sequence,
    struct,
)

from wardspan.functions.times import (
    DAY,
    MINUTE,
    bucket_start,
    minute_bucket,
    time_bucket,
)
from wardspan.operators.intervals import Segments
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS
from wardspan.stays.monitoring import compute_charting_counts

_DAY_MINUTES = DAY // MINUTE
_SLIDING_BLOCK_MINUTES = 4 * _DAY_MINUTES


def peak_monitoring_window(chains: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each chain's 24-hour window with the most charted minutes, taking the earliest on ties.

    A window that ends within the chain has the same count for every chain containing it, so full
    windows are ranked once per patient. Among windows truncated by the chain's end, the earliest
    contains all the others. Only these two candidates per chain need a full count.
    """
    truncated_start = greatest(
        "chain_start", minute_bucket(col("chain_end") - DAY) + MINUTE
    )
    bounds = chains.select(
        *CHAIN_WINDOW_COLUMNS, truncated_start.alias("cut_short_from")
    )
    segments = Segments(bounds, end="cut_short_from")
    sort_key = struct((-col("ahead")).alias("fewer"), "minute")
    segment_peaks = segments.summarize(
        _count_minutes_in_next_24h(measurements),
        "last_charted",
        [F.min(sort_key).alias("best")],
    )
    window_start = bucket_start("best.minute", MINUTE)
    full_windows = (
        segments.per_window(segment_peaks)
        .groupBy(*CHAIN_WINDOW_COLUMNS)
        .agg(F.min("best").alias("best"))
        .select(
            CHAIN_KEY,
            "person_id",
            greatest("chain_start", window_start).alias("chain_start"),
            (window_start + DAY).alias("chain_end"),
        )
    )
    truncated_windows = bounds.select(
        CHAIN_KEY, "person_id", "cut_short_from", "chain_end"
    ).toDF(*CHAIN_WINDOW_COLUMNS)
    candidates = materialize(full_windows.unionByName(truncated_windows))
    peak = struct(
        (-col("distinct_minute_events")).alias("fewer"),
        bucket_start("first_minute", MINUTE).alias("peak_start"),
        col("distinct_minute_events").alias("peak_minutes"),
        col("num_measurement_types").alias("peak_types"),
    )
    return (
        compute_charting_counts(candidates, measurements, [CHAIN_KEY, "chain_start"])
        .groupBy(CHAIN_KEY)
        .agg(F.min(peak).alias("peak"))
        .select(CHAIN_KEY, "peak.peak_start", "peak.peak_minutes", "peak.peak_types")
    )


def _count_minutes_in_next_24h(measurements: DataFrame) -> DataFrame:
    """Count each patient's charted minutes in the 24 hours starting at each charted ``minute``."""
    minutes = (
        measurements.dropna(subset="charted_at")
        .groupBy("person_id", time_bucket("charted_at", MINUTE).alias("minute"))
        .agg(F.max("charted_at").alias("last_charted"))
    )
    # Each block is a separate window partition, so it also needs a copy of the following day's rows.
    primary_block = floor(col("minute") / _SLIDING_BLOCK_MINUTES)
    previous_day_block = floor((col("minute") - _DAY_MINUTES) / _SLIDING_BLOCK_MINUTES)
    block_window = Window.partitionBy("person_id", "block").orderBy("minute")
    # Two cumulative frames run in linear time, whereas a sliding frame is recomputed for every row.
    cumulative_window = block_window.rangeBetween(
        Window.unboundedPreceding, _DAY_MINUTES - 1
    )
    next_24h_count = (
        count("*").over(cumulative_window) - row_number().over(block_window) + 1
    )
    return (
        minutes.withColumn(
            "block", explode(sequence(previous_day_block, primary_block))
        )
        .withColumn("ahead", next_24h_count)
        .filter(col("block") == primary_block)
    )
