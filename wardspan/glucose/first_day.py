"""Glucose and insulin exposure during the first day of a stay.

The glucose window is clipped to the end of the stay. The insulin window covers the full 24 hours,
even if the stay is shorter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    explode_outer,
    floor,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import glucose_category, insulin_band, insulin_bin
from wardspan.functions.numbers import sum_or_zero
from wardspan.functions.times import HOUR, capped_window_end, elapsed, to_hours
from wardspan.glucose.events import get_timed_glucose_readings, harmonize_glucose
from wardspan.operators.frames import fill_zero
from wardspan.operators.intervals import (
    events_in_first_hours,
    events_in_first_hours_clipped,
)
from wardspan.operators.timeseries import (
    with_hold_durations,
    deduplicate_readings,
    time_weighted_average,
)
from wardspan.session import run_concurrently
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS, materialize_chains


def insulin_count(
    chains: DataFrame, doses: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count first-day insulin doses per chain, omitting chains with no doses."""
    first_day_doses = events_in_first_hours(
        chains.select(*CHAIN_WINDOW_COLUMNS), doses, "dose_time", config.exposure
    )
    return first_day_doses.groupBy(CHAIN_KEY).agg(
        F.count("*").cast("int").alias("insulin_count")
    )


def with_insulin_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each chain's ``insulin_count`` (0 if missing) and the corresponding band and bin."""
    count = col("insulin_count")
    return fill_zero(df.join(counts, CHAIN_KEY, "left"), ["insulin_count"]).withColumns(
        {"insulin_adm_cat_24h": insulin_band(count), "insulin_bin": insulin_bin(count)}
    )


def join_first_day_readings(
    chains: DataFrame, readings: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Join each reading to every chain whose first-day window contains it, adding ``window_end``."""
    windows = chains.select(*CHAIN_WINDOW_COLUMNS)
    return events_in_first_hours_clipped(
        windows, readings, "reading_time", config.exposure
    )


def glucose_holds(
    chains: DataFrame, readings: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return each chain's first-day hold intervals, over which a glucose value is carried forward.

    Duplicates and timestamp ties are resolved first to avoid shuffling them and joining them to
    every chain.
    """
    deduplicated = deduplicate_readings(
        readings, ["person_id"], "reading_time", "glucose"
    )
    matched = join_first_day_readings(chains, deduplicated, config)
    return with_hold_durations(matched, [CHAIN_KEY], "reading_time", "glucose")


def get_all_glucose_holds(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute ``glucose_holds`` for every stay in ``tables``."""
    chains, readings = run_concurrently(
        tables.spark,
        lambda: materialize_chains(tables, config),
        lambda: get_timed_glucose_readings(tables),
    )
    return glucose_holds(chains, readings, config)


def first_day_glucose(
    holds: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each chain's time-weighted average glucose, category and first usable reading time."""
    return (
        holds.groupBy(CHAIN_KEY)
        .agg(
            time_weighted_average("glucose").alias("twa_glucose"),
            F.min("hold_start").alias("first_measurement"),
        )
        .withColumn(
            "glucose_category_twa", glucose_category(col("twa_glucose"), config)
        )
    )


def first_day_glucose_harmonized(
    chains: DataFrame, readings: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute raw and harmonized time-weighted glucose averages in a single pass.

    The raw average ignores units. The harmonized average converts to mg/dL and excludes implausible
    values. ``readings`` must include ``unit_source_value``.
    """
    harmonized = harmonize_glucose(col("glucose"), col("unit_source_value"), config)
    readings = readings.withColumn("harmonized", harmonized)
    deduplicated = deduplicate_readings(
        readings, ["person_id"], "reading_time", "glucose", "harmonized"
    )
    variants = create_map(lit(False), "glucose", lit(True), "harmonized")
    series = join_first_day_readings(chains, deduplicated, config).select(
        CHAIN_KEY,
        "window_end",
        "reading_time",
        explode(variants).alias("cleaned", "glucose"),
    )
    return (
        with_hold_durations(series, [CHAIN_KEY, "cleaned"], "reading_time", "glucose")
        .groupBy(CHAIN_KEY, "cleaned")
        .agg(time_weighted_average("glucose").alias("average"))
        .groupBy(CHAIN_KEY)
        .agg(
            F.max(when(~col("cleaned"), col("average"))).alias("twa_glucose"),
            F.max(when(col("cleaned"), col("average"))).alias("twa_harmonized"),
        )
        .withColumn(
            "category_harmonized", glucose_category(col("twa_harmonized"), config)
        )
    )


def glucose_time_in_range(
    holds: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each chain's first-day variability and hours below, in and above the normal range."""
    low, high = config.normal_glucose
    glucose = col("glucose")
    seconds = col("hold_seconds")

    def sum_hours(condition: Column) -> Column:
        return to_hours(sum_or_zero(when(condition, seconds)))

    # Center on the mean before squaring, for numerical stability when the values barely vary.
    chain_window = Window.partitionBy(CHAIN_KEY)
    mean = F.sum(glucose * seconds).over(chain_window) / F.sum(seconds).over(
        chain_window
    )
    variance = F.sum(F.pow("distance", 2) * seconds) / F.sum(seconds)
    stddev = when(F.min(glucose) == F.max(glucose), 0.0).otherwise(sqrt(variance))
    hours_in_range = sum_hours(glucose.between(low, high))
    return (
        holds.withColumn("distance", glucose - mean)
        .groupBy(CHAIN_KEY)
        .agg(
            sum_hours(glucose < low).alias("hours_below"),
            hours_in_range.alias("hours_in_range"),
            sum_hours(glucose > high).alias("hours_above"),
            (hours_in_range / to_hours(F.sum(seconds))).alias("share_in_range"),
            F.min(glucose).alias("min_glucose"),
            F.max(glucose).alias("max_glucose"),
            stddev.alias("weighted_sd"),
        )
    )


def hourly_glucose_grid(
    chains: DataFrame,
    holds: DataFrame,
    doses: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> DataFrame:
    """Resample glucose hourly from admission and count the doses in each following hour."""

    def ceil_hour_index(timestamp: Column | str) -> Column:
        return ceil(elapsed("chain_start", timestamp)).cast("int")

    # Both maps have at most one entry per hour of the first day.
    first_hour = ceil_hour_index("hold_start")
    last_hour = ceil_hour_index("hold_end") - 1
    covered_hour = explode_outer(
        when(first_hour <= last_hour, sequence(first_hour, last_hour))
    )
    map_entry = when(col("hour").isNotNull(), struct("hour", "glucose"))
    glucose_by_hour = (
        holds.withColumn("hour", covered_hour)
        .groupBy(CHAIN_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("glucose_at"))
    )
    doses_by_hour = (
        events_in_first_hours(
            chains.select(*CHAIN_WINDOW_COLUMNS), doses, "dose_time", config.exposure
        )
        .groupBy(
            CHAIN_KEY,
            floor(elapsed("chain_start", "dose_time")).cast("int").alias("hour"),
        )
        .count()
        .groupBy(CHAIN_KEY)
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("doses_at"))
    )
    num_hours = ceil_hour_index(
        capped_window_end("chain_start", config.exposure, "chain_end")
    )
    hour_index = col("hour_index")
    return (
        chains.join(glucose_by_hour, CHAIN_KEY)
        .join(doses_by_hour, CHAIN_KEY, "left")
        .withColumn("hour_index", explode(sequence(lit(0), num_hours - 1)))
        .select(
            CHAIN_KEY,
            hour_index,
            (col("chain_start") + lit(HOUR) * hour_index).alias("grid_time"),
            try_element_at("glucose_at", hour_index).alias("glucose"),
            coalesce(try_element_at("doses_at", hour_index), lit(0)).alias(
                "insulin_doses"
            ),
        )
    )


def first_day_measurement_summary(
    chains: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Summarize first-day measurements per chain and measurement concept.

    Reports the hold count, the min, max, earliest and latest values, and the time-weighted average.
    """
    concept_col = "measurement_concept_id"
    readings = (
        tables.read(
            "measurement",
            "person_id",
            concept_col,
            "measurement_datetime",
            "value_as_number",
        )
        .toDF("person_id", concept_col, "reading_time", "value")
        .filter(col(concept_col).isNotNull())
    )
    # Most rows fall outside any first-day window, so here it is cheaper to join, then deduplicate.
    matched = join_first_day_readings(chains, readings, config)
    deduplicated = deduplicate_readings(
        matched, [CHAIN_KEY, concept_col, "window_end"], "reading_time", "value"
    )
    return (
        with_hold_durations(
            deduplicated, [CHAIN_KEY, concept_col], "reading_time", "value"
        )
        .groupBy(CHAIN_KEY, concept_col)
        .agg(
            F.count("*").alias("n_holds"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            min_by("value", "hold_start").alias("earliest_value"),
            max_by("value", "hold_start").alias("latest_value"),
            time_weighted_average("value").alias("twa_value"),
        )
    )
