"""Glucose trajectories beyond the first day: insulin response and hypoglycemia episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.times import DAY, time_bucket
from wardspan.operators.intervals import events_in_window
from wardspan.operators.scans import (
    AsOfSpec,
    RunningAggregate,
    asof_join,
    running_aggregates,
)
from wardspan.operators.timeseries import deduplicate_readings
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS

RESPONSE_WINDOW = timedelta(hours=6)


def insulin_glucose_response(
    doses: DataFrame, readings: DataFrame, tolerance: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """As-of join each dose to the last reading at or before it and the first reading after it.

    Only readings within ``tolerance`` of the dose are matched.
    """
    specs = {
        "before": AsOfSpec(later=False, inclusive=True, within=tolerance),
        "after": AsOfSpec(later=True, inclusive=False, within=tolerance),
    }
    non_null_readings = readings.filter(col("glucose").isNotNull())
    joined = asof_join(
        doses,
        non_null_readings,
        ["person_id"],
        "dose_time",
        "reading_time",
        specs,
        ties=F.max,
    )
    return joined.selectExpr(
        *doses.columns,
        "before.reading_time AS before_time",
        "before.glucose AS before_glucose",
        "after.reading_time AS after_time",
        "after.glucose AS after_glucose",
    )


def hypoglycemia_episodes(
    chains: DataFrame, readings: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Group each chain's consecutive low readings into episodes, with their nadir and end time.

    Low readings belong to the same episode if they share the next non-low reading. This is
    computed once per patient, so only the few low readings need to be joined to chains.
    """
    is_low = f"glucose < {float(config.normal_glucose[0])}D"
    recovery_time = RunningAggregate(
        "min", f"if({is_low}, NULL, reading_time)", following=True
    )
    non_null_readings = readings.filter(col("glucose").isNotNull())
    low_readings = running_aggregates(
        deduplicate_readings(
            non_null_readings, ["person_id"], "reading_time", "glucose"
        ),
        ["person_id"],
        ["reading_time"],
        time_bucket("reading_time", DAY),
        {"recovery": recovery_time},
    ).filter(is_low)
    return (
        events_in_window(
            chains.select(*CHAIN_WINDOW_COLUMNS), low_readings, "reading_time"
        )
        .groupBy(CHAIN_KEY, "chain_end", "recovery")
        .agg(
            F.min("reading_time").alias("episode_start"),
            least("recovery", "chain_end").alias("episode_end"),
            (col("recovery") < col("chain_end")).eqNullSafe(True).alias("recovered"),
            count("*").alias("n_readings"),
            F.min("glucose").alias("nadir"),
        )
        .drop("chain_end", "recovery")
    )
