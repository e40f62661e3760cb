"""Predict near-term hypoglycemia at each glucose reading from point-in-time features."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, log, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import indicator
from wardspan.functions.times import DAY, time_bucket
from wardspan.models.logistic import with_out_of_fold_predictions
from wardspan.operators.frames import union_by_name
from wardspan.operators.intervals import events_in_window
from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY, CHAIN_WINDOW_COLUMNS

HORIZON = timedelta(hours=6)


def build_reading_context(
    chains: DataFrame,
    readings: DataFrame,
    doses: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
) -> DataFrame:
    """Return each chain's non-hypoglycemic readings with their preceding and following events.

    Adds the patient's ``previous`` reading and the ``last_dose``, ``last_low`` and ``next_low``
    timestamps, all computed in one scan of the patient's timeline, parallelized by day.
    """
    dose_events = doses.selectExpr(
        "person_id", "dose_time AS reading_time", "dose_time"
    )
    timeline = materialize(
        union_by_name([readings.filter(isnotnull("glucose")), dose_events])
        .groupBy("person_id", "reading_time")
        .agg(F.max("glucose").alias("glucose"), F.max("dose_time").alias("dose_time"))
    )
    is_low = f"glucose < {float(config.normal_glucose[0])}D"
    low_time = f"if({is_low}, reading_time, NULL)"
    reading = "if(glucose IS NULL, NULL, struct(reading_time, glucose))"
    context_aggs = {
        "previous": RunningAggregate("max", reading, inclusive=False),
        "last_dose": RunningAggregate("max", "dose_time"),
        "last_low": RunningAggregate("max", low_time),
        "next_low": RunningAggregate("min", low_time, following=True),
    }
    day = time_bucket("reading_time", DAY)
    enriched = running_aggregates(
        timeline, ["person_id"], ["reading_time"], day, context_aggs
    )
    return events_in_window(
        chains.select(*CHAIN_WINDOW_COLUMNS),
        enriched.filter(f"NOT {is_low}"),
        "reading_time",
    )


def hypoglycemia_early_warning(
    reading_context: DataFrame,
    config: StudyConfig = PROTOCOL_CONFIG,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Label each reading and predict its out-of-fold hypoglycemia risk.

    The label is whether a low reading follows in the same chain within ``horizon``.
    """
    reading_time = col("reading_time")
    admission_time = col("chain_start")

    def log_level(glucose_col: str) -> Column:
        lower, upper = map(lit, config.plausible_glucose)
        return log(
            least(greatest(glucose_col, lower), upper) / config.normal_glucose[0]
        )

    level_drop = log_level("previous.glucose") - log_level("glucose")
    terms = {
        "level": log_level("glucose"),
        "level_near_low": least(log_level("glucose"), lit(0.5)),
        "fall": when(
            col("previous.reading_time") >= reading_time - DAY, level_drop
        ).otherwise(0.0),
        "low_in_stay": indicator(col("last_low") >= admission_time),
        "low_in_last_day": indicator(col("last_low") >= reading_time - DAY),
        "dosed_in_stay": indicator(col("last_dose") >= admission_time),
        "dosed_lately": indicator(col("last_dose") >= reading_time - horizon),
    }
    low_follows = (col("next_low") <= reading_time + horizon) & (
        col("next_low") < col("chain_end")
    )
    output_cols = CHAIN_KEY, "reading_time", "glucose", "low_follows"
    labeled = reading_context.withColumns(
        {**terms, "low_follows": low_follows.eqNullSafe(True)}
    )
    model_input = materialize(labeled.select("person_id", *output_cols, *terms))
    return with_out_of_fold_predictions(
        model_input, list(terms), "low_follows", "risk"
    ).select(*output_cols, "fold", "risk")
