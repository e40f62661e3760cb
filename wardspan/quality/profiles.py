"""Approximate profiling of the measurement table using bounded-memory sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    trunc,
    xxhash64,
)

from wardspan.functions.times import MINUTE, time_bucket
from wardspan.operators.intervals import events_in_window
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import merge_chain_intervals

# 2**13 HLL registers give a standard error of about 1%; quantile rank error is at most 0.02%.
_LOG2_REGISTERS = 13
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p01": 0.01, "p50": 0.50, "p99": 0.99}


def _approx_distinct(column: Column | str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _LOG2_REGISTERS))


def approx_measurement_profile(measurements: DataFrame) -> DataFrame:
    """Compute row counts and approximate patient counts and value quantiles per measurement code.

    Useful for detecting incorrect units and sentinel values.
    """
    value_col = "value_as_number"
    quantiles = percentile_approx(
        value_col, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        measurements.dropna(subset="measurement_concept_id")
        .groupBy("measurement_concept_id")
        .agg(
            count("*").alias("n_rows"),
            count(value_col).alias("n_values"),
            _approx_distinct("person_id").alias("approx_persons"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_site_charting_trend(chains: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute monthly charting volume per site to detect drift that affects the monitoring flag.

    A patient's overlapping chains at a site are merged first to avoid double-counting rows.
    """
    month = trunc(col("charted_at").cast("date"), "month")
    person_minute = xxhash64("person_id", time_bucket("charted_at", MINUTE))
    return (
        events_in_window(
            materialize(merge_chain_intervals(chains)), measurements, "charted_at"
        )
        .withColumns({"month_start": month, "person_minute": person_minute})
        .groupBy("src_name", "month_start")
        .agg(
            count("*").alias("n_rows"),
            _approx_distinct("person_id").alias("approx_persons"),
            _approx_distinct("code").alias("approx_types"),
            _approx_distinct("person_minute").alias("approx_person_minutes"),
        )
    )
