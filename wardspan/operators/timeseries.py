"""Irregular time series as step functions (last observation carried forward)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lead, least, lit

from wardspan.functions.times import seconds_between


def deduplicate_readings(
    df: DataFrame, keys: Sequence[str], time: str, *values: str
) -> DataFrame:
    """Keep the maximum of each value per series and timestamp; null only if all are null."""
    return df.groupBy(*keys, time).agg(*(F.max(value).alias(value) for value in values))


def with_hold_durations(
    readings: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add ``hold_start``, ``hold_end`` and exact ``hold_seconds`` to deduplicated readings.

    Expects the output of ``deduplicate_readings``. The last reading in a series is carried forward
    to ``window_end``. A null reading ends the previous interval and is then dropped. Each series is
    sorted in one task, so ``keys`` should identify a short window, such as one day of a stay.
    """
    next_time = lead(time).over(Window.partitionBy(*keys).orderBy(time))
    return (
        readings.withColumn("hold_end", coalesce(next_time, "window_end"))
        .withColumnRenamed(time, "hold_start")
        .filter(col(value).isNotNull())
        .withColumn("hold_seconds", seconds_between("hold_start", "hold_end"))
    )


def time_weighted_average(value: str, seconds: str = "hold_seconds") -> Column:
    """Return an aggregate for the mean of ``value`` weighted by the decimal column ``seconds``.

    Averages are compared with thresholds, so rounding error must not push an exact 180 above 180
    or make the result depend on row order. Charted values have few decimal places and are summed
    as decimals; floating point is used only for the remainder.
    """
    decimal_value = coalesce(
        col(value).try_cast("decimal(15,6)"), lit(0).cast("decimal(15,6)")
    )
    remainder = col(value) - decimal_value.cast("double")
    microseconds = (col(seconds) * 1_000_000).cast("decimal(18,0)")
    total = F.sum(decimal_value * microseconds).cast("double") + F.sum(
        remainder * microseconds
    )
    mean = total / F.sum(microseconds).cast("double")
    return least(greatest(mean, F.min(value)), F.max(value))
