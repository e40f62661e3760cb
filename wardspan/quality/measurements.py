"""Data quality checks that compare measurements with their associated stays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    trim,
    trunc,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.glucose.events import harmonize_glucose
from wardspan.operators.frames import fill_zero, union_with_label
from wardspan.operators.intervals import events_in_window, left_join_events_to_chains
from wardspan.operators.quantiles import exact_quantiles
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import merge_chain_intervals

NO_UNIT = "(none)"


def glucose_unit_audit(
    chains: DataFrame, readings: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute the reading count, implausible count and median glucose per site and source unit.

    The protocol ignores units, so stays at a site that reports in mmol/L are silently dropped from
    the cohort. Those readings appear here as implausible before conversion but not after. Each
    reading is attributed to every site where the patient was admitted at the time, or to a null
    site if it has no timestamp or no matching stay.
    """
    source_unit = col("unit_source_value")
    glucose = col("glucose")
    unit = coalesce(nullif(lower(trim(source_unit)), lit("")), lit(NO_UNIT))
    non_null_readings = readings.filter(glucose.isNotNull())
    joined_df = left_join_events_to_chains(
        materialize(merge_chain_intervals(chains)), non_null_readings, "reading_time"
    )
    # Site is a join key, so replace null with an out-of-range sentinel until after the joins.
    null_site_sentinel = lit(config.site_range[0] - 1)
    site = coalesce("src_name", null_site_sentinel).alias("src_name")
    site_readings = materialize(joined_df.select(site, unit.alias("unit"), glucose))
    group_cols = ["src_name", "unit"]
    converted_glucose = harmonize_glucose(glucose, col("unit"), config)
    counts = site_readings.groupBy(group_cols).agg(
        count("*").alias("n_readings"),
        count_if(~glucose.between(*config.plausible_glucose)).alias("n_implausible"),
        count_if(converted_glucose.isNull()).alias("n_implausible_converted"),
    )
    medians = exact_quantiles(
        site_readings, group_cols, "glucose", {"median_glucose": 0.5}
    )
    report = counts.join(medians.drop("n"), group_cols)
    return report.withColumn("src_name", nullif(col("src_name"), null_site_sentinel))


def measurement_coverage(
    chains: DataFrame, measurements: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count measurements per month that are inside, near or far from a stay, or lack a timestamp.

    Near means outside a stay but within the chaining gap. A high near count suggests that admission
    times lag the start of care, and a high far count suggests missing visits or clock errors. The
    study uses only measurements inside a stay. Rows without a timestamp fall back to
    ``measurement_date``, or to a null month if that is also missing.
    """
    stays = chains.filter(col("chain_start") < col("chain_end"))
    padded_bounds = {
        "chain_start": col("chain_start") - config.gap,
        "chain_end": col("chain_end") + config.gap,
    }
    intervals = union_with_label(
        {"inside": stays, "around": stays.withColumns(padded_bounds)}, "reach"
    )
    time_col = "measurement_datetime"
    day = coalesce(col(time_col).cast("date"), "measurement_date")
    month = trunc(day, "month").alias("month_start")
    merged_intervals = materialize(
        merge_chain_intervals(intervals, ["person_id", "reach"])
    )
    coverage_counts = (
        events_in_window(merged_intervals, measurements, time_col)
        .groupBy(month)
        .agg(
            *(
                count_if(col("reach") == name).alias(name)
                for name in ("inside", "around")
            )
        )
    )
    totals = measurements.groupBy(month).agg(
        count("*").alias("n"), count(time_col).alias("timed")
    )
    return fill_zero(
        totals.join(coverage_counts, "month_start", "left"), ["inside", "around"]
    ).selectExpr(
        "month_start",
        "n AS n_rows",
        "inside AS n_in_stay",
        "around - inside AS n_near_stay",
        "timed - around AS n_elsewhere",
        "n - timed AS n_untimed",
    )
