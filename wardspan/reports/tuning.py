"""What the study would find under other settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import sum_or_zero
from wardspan.functions.times import MINUTE
from wardspan.operators.frames import with_null_row
from wardspan.operators.quantiles import exact_quantiles
from wardspan.reports.thresholds import RATE
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, chain_visits, eligible_visits
from wardspan.stays.markers import with_chain_markers


def gap_sensitivity(
    tables: ClinicalTables,
    config: StudyConfig = PROTOCOL_CONFIG,
    gaps_minutes: Sequence[int] = (0, 90, 360, 720, 1440),
) -> DataFrame:
    """Compute the stay count, median length of stay and ICU count per chaining gap and site.

    All gaps are evaluated in one query plan with a single scan of the event tables. Most stays are
    identical across several gaps, so they are deduplicated before markers are computed.
    """
    gaps = explode(lit(sorted(set(gaps_minutes))))
    visits = eligible_visits(tables, config).withColumn("gap_minutes", gaps)
    gap = lit(MINUTE) * greatest("gap_minutes", lit(0))
    dedup_keys = ["person_id", "src_name", "chain_start", "chain_end", "n_visits"]
    stays = (
        chain_visits(visits, config, gap, variant=["gap_minutes"])
        .groupBy(dedup_keys)
        .agg(
            collect_list("gap_minutes").alias("gaps"),
            F.min(concat_ws("@", CHAIN_KEY, "gap_minutes")).alias(CHAIN_KEY),
        )
    )
    markers = with_chain_markers(stays, tables, config)
    per_gap = materialize(
        markers.select(
            "gaps", "src_name", "n_visits", "icu_level_care", "hospital_los_hours"
        )
    ).withColumn("gap_minutes", explode("gaps"))
    group_cols = ["gap_minutes", "src_name"]
    counts = per_gap.groupBy(group_cols).agg(
        count("*").alias("chains"),
        count_if(col("n_visits") > 1).alias("multi_visit_chains"),
        count_if("icu_level_care").alias("icu_chains"),
    )
    medians = exact_quantiles(
        per_gap, group_cols, "hospital_los_hours", {"median_los_hours": 0.5}
    )
    return counts.join(medians.drop("n"), group_cols)


def threshold_sweep(
    markers: DataFrame,
    rate_min: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
    rate_raw: Sequence[float] = (1.0, 2.0, 4.0),
    min_types: Sequence[int] = (4, 6, 8, 12),
) -> DataFrame:
    """Count flagged stays and measure agreement with treatment for each threshold combination.

    Only the highest threshold a stay meets for each metric affects its classification. Stays are
    therefore pre-aggregated into a few buckets, and the grid is evaluated on the bucket counts.
    """
    grid = {
        "rate_min": (RATE, [float(threshold) for threshold in rate_min]),
        "rate_raw": ("meas_per_hour", [float(threshold) for threshold in rate_raw]),
        "min_types": ("num_measurement_types", list(min_types)),
    }

    def bucketize(metric: str, thresholds: Sequence[float]) -> Column:
        cases = (when(col(metric) >= t, t) for t in sorted(thresholds, reverse=True))
        return coalesce(*cases).alias(metric)

    bucket_counts = markers.groupBy(
        (col("has_procedure") | col("has_drugs")).alias("treated"),
        *(bucketize(*axis) for axis in grid.values()),
    ).count()
    grid_df = with_null_row(bucket_counts)
    meets = {}
    for name, (metric, thresholds) in grid.items():
        grid_df = grid_df.withColumn(name, explode(lit(sorted(set(thresholds)))))
        meets[name] = (col(metric) >= col(name)).eqNullSafe(True)
    monitored = meets["min_types"] & (meets["rate_min"] | meets["rate_raw"])
    treated = col("treated")

    def count_stays(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return grid_df.groupBy(*grid).agg(
        count_stays(monitored).alias("n_watched"),
        count_stays(monitored | treated).alias("n_icu"),
        try_divide(count_stays(monitored & treated), count_stays(treated)).alias(
            "sensitivity"
        ),
        try_divide(count_stays(~monitored & ~treated), count_stays(~treated)).alias(
            "specificity"
        ),
    )
