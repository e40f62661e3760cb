"""Diagnostic reports on ICU-flagged stays by site and flag reason."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, least, lit, row_number, sha2

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import meets_raw_rate_rule
from wardspan.functions.numbers import percent
from wardspan.operators.frames import top_n_rows
from wardspan.stays.chaining import CHAIN_KEY

_PREVIEW_EXCLUDED_COLUMNS = (
    "distinct_minute_events",
    "num_observations",
    "obs_distinct_minute_events",
)


def order_by_site(report: DataFrame, *secondary_cols: str) -> DataFrame:
    """Sort a report by ascending site number, then by ``secondary_cols``."""
    return report.orderBy("src_name", *secondary_cols)


def earliest_icu_chains(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Return the earliest ICU stays by admission time as a preview of the chain table."""
    icu_stays = markers.filter("icu_level_care").drop(*_PREVIEW_EXCLUDED_COLUMNS)
    return top_n_rows(
        icu_stays, [col("chain_start"), col(CHAIN_KEY)], config.preview_rows
    )


def reason_totals(markers: DataFrame) -> DataFrame:
    """Return one row of stay counts per ICU reason. A stay can count toward several reasons."""
    return markers.agg(
        count_if("icu_by_procedure").alias("by_proc"),
        count_if("icu_by_drug").alias("by_drug"),
        count_if("icu_by_monitoring").alias("by_monitor"),
        count_if("icu_level_care").alias("any_icu"),
    )


def site_summary(markers: DataFrame) -> DataFrame:
    """Return each site's total stays and the count and percentage with each flag."""
    flags = {
        "proc": "has_procedure",
        "drug": "has_drugs",
        "icu": "icu_level_care",
        "monitor": "icu_by_monitoring",
    }
    chain_count = F.count("*")
    flag_counts = {name: count_if(flag) for name, flag in flags.items()}
    return markers.groupBy("src_name").agg(
        chain_count.alias("chains"),
        *(count.alias(f"n_{name}") for name, count in flag_counts.items()),
        *(
            percent(count, chain_count).alias(f"pct_{name}")
            for name, count in flag_counts.items()
        ),
    )


def reason_overlap(
    markers: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count stays per site for each combination of the four ICU reasons."""
    raw_rate = meets_raw_rate_rule(
        col("meas_per_hour"), col("num_measurement_types"), config
    )
    reason_cols = "icu_by_procedure", "icu_by_drug", "icu_by_monitoring"
    site_total = F.sum("chains").over(Window.partitionBy("src_name"))
    return (
        markers.groupBy("src_name", *reason_cols, raw_rate.alias("icu_by_raw_rate"))
        .agg(F.count("*").alias("chains"))
        .withColumn("site_share", col("chains") / site_total)
    )


def chart_review_sample(
    markers: DataFrame, size: int = 20, salt: str = "review:"
) -> DataFrame:
    """Sample up to ``size`` stays per site and ICU flag for chart review, with sampling weights.

    Stays are ranked by the SHA-256 of ``salt`` and the chain key, so any site can reproduce the
    sample. Spark applies the rank limit within each partition before the shuffle, so a full
    stratum is never shuffled to one task.
    """
    strata_cols = ["src_name", "icu_level_care"]
    window = Window.partitionBy(strata_cols).orderBy(
        sha2(concat(lit(salt), CHAIN_KEY), 256)
    )
    sampled = markers.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    strata_sizes = markers.groupBy(strata_cols).agg(
        F.count("*").alias("stratum_chains")
    )
    weight = col("stratum_chains") / least("stratum_chains", lit(size))
    return sampled.join(strata_sizes, strata_cols).select(
        CHAIN_KEY,
        *strata_cols,
        "draw",
        "stratum_chains",
        weight.alias("sampling_weight"),
    )
