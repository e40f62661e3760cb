"""Identify the periods of intensive care within each stay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.times import (
    DAY,
    MICROSECOND,
    capped_window_end,
    elapsed,
    seconds_between,
)
from wardspan.operators.frames import distinct_keys, union_by_name
from wardspan.sources.scratch import materialize_and_count
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY
from wardspan.stays.markers import with_chain_markers
from wardspan.stays.monitoring import read_charted_events
from wardspan.stays.treatment import read_icu_procedures, read_iv_vasopressors

# A stay longer than this was probably never closed, and its end date may be centuries in the future.
LONG_STAY_THRESHOLD = 1000 * DAY
_ICU_REASONS = ("procedure", "drug", "monitoring")


def icu_care_periods(
    chains: DataFrame, tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Merge each materialized chain's consecutive ICU-level 24-hour blocks into periods.

    Each block is evaluated as a single-visit stay, with rates computed over its own duration.
    """
    marked_blocks = with_chain_markers(
        _split_into_day_blocks(chains, tables, config), tables, config
    )
    icu_blocks = marked_blocks.filter("icu_level_care")
    stay_window = Window.partitionBy("stay").orderBy("number")
    periods = (
        icu_blocks.withColumn("run", col("number") - row_number().over(stay_window))
        .groupBy("stay", "run")
        .agg(
            F.min("number").alias("number"),
            F.min("chain_start").alias("period_start"),
            F.max("chain_end").alias("period_end"),
            *(
                count_if(f"icu_by_{reason}").alias(f"{reason}_blocks")
                for reason in _ICU_REASONS
            ),
        )
    )
    return periods.select(
        col("stay").alias(CHAIN_KEY),
        row_number().over(stay_window).alias("period_number"),
        "period_start",
        "period_end",
        elapsed("period_start", "period_end").alias("icu_hours"),
        *(f"{reason}_blocks" for reason in _ICU_REASONS),
    )


def _empty_day_meets_icu_thresholds(config: StudyConfig) -> bool:
    """Return whether a block with no records would meet the configured thresholds."""
    lowest_rate_threshold = min(config.rate_min_threshold, config.rate_raw_threshold)
    return config.min_types_threshold <= 0 and lowest_rate_threshold <= 0


def _split_into_day_blocks(
    chains: DataFrame, tables: ClinicalTables, config: StudyConfig
) -> DataFrame:
    """Split each ``stay`` into numbered 24-hour blocks, each represented as a chain.

    For very long stays, blocks that cannot qualify as intensive care are pruned.
    """
    start = col("chain_start")
    inclusive_end = col("chain_end") - MICROSECOND
    stays = chains.withColumns({"first": start, "last": inclusive_end})
    is_long_stay = col("chain_end") - start > LONG_STAY_THRESHOLD
    long_stay_patients, patient_count = materialize_and_count(
        distinct_keys(stays.filter(is_long_stay), ["person_id"]), lit(True)
    )
    if patient_count and not _empty_day_meets_icu_thresholds(config):
        evidence_bounds = _get_evidence_time_bounds(
            tables.for_patients(long_stay_patients)
        )
        clipped_bounds = {
            "first": greatest("first", "earliest"),
            "last": least("last", "latest"),
        }
        clipped_stays = (
            stays.filter(is_long_stay)
            .join(evidence_bounds, "person_id")
            .withColumns(clipped_bounds)
        )
        stays = union_by_name([stays.filter(~is_long_stay), clipped_stays])

    def get_block_number(time_col: str) -> Column:
        return floor(
            floor(seconds_between(start, time_col)) / DAY.total_seconds()
        ).cast("int")

    block_start = start + lit(DAY) * col("number")
    return (
        stays.filter(col("first") <= col("last"))
        .withColumn(
            "number",
            explode(sequence(get_block_number("first"), get_block_number("last"))),
        )
        .select(
            col(CHAIN_KEY).alias("stay"),
            "number",
            concat_ws("/", CHAIN_KEY, "number").alias(CHAIN_KEY),
            "person_id",
            block_start.alias("chain_start"),
            capped_window_end(block_start, DAY, "chain_end").alias("chain_end"),
            lit(1).alias("n_visits"),
        )
    )


def _get_evidence_time_bounds(tables: ClinicalTables) -> DataFrame:
    """Return each patient's ``earliest`` and ``latest`` timestamp of potential ICU evidence."""
    drug_times = explode(array("drug_start", "drug_end"))
    event_dfs = (
        read_icu_procedures(tables),
        read_iv_vasopressors(tables).select("person_id", drug_times),
        read_charted_events(tables).select("person_id", "charted_at"),
    )
    return (
        union_by_name(df.toDF("person_id", "time") for df in event_dfs)
        .dropna()
        .groupBy("person_id")
        .agg(F.min("time").alias("earliest"), F.max("time").alias("latest"))
    )
