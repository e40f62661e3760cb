"""Patient flow metrics: daily census, readmissions and hospital-free days."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.times import (
    DAY,
    MICROSECOND,
    elapsed,
    event_time,
    seconds_between,
)
from wardspan.operators.frames import fill_zero
from wardspan.operators.intervals import events_overlapping
from wardspan.operators.scans import AsOfSpec, asof_join
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY, PATIENT_SITE_KEYS, merge_chain_intervals

READMISSION_WINDOW = timedelta(days=30)
_CENSUS_COLUMNS = ("patients", "icu_patients")


def daily_icu_census(markers: DataFrame) -> DataFrame:
    """Compute the midnight census (all stays and ICU stays) and ICU admissions per site and day.

    A patient's overlapping chains are merged. Each merged interval increments the headcount at its
    first midnight and decrements it after its last, so dates are exploded per site, not per stay.
    """
    census_categories = when(
        col("icu_level_care"), lit(list(_CENSUS_COLUMNS))
    ).otherwise(lit(["patients"]))
    categorized_chains = markers.withColumn("headcount", explode(census_categories))
    deltas = [
        struct(
            date_add((col(bound) - MICROSECOND).cast("date"), 1).alias("day"),
            lit(step).alias("step"),
        )
        for bound, step in (("chain_start", 1), ("chain_end", -1))
    ]
    # Each window partition has at most one row per calendar day, regardless of site size.
    site_window = Window.partitionBy("src_name").orderBy("day")
    running_totals = (
        merge_chain_intervals(categorized_chains, [*PATIENT_SITE_KEYS, "headcount"])
        .select("src_name", "headcount", inline(array(*deltas)))
        .groupBy("src_name", "day")
        .agg(
            *(
                expr(f"sum(if(headcount = '{name}', step, 0)) AS {name}")
                for name in _CENSUS_COLUMNS
            )
        )
        .withColumns({name: F.sum(name).over(site_window) for name in _CENSUS_COLUMNS})
        .withColumn("last_day", date_sub(lead("day").over(site_window), 1))
    )
    daily_occupancy = running_totals.filter(col("patients") > 0).select(
        "src_name",
        explode(sequence("day", "last_day")).alias("census_date"),
        *_CENSUS_COLUMNS,
    )
    admissions = (
        markers.filter("icu_level_care")
        .groupBy("src_name", col("chain_start").cast("date").alias("census_date"))
        .agg(count("*").alias("icu_admissions"))
    )
    census = daily_occupancy.join(admissions, ["src_name", "census_date"], "full")
    return fill_zero(census, [*_CENSUS_COLUMNS, "icu_admissions"])


def icu_readmissions(
    markers: DataFrame, within: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Find each ICU chain's first readmission at any site, at most ``within`` after discharge."""
    # A chain that ends at or before its start must not match itself as a readmission.
    earliest_readmission = greatest("chain_end", col("chain_start") + MICROSECOND)
    discharges = markers.filter("icu_level_care").select(
        CHAIN_KEY,
        *PATIENT_SITE_KEYS,
        "chain_end",
        earliest_readmission.alias("earliest"),
    )
    admissions = markers.select(
        "person_id", "chain_start", "src_name", CHAIN_KEY, "icu_level_care"
    )
    asof_specs = {"next": AsOfSpec(later=True, inclusive=True, within=within)}
    is_within_window = col("next.chain_start") <= col("chain_end") + within
    return (
        asof_join(
            discharges, admissions, ["person_id"], "earliest", "chain_start", asof_specs
        )
        .withColumn("next", when(is_within_window, col("next")))
        .select(
            CHAIN_KEY,
            col(f"next.{CHAIN_KEY}").alias("next_chain"),
            elapsed("chain_end", "next.chain_start").alias("gap_hours"),
            (col("next.src_name") != col("src_name")).alias("other_site"),
            col("next.icu_level_care").alias("next_is_icu"),
        )
    )


def hospital_free_days(
    markers: DataFrame, deaths: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute each ICU chain's days in and out of hospital during follow-up from admission.

    Transfers and readmissions at any site count as days in hospital, and overlaps count once.
    ``days_alive_and_out`` counts days out of hospital up to the start of the day of death.
    ``hospital_free_days`` uses the stricter convention of 0 for anyone who dies during follow-up.
    """
    follow_up_end = col("chain_start") + config.follow_up_days * DAY
    death_times = deaths.groupBy("person_id").agg(
        event_time(F.min("death_date")).alias("death")
    )
    follow_up_windows = materialize(
        markers.filter("icu_level_care")
        .select(CHAIN_KEY, "person_id", "chain_start", follow_up_end.alias("chain_end"))
        .join(death_times, "person_id", "left")
        .withColumn("alive_until", greatest("chain_start", least("death", "chain_end")))
    )
    stays = materialize(merge_chain_intervals(markers, ["person_id"])).toDF(
        "person_id", "came", "went"
    )

    def sum_hospital_seconds(cutoff_column: str) -> Column:
        overlap_seconds = seconds_between(
            greatest("came", "chain_start"), least("went", cutoff_column)
        )
        return F.sum(greatest(overlap_seconds, lit(0)))

    def to_days(seconds: Column) -> Column:
        return seconds.cast("double") / DAY.total_seconds()

    hospital_seconds = (
        events_overlapping(follow_up_windows, stays, "came", "went")
        .groupBy(CHAIN_KEY)
        .agg(
            sum_hospital_seconds("chain_end").alias("all"),
            sum_hospital_seconds("alive_until").alias("alive"),
        )
    )
    died = (col("death") <= col("chain_end")).eqNullSafe(True)
    free_days = when(died, 0.0).otherwise(config.follow_up_days - to_days(col("all")))
    seconds_alive_and_out = seconds_between("chain_start", "alive_until") - col("alive")
    return fill_zero(
        follow_up_windows.join(hospital_seconds, CHAIN_KEY, "left"), ["all", "alive"]
    ).select(
        CHAIN_KEY,
        to_days(col("all")).alias("hospital_days"),
        died.alias("died"),
        to_days(seconds_alive_and_out).alias("days_alive_and_out"),
        free_days.alias("hospital_free_days"),
    )
