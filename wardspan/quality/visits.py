"""Data quality checks for visits and the stays built from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    least,
    struct,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.clinical import is_integer_text, study_site
from wardspan.functions.times import elapsed
from wardspan.operators.frames import attach_features
from wardspan.operators.graphs import connected_components
from wardspan.operators.intervals import count_in_windows, events_in_window
from wardspan.sources import files
from wardspan.sources.scratch import materialize
from wardspan.stays.chaining import CHAIN_KEY, VISIT_TIME_COLUMNS

ACCEPTED_VISITS = "eligible_visits"
REJECTED_VISITS = "quarantined_visits"


def validate_visits(
    visits: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Add an ``eligible`` flag, all rejection ``reasons`` and a ``warning`` to each visit.

    Unlike chaining, this never raises on invalid values. Warnings don't affect eligibility.
    """
    start, end = map(col, VISIT_TIME_COLUMNS)
    site = col("src_name")
    rejection_rules = {
        "not_inpatient": ~col("visit_concept_id").eqNullSafe(config.visit_concept_id),
        "no_start": start.isNull(),
        "no_end": end.isNull(),
        "no_site": site.isNull(),
        "site_not_integer": ~is_integer_text(site),
        "site_out_of_range": is_integer_text(site) & study_site(site, config).isNull(),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rejection_rules.items())
    )
    warning = when(end == start, "zero_length").when(end < start, "reversed")
    return visits.withColumns(
        {"eligible": reasons == "", "reasons": reasons, "warning": warning}
    )


def write_validated_visits(validated_visits: DataFrame, output_dir: str) -> None:
    """Write eligible visits with the site cast to int, and rejected visits with their raw values."""
    eligible_df = validated_visits.filter("eligible").withColumn(
        "src_name", col("src_name").cast("int")
    )
    outputs = {
        ACCEPTED_VISITS: eligible_df.drop("eligible", "reasons"),
        REJECTED_VISITS: validated_visits.filter("NOT eligible").drop("eligible"),
    }
    for name, df in outputs.items():
        df.write.parquet(files.join(output_dir, name), mode="overwrite")


def overlapping_chains(chains: DataFrame, measurements: DataFrame) -> DataFrame:
    """Find pairs of overlapping stays for each patient and count their shared measurements.

    Two stays overlap if one starts inside the other, so the self-join generates only those pairs.
    """
    stays = chains.filter(col("chain_start") < col("chain_end")).select(
        "person_id",
        "chain_start",
        "chain_end",
        struct("src_name", "chain_id", CHAIN_KEY).alias("id"),
    )
    other_stays = stays.toDF("person_id", "overlap_start", "other_end", "other")
    first = least("id", "other")
    second = greatest("id", "other")
    # Drop self-matches and deduplicate pairs with the same start time, which match twice.
    pairs = materialize(
        events_in_window(stays, other_stays, "overlap_start")
        .filter(
            (col("overlap_start") > col("chain_start")) | (col("id") < col("other"))
        )
        .select(
            "person_id",
            first[CHAIN_KEY].alias("first_chain"),
            second[CHAIN_KEY].alias("second_chain"),
            (first["src_name"] == second["src_name"]).alias("same_site"),
            "overlap_start",
            least("chain_end", "other_end").alias("overlap_end"),
        )
    )
    overlap_bounds = "overlap_start", "overlap_end"
    return count_in_windows(
        pairs, measurements, "charted_at", *overlap_bounds, "shared_measurements"
    ).select(
        "person_id",
        "first_chain",
        "second_chain",
        "same_site",
        elapsed(*overlap_bounds).alias("overlap_hours"),
        "shared_measurements",
    )


def linked_visit_episodes(visits: DataFrame, chain_assignments: DataFrame) -> DataFrame:
    """Group visits into episodes of care using site-provided links and count the chains in each.

    ``chain_assignments`` maps each chained visit to its chain. Self-references and links to a
    missing visit or another patient's visit are ignored.
    """
    visit_id_col = "visit_occurrence_id"
    preceding_id_col = "preceding_visit_occurrence_id"
    link_targets = visits.select("person_id", col(visit_id_col).alias(preceding_id_col))
    candidate_links = visits.filter(col(preceding_id_col) != col(visit_id_col))
    valid_links = candidate_links.join(
        link_targets, ["person_id", preceding_id_col], "left_semi"
    )
    components = connected_components(
        valid_links.select(visit_id_col, preceding_id_col).toDF("node", "parent")
    )
    features = [components.withColumnRenamed("node", visit_id_col), chain_assignments]
    return (
        attach_features(visits, features, [visit_id_col])
        .groupBy(coalesce("component", visit_id_col).alias("episode"))
        .agg(
            F.min(visit_id_col).alias("episode_id"),
            F.min("person_id").alias("person_id"),
            count("*").alias("n_visits"),
            F.min("visit_start_datetime").alias("episode_start"),
            F.max("visit_end_datetime").alias("episode_end"),
            count_distinct(CHAIN_KEY).alias("n_chains"),
        )
        .drop("episode")
    )
