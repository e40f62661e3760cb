"""Impact of each protocol correction on the final cohort."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from wardspan.cohort.assembly import select_cohort_stays, survival_outcomes
from wardspan.config import CORRECTIONS, PROTOCOL_CONFIG, StudyConfig
from wardspan.operators.frames import union_by_name, union_with_label, with_null_row
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, chain_visits, eligible_visits
from wardspan.stays.markers import with_chain_markers, with_icu_flags

# Chain numbers and end times can differ between variants, so stays are keyed by start time.
_STAY_KEY = ("person_id", "src_name", "chain_start")
_BASELINE_VARIANT = "before"


def correction_impact(
    tables: ClinicalTables, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Count the cohort stays and deaths added or removed by each correction in isolation."""
    variants = {
        name: replace(config, **overrides) for name, overrides in CORRECTIONS.items()
    }
    outcomes = materialize(
        _compute_variant_outcomes({_BASELINE_VARIANT: config, **variants}, tables)
    )
    is_baseline = col("variant") == _BASELINE_VARIANT
    correction_names = when(~is_baseline, array("variant")).otherwise(
        lit(list(variants))
    )
    comparisons = with_null_row(outcomes).withColumn(
        "correction", explode(correction_names)
    )

    def count_changes(
        prefix: str, keys: tuple[str, ...], value: Column, *extra_aggs: Column
    ) -> DataFrame:
        in_old = isnotnull("before")
        in_new = isnotnull("after")
        conditions = {
            "before": in_old,
            "after": in_new,
            "added": in_new & ~in_old,
            "removed": in_old & ~in_new,
        }
        side_filters = {"before": is_baseline, "after": ~is_baseline}
        return (
            comparisons.groupBy("correction", *keys)
            .agg(
                *(
                    F.min(when(cond, value)).alias(side)
                    for side, cond in side_filters.items()
                )
            )
            .groupBy("correction")
            .agg(
                *(
                    count_if(cond).alias(f"{prefix}_{suffix}")
                    for suffix, cond in conditions.items()
                ),
                *extra_aggs,
            )
        )

    survival_changed = count_if(col("before") != col("after")).alias("survival_changed")
    stays = count_changes("stays", _STAY_KEY, col("survival_time"), survival_changed)
    deaths = count_changes("deaths", ("person_id",), when(col("status") == 1, 1))
    return stays.join(deaths, "correction").selectExpr(
        "* EXCEPT (survival_changed)", "survival_changed"
    )


def _compute_variant_outcomes(
    variants: dict[str, StudyConfig], tables: ClinicalTables
) -> DataFrame:
    """Return the cohort stays and outcomes of each ``variant``, joining the events only once.

    Counting measurements once per visit flags the most stays, so each variant's cohort is a subset
    of the candidates built with that setting across all chain modes.
    """
    superset_config = replace(
        variants[_BASELINE_VARIANT], count_measurements_once=False
    )
    visits = materialize(eligible_visits(tables, superset_config))
    modes = {variant.chain_mode for variant in variants.values()}
    chains = union_with_label(
        {
            mode: chain_visits(visits, replace(superset_config, chain_mode=mode))
            for mode in modes
        },
        "mode",
    )
    rekeyed_chains = chains.withColumn(CHAIN_KEY, concat_ws(":", "mode", CHAIN_KEY))
    markers = materialize(with_chain_markers(rekeyed_chains, tables, superset_config))
    candidates = materialize(select_cohort_stays(markers, tables, superset_config))
    deaths = tables.read("death").distinct()

    def build_variant_cohort(name: str, variant: StudyConfig) -> DataFrame:
        stays = candidates.filter(col("mode") == variant.chain_mode)
        if variant.count_measurements_once:
            corrected = stays.withColumn(
                "num_measurements", expr("num_measurements div n_visits")
            )
            stays = with_icu_flags(corrected, variant).filter("icu_level_care")
        outcomes = survival_outcomes(stays, deaths, variant)
        return outcomes.select(
            lit(name).alias("variant"), *_STAY_KEY, "survival_time", "status"
        )

    return union_by_name(build_variant_cohort(*variant) for variant in variants.items())
