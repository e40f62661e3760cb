"""Greedy 1:1 propensity score matching of treated to untreated patients within each site.

Greedy matching is sequential, so it doesn't run on individual patients. Propensities are binned
into narrow levels, and the matching runs on each site's counts per level, a table whose size is
bounded regardless of site size. It allocates rank ranges between levels, closest first. Patients
are ranked within each level in parallel (the ``ticket`` column) and paired by a join on that rank.
"""

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
)

from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize

CALIPER = 0.02
PROPENSITY_LEVELS = 100_000

_RANK_BLOCK_BITS = 8
_PAIRS_PER_PAGE = 1024
_ALLOCATION_SCHEMA = (
    "src_name int, treated_level long, control_level long,"
    " treated_used long, control_used long, pairs long"
)

# This is the only Python that runs on executors. Pickle it by value so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propensity_matched_pairs(scored: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Return each treated patient with a control within ``caliper``, or nulls if none remains."""
    patients = scored.select(
        "person_id", "src_name", "insulin", "propensity"
    ).withColumn("level", floor(col("propensity") * PROPENSITY_LEVELS))
    allocations = (
        patients.groupBy("src_name", "level", "insulin")
        .agg(
            count("*").alias("patients"),
            F.min("propensity").alias("lowest"),
            F.max("propensity").alias("highest"),
        )
        .groupBy("src_name")
        .applyInPandas(
            lambda site_levels: _match_levels(site_levels, caliper), _ALLOCATION_SCHEMA
        )
    )
    ranked_patients = materialize(_with_match_rank(patients))
    treated, treated_join_keys = _select_arm(ranked_patients, "treated", insulin=1)
    controls, control_join_keys = _select_arm(ranked_patients, "control", insulin=0)
    # Force a sort-merge join: Spark would use the pre-explode size estimate and broadcast the pairs.
    matched_controls = (
        _explode_allocations(allocations)
        .hint("merge")
        .join(controls, control_join_keys)
    )
    return treated.join(matched_controls, treated_join_keys, "left").select(
        "treated_person_id",
        "control_person_id",
        "src_name",
        "treated_propensity",
        "control_propensity",
    )


def _with_match_rank(patients: DataFrame) -> DataFrame:
    """Rank patients from 1 within each site, level and arm, in deterministic hash order."""
    hashed = patients.withColumn("lot", xxhash64("person_id"))
    block = shiftright("lot", 64 - _RANK_BLOCK_BITS)
    partition_cols = ["src_name", "level", "insulin"]
    rank_agg = {"ticket": RunningAggregate("sum", "1")}
    return running_aggregates(
        hashed, partition_cols, ["lot", "person_id"], block, rank_agg
    )


def _select_arm(
    ranked_patients: DataFrame, prefix: str, insulin: int
) -> tuple[DataFrame, list[str]]:
    """Return one arm's patients with prefixed column names, along with their join keys."""
    patient_cols = ("person_id", "propensity", "level", "ticket")
    arm_patients = ranked_patients.where(col("insulin") == insulin).select(
        "src_name",
        *(col(column).alias(f"{prefix}_{column}") for column in patient_cols),
    )
    return arm_patients, ["src_name", f"{prefix}_level", f"{prefix}_ticket"]


def _explode_allocations(allocations: DataFrame) -> DataFrame:
    """Explode allocations to one row per pair, repartitioning them in pages to avoid skew."""
    page, pair = col("page"), col("pair")
    page_offsets = sequence(lit(0), col("pairs") - 1, lit(_PAIRS_PER_PAGE))
    pair_numbers = sequence(page + 1, least(page + _PAIRS_PER_PAGE, "pairs"))
    return (
        allocations.withColumn("page", explode(page_offsets))
        .repartition(allocations.sparkSession.sparkContext.defaultParallelism)
        .withColumn("pair", explode(pair_numbers))
        .withColumn("treated_ticket", col("treated_used") + pair)
        .withColumn("control_ticket", col("control_used") + pair)
    )


def _match_levels(site_levels: pd.DataFrame, caliper: float) -> pd.DataFrame:
    """Allocate pairs between one site's treated and untreated levels, closest first.

    The closest two levels are always adjacent in propensity order, so only adjacent pairs go on
    the heap. An exhausted level is removed from the linked list, making its neighbours adjacent.
    """
    levels = list(site_levels.sort_values(["lowest", "insulin"]).itertuples())
    remaining = [level.patients for level in levels]
    prev_idx = {idx: idx - 1 for idx in range(len(levels))}
    next_idx = {idx: idx + 1 for idx in range(len(levels))}
    heap, allocations = [], []

    def push_candidate(left: int, right: int) -> None:
        if (
            left >= 0
            and right < len(levels)
            and levels[left].insulin != levels[right].insulin
        ):
            max_distance = (
                max(levels[left].highest, levels[right].highest) - levels[left].lowest
            )
            if max_distance <= caliper:
                heapq.heappush(heap, (max_distance, left, right))

    for left, right in next_idx.items():
        push_candidate(left, right)
    while heap:
        _, left, right = heapq.heappop(heap)
        n_pairs = min(remaining[left], remaining[right])
        if not n_pairs:
            continue
        pair_indices = (left, right) if levels[left].insulin else (right, left)
        level_ids = [levels[idx].level for idx in pair_indices]
        rank_offsets = [levels[idx].patients - remaining[idx] for idx in pair_indices]
        allocations.append((levels[left].src_name, *level_ids, *rank_offsets, n_pairs))
        for idx in pair_indices:
            remaining[idx] -= n_pairs
            if not remaining[idx]:
                next_idx[prev_idx[idx]], prev_idx[next_idx[idx]] = (
                    next_idx[idx],
                    prev_idx[idx],
                )
                push_candidate(prev_idx[idx], next_idx[idx])
    return pd.DataFrame(allocations)
