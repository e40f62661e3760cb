"""Survival analysis of index stays: curves, competing risks, the log-rank test and the Cox model.

Most of these need totals over the risk set at each time. The totals are running sums over blocks
of follow-up time, so a large site or group is never sorted in a single task.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import sum_or_zero
from wardspan.functions.times import DAY, elapsed, event_time
from wardspan.models.newton import Derivatives, Fit, linear_predictor, maximize
from wardspan.operators.frames import small_frame
from wardspan.operators.scans import (
    RunningAggregate,
    find_skewed_keys,
    running_aggregates,
)
from wardspan.sources.scratch import working_copy

_BLOCKS_PER_DAY = 8


def risk_sets(
    stays: DataFrame,
    strata: Sequence[str],
    at_risk: Mapping[str, str],
    at_time: Mapping[str, str],
    crowded: bool = True,
) -> DataFrame:
    """Sum SQL expressions into one row per stratum and distinct ``survival_time``.

    ``at_time`` expressions are summed over rows with exactly that time, and ``at_risk`` expressions
    over rows with that time or later. Set ``crowded`` to False to skip partitioning by time block
    when the strata aren't skewed.
    """
    sum_exprs = {
        **at_time,
        **{f"leaving_{name}": expr for name, expr in at_risk.items()},
    }
    fields = ", ".join(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items())
    sums_by_time = stays.groupBy(*strata, "survival_time").agg(
        F.expr(f"struct({fields}) AS sums")
    )
    suffix_sums = {
        name: RunningAggregate("sum", f"leaving_{name}", following=True)
        for name in at_risk
    }
    block = floor(col("survival_time") * _BLOCKS_PER_DAY) if crowded else None
    flattened = sums_by_time.select(*strata, "survival_time", "sums.*")
    return running_aggregates(flattened, strata, ["survival_time"], block, suffix_sums)


def survival_curves(
    stays: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute daily Kaplan-Meier estimates and Greenwood errors by glucose category and insulin."""
    group_keys = ["glucose_category_twa", "insulin"]
    time = col("survival_time")
    day = col("follow_up_day")
    deaths, at_risk = col("dying"), col("exposed")
    daily = (
        risk_sets(
            stays, group_keys, {"exposed": "1"}, {"dying": "status", "leaving": "1"}
        )
        .groupBy(
            *group_keys, floor(time).alias("last_day"), ceil(time).alias("from_day")
        )
        .agg(
            F.sum("leaving").alias("leaving"),
            F.sum(deaths).alias("dying"),
            F.sum(log1p(-deaths / at_risk)).alias("log_survival"),
            F.sum(try_divide(deaths / at_risk, at_risk - deaths)).alias("greenwood"),
            count_if(deaths == at_risk).alias("wiped_out"),
        )
    )

    def cumulative_sum(column: str) -> Column:
        return sum_or_zero(when(col("from_day") <= day, col(column)))

    has_survivors = cumulative_sum("wiped_out") == 0
    survival = exp(cumulative_sum("log_survival"))
    days = explode(sequence(lit(0), lit(config.follow_up_days)))
    return (
        daily.withColumn("follow_up_day", days)
        .groupBy(*group_keys, day)
        .agg(
            sum_or_zero(when(col("last_day") >= day, col("leaving"))).alias("at_risk"),
            cumulative_sum("dying").alias("deaths"),
            when(has_survivors, survival).otherwise(0.0).alias("survival"),
            when(has_survivors, survival * sqrt(cumulative_sum("greenwood"))).alias(
                "std_error"
            ),
        )
    )


def discharge_competing_risks(
    stays: DataFrame, deaths: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute daily cumulative incidence of live discharge and in-hospital death by category.

    ``stays`` has one stay per patient, followed from its first glucose reading. There is no
    censoring before follow-up ends, so each incidence is a simple proportion.
    """
    category = "glucose_category_twa"
    day = col("follow_up_day")
    first_death = deaths.groupBy("person_id").agg(
        event_time(F.min("death_date")).alias("death")
    )
    end_day = ceil(elapsed("first_measurement", least("death", "chain_end"), DAY))
    died_in_hospital = (col("death") <= col("chain_end")).eqNullSafe(True)
    outcome_counts = (
        stays.join(first_death, "person_id", "left")
        .groupBy(category, end_day.alias("end_day"), died_in_hospital.alias("died"))
        .count()
    )
    ended = col("end_day") <= day
    died = col("died")
    states = {
        "in_hospital": ~ended,
        "discharges": ended & ~died,
        "deaths": ended & died,
    }
    return (
        outcome_counts.withColumn(
            "follow_up_day", explode(lit([*range(config.follow_up_days + 1)]))
        )
        .groupBy(category, day)
        .agg(
            F.sum("count").alias("persons"),
            *(
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in states.items()
            ),
        )
        .selectExpr(
            "*",
            "discharges / persons AS discharge_incidence",
            "deaths / persons AS death_incidence",
        )
    )


def insulin_logrank_test(stays: DataFrame) -> DataFrame:
    """Run a site-stratified log-rank test of first-day insulin for each glucose category."""
    risk_table = risk_sets(
        stays,
        ["glucose_category_twa", "src_name"],
        {"exposed": "1", "treated": "insulin"},
        {"leaving": "1", "dying": "status", "dying_treated": "status * insulin"},
    )
    deaths, at_risk = col("dying"), col("exposed")
    p_treated = col("treated") / at_risk
    observed = F.sum("dying_treated")
    expected = F.sum(deaths * p_treated)
    variance = sum_or_zero(
        deaths * p_treated * (1 - p_treated) * try_divide(at_risk - deaths, at_risk - 1)
    )
    return risk_table.groupBy("glucose_category_twa").agg(
        F.sum("leaving").alias("persons"),
        observed.alias("observed_deaths"),
        expected.alias("expected_deaths"),
        variance.alias("logrank_variance"),
        try_divide(F.pow(observed - expected, 2), variance).alias("chi_square"),
    )


def cox_model(stays: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Fit a site-stratified Cox model and return hazard ratios and standard errors for ``terms``.

    Ties use Breslow's method. A ridge penalty (half the sum of squared coefficients) on the partial
    log likelihood keeps the solution unique when a term is constant or there are no deaths.
    """
    with _cox_fit(stays, terms) as (fit, _):
        rows = zip(terms, np.exp(fit.coefficients[0]), np.sqrt(fit.variances[0]))
    schema = "term string, hazard_ratio double, std_error double"
    return small_frame(stays.sparkSession, rows, schema)


def proportional_hazards_check(stays: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Run the Grambsch-Therneau test for time-varying effects in ``cox_model``.

    Each term gets the ``slope`` of its log hazard ratio per day and a ``chi_square`` with one
    degree of freedom; the ``global`` row tests all terms jointly. Both statistics are null unless
    deaths occur at two or more distinct times.
    """
    time = col("survival_time")
    time_stats = avg(time), var_pop(time), F.min(time) < F.max(time)
    mean, variance, has_distinct_times = (
        stays.filter("status = 1").agg(*time_stats).first()
    )
    rows = [(term, None, None) for term in (*terms, "global")]
    if has_distinct_times:
        with _cox_fit(stays, terms) as (fit, death_sums):
            residuals = (F.expr(_schoenfeld_residual(j)) for j in range(len(terms)))
            trend = np.array(
                death_sums.agg(
                    *(F.sum((time - mean) * residual) for residual in residuals)
                ).first()
            )
        slopes = fit.covariance[0] @ trend / variance
        rows = [*zip(terms, slopes, slopes**2 * variance / fit.variances[0])]
        rows.append(("global", None, trend @ slopes))
    return small_frame(
        stays.sparkSession, rows, "term string, slope double, chi_square double"
    )


@contextmanager
def _cox_fit(stays: DataFrame, terms: Sequence[str]) -> Iterator[tuple[Fit, DataFrame]]:
    """Yield the Cox fit and its ``_death_time_sums``; the sums are only valid in the context."""
    aggregated = stays.groupBy(
        lit(0).alias("model"), "src_name", "survival_time", *terms
    ).agg(count("*").alias("patients"), F.sum("status").alias("deaths"))
    with working_copy(aggregated) as cells:
        is_skewed = not find_skewed_keys(cells, ["src_name"]).isEmpty()
        compute_sums = partial(_death_time_sums, cells, terms, is_skewed)
        start = np.zeros((1, len(terms)))
        ridge = np.ones(len(terms))
        fit = maximize(
            lambda at: _partial_likelihood(compute_sums(at), len(terms)), start, ridge
        )
        yield fit, compute_sums(fit.coefficients)


def _term_index_pairs(n_terms: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_terms), 2))


def _death_time_sums(
    cells: DataFrame, terms: Sequence[str], crowded: bool, at: np.ndarray
) -> DataFrame:
    """Compute risk-set and event sums per site and death time for the coefficients ``at``.

    ``s`` is the risk set's total hazard; ``s_j`` and ``s_j_k`` weight it by the indexed terms.
    """
    term_indices = range(len(terms))
    scored = cells.selectExpr(
        "*", f"{linear_predictor(terms, at)} AS eta", "patients * exp(eta) AS hazard"
    )
    moments = {
        "s": "hazard",
        **{f"s_{j}": f"hazard * {terms[j]}" for j in term_indices},
        **{
            f"s_{j}_{k}": f"hazard * {terms[j]} * {terms[k]}"
            for j, k in _term_index_pairs(len(terms))
        },
    }
    death_exprs = {
        "dying": "deaths",
        "dying_eta": "deaths * eta",
        **{f"dying_{j}": f"deaths * {terms[j]}" for j in term_indices},
    }
    return risk_sets(scored, ["src_name"], moments, death_exprs, crowded).filter(
        "dying > 0"
    )


def _schoenfeld_residual(place: int) -> str:
    """Build SQL for the Schoenfeld residuals of term index ``place``, summed per death time."""
    return f"dying_{place} - dying * s_{place} / s"


def _partial_likelihood(death_sums: DataFrame, n_terms: int) -> Derivatives:
    contributions = [
        "dying_eta - dying * ln(s)",
        *map(_schoenfeld_residual, range(n_terms)),
        *(
            f"dying * (s_{j}_{k} - s_{j} / s * s_{k}) / s"
            for j, k in _term_index_pairs(n_terms)
        ),
    ]
    totals = ", ".join(f"coalesce(sum({expr}), 0)" for expr in contributions)
    log_likelihood, *derivatives = death_sums.selectExpr(f"array({totals})").collect()[
        0
    ][0]
    information = np.zeros((n_terms, n_terms))
    for (j, k), entry in zip(_term_index_pairs(n_terms), derivatives[n_terms:]):
        information[j, k] = information[k, j] = entry
    return Derivatives(
        np.array([log_likelihood]), np.array([derivatives[:n_terms]]), information[None]
    )
