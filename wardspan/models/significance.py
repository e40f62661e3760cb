"""Fisher's exact test over many 2x2 contingency tables, with false discovery rate control."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from wardspan.functions.numbers import sum_or_zero
from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize

# By Hoeffding's bound, counts more than this multiple of sqrt(total cases) from their mean have
# a combined probability below 1e-340, which underflows a double.
_TAIL_WIDTH = 20
_BLOCKS = 1024


def with_fisher_p(tables: DataFrame, key: str) -> DataFrame:
    """Add Fisher's exact two-sided ``p_value`` (twice the smaller tail) for each ``key``.

    Each row is a contingency table with ``at_risk_treated``, ``cases_treated``,
    ``at_risk_untreated`` and ``cases_untreated``.
    """
    treated = col("at_risk_treated")
    untreated = col("at_risk_untreated")
    observed, k = col("cases_treated"), col("k")
    cases = observed + col("cases_untreated")
    mean = cases * (treated / (treated + untreated))
    half_width = _TAIL_WIDTH * sqrt(cases)
    min_k = greatest(lit(0), cases - untreated, floor(mean - half_width))
    max_k = least(cases, treated, ceil(mean + half_width))
    # Hypergeometric recurrence: log(P(k) / P(k - 1)) for k treated cases.
    log_ratio = log((cases - k + 1) / k * (treated - k + 1) / (untreated - cases + k))
    window = Window.partitionBy(key)
    weighted = (
        tables.withColumn("k", explode(sequence(min_k, max_k)))
        .withColumn(
            "log",
            F.sum(when(k > min_k, log_ratio).otherwise(0)).over(window.orderBy(k)),
        )
        .withColumn("weight", exp(col("log") - F.max("log").over(window)))
    )
    tails = (
        sum_or_zero(when(side, col("weight")))
        for side in (k <= observed, k >= observed)
    )
    p_value = least(2 * least(*tails) / F.sum("weight"), lit(1.0))
    return weighted.groupBy(tables.columns).agg(p_value.alias("p_value"))


def with_q_values(tests: DataFrame, key: str) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of each ``key``'s ``p_value``."""
    materialized = materialize(tests.withColumn("family", lit(0)))
    scan_args = ["family"], ["p_value", key], floor(col("p_value") * _BLOCKS)
    ranked = running_aggregates(
        materialized, *scan_args, {"place": RunningAggregate("sum", "1")}
    )
    suffix_min = RunningAggregate(
        "min", f"p_value * ({materialized.count()}L / place)", following=True
    )
    ranked = materialize(ranked, replacing=materialized)
    return running_aggregates(ranked, *scan_args, {"q_value": suffix_min}).drop(
        "family", "place"
    )
