"""Merge overlapping or nearby time spans into chains (gaps and islands).

Spans with the same start are aggregated before sorting. Non-skewed keys then get chain IDs from a
regular window function. Skewed keys are processed in parallel by day, which needs more shuffles but
limits each sort to one day of a key's spans.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardspan.functions.numbers import indicator
from wardspan.functions.times import DAY, time_bucket
from wardspan.operators import scans
from wardspan.operators.scans import (
    RunningAggregate,
    find_skewed_keys,
    running_aggregates,
)
from wardspan.sources.scratch import materialize, materialize_and_count


def chain_break(start: Column, prev_end: Column, gap: Column | timedelta) -> Column:
    """Return 1 if a span is the first or starts more than ``gap`` after ``prev_end``, else 0."""
    return indicator(prev_end.isNull() | (start > prev_end + gap))


def previous_end(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, span_id: str
) -> DataFrame:
    """Add ``prev_end``, the end of the previous span per key, ordered by start, end and ID."""
    distinct_spans = spans.groupBy(*keys, start, end).agg(
        F.min(span_id).alias("_first_id")
    )
    prev_span = RunningAggregate(
        "max", f"struct({start}, {end}, _first_id)", inclusive=False
    )
    with_previous = running_aggregates(
        distinct_spans,
        keys,
        [start, end],
        time_bucket(start, DAY),
        {"_before": prev_span},
    )
    # Among duplicate spans, only the first follows a different span; the rest use their own end.
    is_first = col(span_id) == col("_first_id")
    prev_end = when(is_first, col("_before")[end]).otherwise(col(end))
    return spans.join(with_previous, [*keys, start, end]).select(
        *spans.columns, prev_end.alias("prev_end")
    )


def distinct_starts(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: Column | timedelta
) -> DataFrame:
    """Aggregate to one row per key and start, as spans with the same start always share a chain.

    ``_tied_breaks`` counts the chain breaks among those spans. Ordered by end, a span counts as a
    break if the previous one ended more than ``gap`` before their common start.
    """
    breaks_next = chain_break(col(start), col(end), gap)
    last_breaks_next = chain_break(col(start), F.max(end), gap)
    return (
        spans.groupBy(*keys, start)
        .agg(
            F.max(end).alias("_end"),
            count("*").alias("n_spans"),
            (F.sum(breaks_next) - last_breaks_next).alias("_tied_breaks"),
        )
        .withColumnRenamed(start, "_start")
    )


def assign_chain_ids(
    starts: DataFrame,
    keys: Sequence[str],
    gap: Column | timedelta,
    running_max: bool,
    block: Column | None = None,
) -> DataFrame:
    """Add ``chain_id``, the running count of chain breaks per key, including the current start."""
    end_struct = "struct(_end)" if running_max else "struct(_start, _end)"
    preceding_max = {"_before": RunningAggregate("max", end_struct, inclusive=False)}
    is_break = chain_break(col("_start"), col("_before._end"), gap)
    tied_breaks = col("_tied_breaks")
    # With a running maximum, an earlier span that chains to this start also cancels its tied breaks.
    breaks = is_break * (1 + tied_breaks) if running_max else is_break + tied_breaks
    order_by = ["_start"]
    flagged = running_aggregates(
        starts, keys, order_by, block, preceding_max
    ).withColumn("_breaks", breaks)
    return running_aggregates(
        flagged, keys, order_by, block, {"chain_id": RunningAggregate("sum", "_breaks")}
    )


def chain_windows(chained_starts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the time bounds and span count of each chain."""
    return chained_starts.groupBy(*keys, "chain_id").agg(
        F.min("_start").alias("chain_start"),
        F.max("_end").alias("chain_end"),
        F.max("_start").alias("last_start"),
        F.sum("n_spans").alias("n_spans"),
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: Column | timedelta = timedelta(0),
    running_max: bool = True,
) -> DataFrame:
    """Merge each key's spans into chains. With the defaults, this is their interval union.

    Ordered by start and end, a span begins a new chain if it starts more than ``gap`` after the
    maximum preceding end or, if ``running_max`` is false, after the previous span's end. ``gap``
    may be an expression over the keys. The input is read once.

    Returns the keys, ``chain_id``, ``chain_start``, ``chain_end``, ``last_start`` (the start of
    the chain's last span) and ``n_spans``.
    """
    keys = list(keys)

    def build_chains(starts: DataFrame, block: Column | None = None) -> DataFrame:
        return chain_windows(
            assign_chain_ids(starts, keys, gap, running_max, block), keys
        )

    spans, n_spans = materialize_and_count(spans.select(*keys, start, end), lit(True))
    skewed_keys, n_skewed = None, 0
    if n_spans > scans.CROWDED_ROWS:
        skewed_keys, n_skewed = materialize_and_count(
            find_skewed_keys(spans, keys), lit(True)
        )
    if not n_skewed:
        return build_chains(distinct_starts(spans, keys, start, end, gap))
    regular, skewed = (
        distinct_starts(spans.join(skewed_keys, keys, how), keys, start, end, gap)
        for how in ("left_anti", "left_semi")
    )
    return build_chains(regular).unionByName(
        build_chains(materialize(skewed), time_bucket("_start", DAY))
    )
