"""Skew-tolerant running aggregates and as-of joins that split each key across tasks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from wardspan.functions.times import DAY, time_bucket
from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize

# Skew threshold. One task sorts this many rows in well under a second, faster than splitting them.
CROWDED_ROWS = 100_000

_BLOCK = "_block"

# SQL templates that merge the carry-over from other blocks with the block-local result.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({carried} + {local}, {carried}, {local})",
    "min": "least({carried}, {local})",
    "max": "greatest({carried}, {local})",
}


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding (or following) each row; null if there are none.

    Attributes:
        fold: The aggregate function: ``sum``, ``min`` or ``max``.
        value: The column or SQL expression to aggregate.
        following: Whether to aggregate following rows instead of preceding rows.
        inclusive: Whether to include the current row.
    """

    fold: str
    value: str
    following: bool = False
    inclusive: bool = True

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return this aggregate as a SQL window expression."""
        direction = "DESC" if self.following else "ASC"
        return (
            f"{self.fold}({self.value}) OVER (PARTITION BY {', '.join(partition_by)}"
            f" ORDER BY {', '.join(f'{column} {direction}' for column in order_by)} ROWS BETWEEN"
            f" UNBOUNDED PRECEDING AND {'CURRENT ROW' if self.inclusive else '1 PRECEDING'})"
        )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for a single window partition."""
    return rows.groupBy(*keys).count().filter(col("count") > CROWDED_ROWS).select(*keys)


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by ``order_by``.

    A window function sorts each key in a single task. Here each key is split into blocks of
    consecutive rows that are scanned in parallel, and only the block totals are scanned per key.

    ``keys`` and ``order_by`` must be non-null and jointly unique, and ``block`` must be
    non-decreasing in that order. ``rows`` is read twice, so it should be materialized or be an
    aggregate, whose shuffle Spark reuses. If there are no skewed keys (see ``find_skewed_keys``),
    pass None as ``block`` to use a regular window function.
    """
    if block is None:
        window_exprs = (
            f"{spec.over(keys, order_by)} AS {name}"
            for name, spec in aggregates.items()
        )
        return rows.selectExpr("*", *window_exprs)
    block_keys = [*keys, _BLOCK]
    # A nullable block would add a null filter to one side of the join and prevent shuffle reuse.
    blocked = rows.withColumn(_BLOCK, coalesce(block, lit(0)))
    total_exprs = []
    carry_exprs = []
    local_exprs = []
    merge_exprs = []
    for name, spec in aggregates.items():
        carry_spec = spec._replace(value=f"_totals.{name}", inclusive=False)
        total_exprs.append(f"{spec.fold}({spec.value}) AS {name}")
        carry_exprs.append(f"{carry_spec.over(keys, [_BLOCK])} AS _carried_{name}")
        local_exprs.append(f"{spec.over(block_keys, order_by)} AS _local_{name}")
        merge_expr = _MERGE_EXPRESSIONS[spec.fold].format(
            carried=f"_carried_{name}", local=f"_local_{name}"
        )
        merge_exprs.append(f"{merge_expr} AS {name}")
    carry_overs = (
        blocked.groupBy(block_keys)
        .agg(expr(f"struct({', '.join(total_exprs)}) AS _totals"))
        .selectExpr(*block_keys, *carry_exprs)
    )
    local_results = blocked.selectExpr("*", *local_exprs)
    return local_results.join(carry_overs, block_keys).selectExpr(
        *rows.columns, *merge_exprs
    )


class AsOfSpec(NamedTuple):
    """Match criteria for an as-of join.

    Attributes:
        later: Whether to search forward for the next row instead of backward for the previous one.
        inclusive: Whether to allow exact timestamp matches.
        within: The tolerance, or maximum time difference between matched rows.
    """

    later: bool
    inclusive: bool
    within: timedelta


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    specs: Mapping[str, AsOfSpec],
    ties: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Join each left row to the nearest right rows in time, adding one struct column per spec.

    The struct holds ``right_time`` and the right row's other non-key columns, or is null if there
    is no match. ``ties`` breaks timestamp ties by taking the minimum or maximum by those columns.
    Both sides are unioned into one timeline, so the cost is linear in their sizes.
    """
    value_columns = [name for name in right.columns if name not in (*keys, right_time)]
    candidates = right.filter(col(right_time).isNotNull()).select(
        *keys,
        col(right_time).alias(left_time),
        struct(right_time, *value_columns).alias("_point"),
    )
    timeline = materialize(
        union_by_name([candidates, left.select(*keys, left_time)])
        .groupBy(*keys, left_time)
        .agg(ties("_point").alias("_point"), bool_or(isnull("_point")).alias("_probed"))
    )
    aggregates = {
        name: RunningAggregate(
            "min" if spec.later else "max", "_point", spec.later, spec.inclusive
        )
        for name, spec in specs.items()
    }
    nearest = running_aggregates(
        timeline, keys, [left_time], time_bucket(left_time, DAY), aggregates
    )
    within_tolerance = {
        name: when(
            F.abs(col(name)[right_time] - col(left_time)) <= spec.within, col(name)
        )
        for name, spec in specs.items()
    }
    # Keep only timestamps from the left side to reduce the data shuffled for the join.
    matches = (
        nearest.filter("_probed")
        .select(*keys, left_time, *specs)
        .withColumns(within_tolerance)
    )
    return left.join(matches, [*keys, left_time], "left")
