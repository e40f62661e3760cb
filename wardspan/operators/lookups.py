"""Filter large event tables by code sets without shuffling on the code column."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

MAX_INLINE_CODES = 20_000


def filter_by_codes(
    events: DataFrame, column: str, codes: Collection[int]
) -> DataFrame:
    """Return events whose ``column`` is in ``codes``. The predicate is pushed down to the scan."""
    if not codes:
        return events.filter(lit(False))
    # A SQL string reaches the JVM in one Py4J call; Column.isin makes one call per code.
    in_list = ", ".join(f"{code:d}L" for code in sorted(set(codes)))
    return events.filter(f"`{column}` IN ({in_list})")


def events_in_concept_set(
    events: DataFrame,
    column: str,
    concepts: DataFrame,
    max_inline: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Return events whose ``column`` matches a ``concept_id`` in ``concepts``. Nulls never match.

    Spark can't tell at planning time that a subset of a large vocabulary is small, and would
    shuffle all events on their highly skewed codes. The set size is therefore checked first: up to
    ``max_inline`` codes are inlined as a scan filter, and larger sets use a semi join.
    """
    codes = concepts.select(col("concept_id").alias(column))
    code_rows = codes.take(max_inline + 1)
    if len(code_rows) > max_inline:
        return events.join(codes, column, "left_semi").select(events.columns)
    return filter_by_codes(
        events, column, [row[0] for row in code_rows if row[0] is not None]
    )
