"""Fixed-width summaries (digests) of charted events for counting distinct minutes and codes.

A digest row covers a span of about 17 hours, with one bitmap for minutes and one for frequent
codes. Each rare code gets its own row. Digests can therefore be built and merged with plain hash
aggregates, and their size is bounded by the time range and vocabulary, regardless of event count.

Once a time segment has all its events, its digests can be compacted: no other segment contains the
same minutes, so a count can replace the minute bitmap.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardspan.functions.times import MINUTE, time_bucket
from wardspan.operators.bitmaps import Bitmap

# Number of events sampled to find frequent codes. The choice of codes doesn't affect any count.
EVENT_SAMPLE_SIZE = 20_000

_MINUTES = Bitmap("minutes", words=16)
_CODES = Bitmap("codes", words=2)
# Digest row kinds. Rare-code rows store the code in the span column.
_MEASURED, _OBSERVED, _RARE_CODE = range(3)
_DIGEST_KEYS = "kind", "span"
_MERGE_AGGREGATES = "sum(rows) AS rows", "min(first_minute) AS first_minute"


def find_frequent_codes(events: DataFrame) -> list[int]:
    """Return the top sampled codes that fit in the code bitmap, most frequent first."""
    code_counts = Counter(
        code for (code,) in events.select("code").take(EVENT_SAMPLE_SIZE)
    )
    del code_counts[None]
    return [code for code, _ in code_counts.most_common(_CODES.size)]


def with_minute(events: DataFrame) -> DataFrame:
    """Add the index of the ``minute`` bucket in which each event was charted."""
    return events.withColumn("minute", time_bucket("charted_at", MINUTE))


def digest(
    events: DataFrame, keys: Sequence[str], frequent_codes: Sequence[int]
) -> DataFrame:
    """Aggregate ``events``, which must have a ``minute`` column, into digests per key.

    Only digests built with the same ``frequent_codes`` can be merged.
    """
    codes_expr = f"CAST(array({', '.join(f'{code}L' for code in frequent_codes)}) AS array<bigint>)"
    kinds_expr = f"""
        CASE WHEN NOT measured THEN array({_OBSERVED})
             WHEN code_bit < 0 THEN array({_MEASURED}, {_RARE_CODE})
             ELSE array({_MEASURED}) END
    """
    aggregates = (
        "count(*) AS rows",
        "min(minute) AS first_minute",
        *_MINUTES.built_from("minute_bit"),
        *_CODES.built_from("code_bit"),
    )
    return (
        events.selectExpr(
            "*", f"if(measured, array_position({codes_expr}, code), 0) - 1 AS code_bit"
        )
        .selectExpr(
            "*",
            f"minute % {_MINUTES.size} AS minute_bit",
            f"explode({kinds_expr}) AS kind",
        )
        .selectExpr(
            "*", f"if(kind = {_RARE_CODE}, code, minute div {_MINUTES.size}) AS span"
        )
        .groupBy(*keys, *_DIGEST_KEYS)
        .agg(*map(expr, aggregates))
    )


def merge(digests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge digests by ``keys``, summing row counts and unioning the minute and code bitmaps."""
    aggregates = *_MERGE_AGGREGATES, *_MINUTES.united(), *_CODES.united()
    return digests.groupBy(*keys, *_DIGEST_KEYS).agg(*map(expr, aggregates))


def counts(digests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five monitoring counts and ``first_minute`` from digests merged by ``keys``."""
    return _totals(_with_minute_counts(digests), keys)


def compact_digests(digests: DataFrame, shared_minute: str = "NULL") -> DataFrame:
    """Compact the merged digests of non-overlapping segments for ``aggregate_compacted_counts``.

    A row keeps a span only if it needs deduplication across segments: a rare code, or a minute
    split by a segment boundary. Such a minute needs its own digest, keyed by ``shared_minute``.
    """
    span = expr(f"if(kind = {_RARE_CODE}, span, {shared_minute})")
    return _with_minute_counts(digests).withColumn("span", span)


def aggregate_compacted_counts(
    compacted_digests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate compacted segment digests by ``keys`` into the same columns as ``counts``."""
    aggregates = (
        *_MERGE_AGGREGATES,
        "if(span IS NULL, sum(minutes), 1) AS minutes",
        *_CODES.united(),
    )
    return _totals(
        compacted_digests.groupBy(*keys, *_DIGEST_KEYS).agg(*map(expr, aggregates)),
        keys,
    )


def _with_minute_counts(digests: DataFrame) -> DataFrame:
    return digests.selectExpr("*", f"{_MINUTES.count()} AS minutes").drop(
        *_MINUTES.columns
    )


def _totals(digest_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def sum_for_kind(value: str, kind: int) -> str:
        return f"sum(if(kind = {kind}, {value}, 0))"

    aggregates = (
        f"{sum_for_kind('rows', _MEASURED)} AS num_measurements",
        f"{sum_for_kind('1', _RARE_CODE)} + {_CODES.united_count()} AS num_measurement_types",
        f"{sum_for_kind('minutes', _MEASURED)} AS distinct_minute_events",
        f"{sum_for_kind('rows', _OBSERVED)} AS num_observations",
        f"{sum_for_kind('minutes', _OBSERVED)} AS obs_distinct_minute_events",
        "min(first_minute) AS first_minute",
    )
    return digest_counts.groupBy(*keys).agg(*map(expr, aggregates))
