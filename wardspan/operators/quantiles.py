"""Exact quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from wardspan.sources.scratch import materialize

SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the named quantiles, with linear interpolation, and the count ``n`` per group.

    Spark's ``percentile`` keeps all distinct values of a group in memory. Here a sketch with
    bounded rank error first brackets each quantile. A second pass counts the values below the
    bracket and sorts only those inside it, on the order of ``n / accuracy``. Rows with a null key
    or value are ignored, and ``df`` is read twice.
    """
    values = df.select(*keys, col(value).alias("value")).dropna()
    sketches = materialize(_quantile_brackets(values, keys, probabilities, accuracy))
    if keys:
        bracketed = values.join(sketches, list(keys))
    else:
        bracketed = values.withColumn("brackets", sketches.scalar())
    quantile_keys = [*keys, "n", "name", "rank"]
    # Only the count of values below the bracket matters, so clamp them to its lower bound.
    counts = (
        bracketed.select(*keys, "value", inline("brackets"))
        .filter(col("value") <= col("high"))
        .groupBy(*quantile_keys, greatest("value", "low").alias("value"))
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*quantile_keys).orderBy("value")
    )
    lower, upper = (
        F.min(when(col("seen") > round_fn("rank"), col("value")))
        for round_fn in (floor, ceil)
    )
    interpolated = lower + (upper - lower) * (col("rank") - floor("rank"))
    pivot_columns = [
        F.max(when(col("name") == name, col("quantile"))).alias(name)
        for name in probabilities
    ]
    return (
        counts.withColumn("seen", cumulative_count)
        .groupBy(quantile_keys)
        .agg(interpolated.alias("quantile"))
        .groupBy(*keys)
        .agg(*pivot_columns, F.max("n").alias("n"))
    )


def _quantile_brackets(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Return each quantile's 0-based ``rank``, group size ``n`` and ``low``/``high`` bounds."""
    # The sketch's rank error is at most n / accuracy. When n >= accuracy, the rest of the
    # margin covers the three ranks that interpolation and rounding can add.
    margin = 4 / accuracy
    n = count("*")
    min_value = F.min("value")
    max_value = F.max("value")
    bounds = [
        p + offset for p in probabilities.values() for offset in (-margin, margin)
    ]
    sketch = percentile_approx(
        "value", [min(max(bound, 0.0), 1.0) for bound in bounds], accuracy
    )
    brackets = [
        struct(
            lit(name).alias("name"),
            n.alias("n"),
            ((n - 1) * float(p)).alias("rank"),
            when(n >= accuracy, sketch[2 * i]).otherwise(min_value).alias("low"),
            when(n >= accuracy, sketch[2 * i + 1]).otherwise(max_value).alias("high"),
        )
        for i, (name, p) in enumerate(probabilities.items())
    ]
    return values.groupBy(*keys).agg(array(*brackets).alias("brackets"))
