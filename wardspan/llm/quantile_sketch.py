"""Mergeable quantile sketches with a guaranteed relative error (DDSketch, Masson et al., 2019).

A sketch counts positive values in logarithmic buckets and is stored as one row per bucket. Merging
sums the counts per bucket, so it is lossless, order-independent, and distributed across many tasks
even for a corpus-wide sketch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, struct, when

# Values from 1e-9 to 1e9 need at most 8,400 buckets.
BUCKET_RATIO = 1.005


def build_sketch(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` per key and ``bucket`` of ``value``, ignoring non-positive values."""
    bucket = floor(log(BUCKET_RATIO, value)).alias("bucket")
    return rows.filter(value > 0).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that have the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantile_bounds(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and the bounds (``least``, ``most``) of each named quantile.

    The q-quantile is the smallest value whose cumulative fraction is at least q.
    """
    sketch_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum("count").over(
        sketch_window
    )

    def compute_bounds(quantile: float) -> Column:
        lower = F.pow(
            BUCKET_RATIO, F.min(when(col("reached") >= quantile, col("bucket")))
        )
        return struct(lower.alias("least"), (lower * BUCKET_RATIO).alias("most"))

    bound_cols = (
        compute_bounds(quantile).alias(name) for name, quantile in quantiles.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *bound_cols)
