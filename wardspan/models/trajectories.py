"""Cluster stays by their first-day glucose trajectory."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, explode, expr, greatest, least, lit, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.functions.numbers import row_sum
from wardspan.functions.times import seconds_between
from wardspan.models.newton import array_literal
from wardspan.operators.quantiles import exact_quantiles
from wardspan.operators.timeseries import time_weighted_average
from wardspan.sources.scratch import working_copy
from wardspan.stays.chaining import CHAIN_KEY

BLOCK_MEANS = ("mean_1", "mean_2", "mean_3", "mean_4")

# Stop iterating when at most this fraction of rows would change clusters.
_REASSIGNMENT_TOLERANCE = 0.005
# Round centroids to remove floating-point summation noise, so reruns are reproducible.
_DECIMALS = 9


def glucose_trajectories(
    holds: DataFrame, config: StudyConfig = PROTOCOL_CONFIG
) -> DataFrame:
    """Compute ``BLOCK_MEANS`` for chains with values in every quarter-day and none implausible."""
    block_length = config.exposure / len(BLOCK_MEANS)
    block_start = col("chain_start") + lit(block_length) * col("block")
    overlap_seconds = seconds_between(
        greatest("hold_start", block_start),
        least("hold_end", block_start + block_length),
    )
    is_plausible = col("glucose").between(*config.plausible_glucose)
    means = (
        F.max(when(col("block") == block, col("mean"))).alias(name)
        for block, name in enumerate(BLOCK_MEANS)
    )
    return (
        holds.withColumn("block", explode(lit(list(range(len(BLOCK_MEANS))))))
        .withColumn("hold_seconds", overlap_seconds)
        .filter(col("hold_seconds") > 0)
        .groupBy(CHAIN_KEY, "block")
        .agg(when(every(is_plausible), time_weighted_average("glucose")).alias("mean"))
        .groupBy(CHAIN_KEY)
        .agg(*means)
        .dropna()
    )


def k_means(df: DataFrame, columns: Sequence[str], n_clusters: int = 4) -> DataFrame:
    """Run k-means and add ``cluster_id``, numbered from 1 by ascending centroid sum.

    There are ``n_clusters`` non-empty clusters unless there are fewer distinct vectors. Lloyd's
    algorithm is initialized from quantile buckets of the vector sum instead of MLlib's random
    seeds, so the result doesn't depend on partitioning and can only improve on that bucketing.
    ``df`` should be materialized.
    """
    with working_copy(df.groupBy(*columns).count()) as vectors:
        centroids = _initial_centroids(df, columns, n_clusters)
        if not len(centroids):
            return df.withColumn("cluster_id", lit(1))
        prev_centroids = None
        while True:
            sizes, means, n_reassigned = _lloyd_step(
                vectors, columns, centroids, prev_centroids
            )
            if (
                prev_centroids is not None
                and n_reassigned <= _REASSIGNMENT_TOLERANCE * sizes.sum()
            ):
                break
            prev_centroids, centroids = centroids[sizes > 0], means
            if len(centroids) < n_clusters and (
                outlier := _find_farthest_vector(vectors, columns, centroids)
            ):
                prev_centroids, centroids = None, np.vstack([centroids, outlier])
    # `centroids` are the means of the clusters assigned by `prev_centroids`, and nearly all rows
    # are closest to their own cluster's mean.
    ranks = np.argsort(np.argsort(centroids.sum(axis=1), kind="stable")) + 1
    label = f"CAST({array_literal(ranks)}[{_nearest_centroid_sql(columns, prev_centroids)}] AS int)"
    return df.withColumn("cluster_id", expr(label))


def _squared_distances_sql(columns: Sequence[str], centroids: np.ndarray) -> str:
    squared = (
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(columns, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(squared)})"


def _nearest_centroid_sql(columns: Sequence[str], centroids: np.ndarray) -> str:
    distances = _squared_distances_sql(columns, centroids)
    return f"CAST(array_position({distances}, array_min({distances})) - 1 AS int)"


def _initial_centroids(
    df: DataFrame, columns: Sequence[str], n_clusters: int
) -> np.ndarray:
    summed = df.select(*columns, row_sum(map(col, columns)).alias("sum"))
    probabilities = {
        f"cut_{bucket}": bucket / n_clusters for bucket in range(1, n_clusters + 1)
    }
    quantiles = (
        exact_quantiles(summed, [], "sum", probabilities).select(*probabilities).first()
    )
    if None in quantiles:
        return np.empty((0, len(columns)))
    bucket = row_sum((col("sum") > quantile).cast("int") for quantile in quantiles)
    bucket_means = sorted(summed.groupBy(bucket).avg(*columns).collect())
    return np.array([means for _, *means in bucket_means]).round(_DECIMALS)


def _lloyd_step(
    vectors: DataFrame,
    columns: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return cluster sizes, means and the number of rows reassigned since ``prev_centroids``."""
    prev_cluster = _nearest_centroid_sql(
        columns, centroids if prev_centroids is None else prev_centroids
    )
    means = ", ".join(f"sum(count * {name}) / sum(count)" for name in columns)
    agg_exprs = (
        "sum(count)",
        f"sum(if(nearest = {prev_cluster}, 0, count))",
        f"array({means})",
    )
    cluster_stats = sorted(
        vectors.selectExpr(
            "*", f"{_nearest_centroid_sql(columns, centroids)} AS nearest"
        )
        .groupBy("nearest")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    indices, counts, reassignments, new_centroids = zip(*cluster_stats)
    sizes = np.bincount(indices, counts, minlength=len(centroids))
    return sizes, np.array(new_centroids).round(_DECIMALS), sum(reassignments)


def _find_farthest_vector(
    vectors: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> tuple | None:
    """Return the vector farthest from its nearest centroid, or None if all are centroids."""
    distance = expr(f"array_min({_squared_distances_sql(columns, centroids)})")
    candidates = vectors.filter(distance > len(columns) * 10.0 ** (-2 * _DECIMALS))
    return candidates.orderBy(distance.desc(), *columns).select(*columns).first()
