"""Reachability in graphs that may be deep or cyclic.

Both operators use path doubling, so a path of a thousand edges takes about ten iterations. Each
iteration is materialized to truncate the plan and avoid recomputation after executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize, materialize_and_count


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``."""
    not_self_loop = col("source") != col("target")
    distinct_edges = edges.select("source", "target").filter(not_self_loop).distinct()
    paths = materialize(distinct_edges.withColumn("hops", lit(1)))
    max_hops = 1
    while True:
        # Each new shortest path is a prefix of exactly max_hops edges followed by a known path.
        prefixes = paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        extended_paths = (
            prefixes.join(paths.withColumnRenamed("source", "via"), "via")
            .filter(not_self_loop)
            .select("source", "target", (col("hops") + max_hops).alias("hops"))
        )
        new_paths = (
            union_by_name([paths, extended_paths])
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
            .filter(col("hops") > max_hops)
        )
        max_hops *= 2
        new_paths, n_extendable = materialize_and_count(
            new_paths, col("hops") == max_hops
        )
        paths = union_by_name([paths, new_paths])
        if not n_extendable:
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in a graph with at most one ``parent`` per node.

    Following parents leads to either a root or a cycle. The component ID is the root, which has no
    output row of its own, or the smallest node in the cycle.
    """
    # `ahead` is the current end of a node's path; `lowest` is the smallest node visited before it.
    paths = materialize(
        edges.selectExpr(
            "node",
            "parent AS ahead",
            "node AS lowest",
            "CAST(NULL AS bigint) AS component",
        )
    )
    is_unresolved = col("component").isNull()
    # A node that is the minimum of two consecutive subpaths was visited twice, so it is on a cycle.
    component_expr = """
        CASE WHEN onward IS NULL THEN ahead
             WHEN onward.component IS NOT NULL THEN onward.component
             WHEN onward.lowest = lowest THEN lowest END AS component
    """
    remaining = True
    while remaining:
        suffixes = paths.selectExpr(
            "node AS ahead", "struct(ahead, lowest, component) AS onward"
        )
        extended_paths = (
            paths.filter(is_unresolved)
            .join(suffixes, "ahead", "left")
            .selectExpr(
                "node",
                "onward.ahead",
                "least(lowest, onward.lowest) AS lowest",
                component_expr,
            )
        )
        all_paths = union_by_name([paths.filter(~is_unresolved), extended_paths])
        paths, remaining = materialize_and_count(
            all_paths, is_unresolved, replacing=paths
        )
    return paths.select("node", "component")
