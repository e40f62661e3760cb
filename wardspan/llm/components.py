"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, least, struct, when

from wardspan.llm.frames import with_group_min
from wardspan.sources.scratch import materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each id in ``doc_id`` or ``linked_id`` its minimum reachable id as ``component_id``.

    Self-loops are ignored. The edge count never grows, each iteration's materialized result replaces
    the previous one, and high-degree nodes are spread across multiple tasks.
    """
    node = col("doc_id")
    neighbor = col("linked_id")
    min_id = least("doc_id", "group_min")
    reverse_edge = struct(neighbor.alias("doc_id"), node.alias("linked_id"))
    symmetric_edges = array(struct(node, neighbor), reverse_edge)
    materialized = None
    for is_large_star in cycle([True, False]):
        adjacency = (
            edges.filter(node != neighbor).select(inline(symmetric_edges)).distinct()
        )
        adjacency_with_min = with_group_min(adjacency, ["doc_id"], neighbor, neighbor)
        # The graph has converged to a forest of stars once every edge's smaller endpoint is the
        # minimum id in the neighborhood.
        materialized, num_unconverged = materialize_and_count(
            adjacency_with_min, min_id != least(node, neighbor), materialized
        )
        if not num_unconverged:
            min_edges = materialized.filter(neighbor == col("group_min"))
            return min_edges.select(node, min_id.alias("component_id"))
        if is_large_star:
            active_edges = materialized.filter(neighbor > node)
            source_node = neighbor
        else:
            active_edges = materialized.filter(neighbor < node)
            source_node = when(neighbor == min_id, node).otherwise(neighbor)
        edges = active_edges.select(
            source_node.alias("doc_id"), min_id.alias("linked_id")
        )
