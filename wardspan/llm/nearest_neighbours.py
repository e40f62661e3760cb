"""Approximate maximum inner product search, using one robust-pruned graph index per shard.

Vectors are hash-partitioned into shards by id, so clusters of similar vectors are spread across all
shards. One task searches each (query block, shard) pair, and only its top matches are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardspan.llm.frames import materialize_and_free
from wardspan.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_edges,
    project_to_unit_sphere,
)
from wardspan.llm.text import expand_ranges, to_list_array, lengths_to_offsets

# Bounds on rows per shard, and the target shard count. Every query searches every shard, so once
# there are enough shards to saturate a cluster, shard size grows with the table instead.
SHARD_ROW_BOUNDS = 4096, 65_536
TARGET_SHARDS = 256
BLOCK_ROWS = 16_384
# Each task widens its beam until a sample of this many queries reaches the target recall, measured
# against a brute-force search.
CALIBRATION_QUERIES = 96
BEAM_GROWTH = 1.3

_MAX_BEAM_ENTRIES_PER_BATCH = 1 << 20
_NODE_SCHEMA = (
    "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>,"
    " edges array<int>"
)


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build a materialized index with ``shard``, ``vector``, ``vec_ids`` and ``edges`` per node.

    ``vectors`` needs an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    A row is skipped if its id is null, or its vector is null, zero, or has a null or non-finite
    component. All other rows are indexed, and identical vectors within a shard share a node. The
    index can be saved anywhere and searched later. Empty input produces an empty index.
    """
    n_rows = vectors.count()
    n_shards = _num_partitions(
        n_rows, shard_rows or np.clip(n_rows / TARGET_SHARDS, *SHARD_ROW_BOUNDS)
    )
    # Shards are small but expensive to index, so keep Spark from coalescing many into one task.
    sharded = _partition_vectors(vectors, "shard", n_shards).repartitionById(
        n_shards, "shard"
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard, settings)

    return materialize_and_free(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_graph, _NODE_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` follows the same schema and validity rules as the indexed vectors. A query is
    compared with vectors of the same dimension, excluding those with its own id, and gets all of
    them if there are fewer than ``k``. The score is the double-precision inner product, with ties
    broken by lowest id. Rows that share an id are deduplicated, keeping the highest score. If
    either table is empty, so is the result. Beam widths are calibrated to the target ``recall``.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = _num_partitions(queries.count(), BLOCK_ROWS)
    group_keys = "dimensions", "shard", "block"

    def replicate_rows(rows: DataFrame, name: str, count: int) -> DataFrame:
        return rows.withColumn(name, explode(sequence(lit(0), lit(count - 1))))

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(nodes, block, k, math.ceil(k / n_shards), recall)

    grouped_queries = replicate_rows(
        _partition_vectors(queries, "block", n_blocks), "shard", n_shards
    ).groupBy(*group_keys)
    cogrouped = (
        replicate_rows(index, "block", n_blocks)
        .groupBy(*group_keys)
        .cogroup(grouped_queries)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_block, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _num_partitions(n_rows: int, rows_per_partition: float) -> int:
    return max(math.ceil(n_rows / rows_per_partition), 1)


def _partition_vectors(rows: DataFrame, name: str, n_partitions: int) -> DataFrame:
    """Return distinct valid rows with ``dimensions`` and their id's hash partition as ``name``."""
    typed = rows.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_valid = isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    return (
        typed.filter(is_valid)
        .distinct()
        .withColumns({"dimensions": size("vector"), name: partition_id})
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build the graph for one shard, numbering nodes in order of their lowest vector id."""
    shard = shard.sort_by("vec_id")
    vectors = _to_matrix(shard)
    node_ids = (
        pa.array(map(bytes, vectors), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_order = node_ids.argsort(kind="stable")
    offsets = lengths_to_offsets(np.bincount(node_ids))
    vectors = vectors[row_order[offsets[:-1]]]
    edges = build_edges(project_to_unit_sphere(vectors, common_scale=True), settings)
    return pa.table(
        {
            "dimensions": shard["dimensions"][: len(vectors)],
            "shard": shard["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": to_list_array(offsets, shard["vec_id"].to_numpy()[row_order]),
            "vector": _to_list_array(vectors),
            "edges": _to_list_array(edges.astype(np.int32)),
        }
    )


class _ShardIndex:
    """In-memory search index over the nodes of one shard."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        vec_ids = nodes["vec_ids"].combine_chunks()
        self.ids = vec_ids.flatten().to_numpy()
        self.sizes = vec_ids.value_lengths().to_numpy()
        self.firsts = lengths_to_offsets(self.sizes)[:-1]
        self.vectors = _to_matrix(nodes)
        self.points = project_to_unit_sphere(self.vectors, common_scale=True)
        edges = nodes["edges"].combine_chunks().flatten().to_numpy()
        self.edges = edges.reshape(len(nodes), -1).astype(np.int64)

    def beams(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the nodes found by beam search for each query, padded with -1."""
        return beam_search(
            self.points,
            self.edges,
            project_to_unit_sphere(queries, common_scale=False),
            width,
        )

    def best(self, queries: np.ndarray, width: int, count: int) -> list[np.ndarray]:
        """Return the top ``count`` nodes in each query's beam and their exact scores, flattened."""
        candidates = self.beams(queries, width)
        # Sum the products in component order so that identical vectors always tie.
        scores = np.zeros(candidates.shape)
        for query_component, node_component in zip(queries.T, self.vectors.T):
            scores += query_component[:, None] * node_component.take(candidates)
        order = np.lexsort((candidates, -scores, candidates < 0))[:, :count]
        return [
            np.take_along_axis(values, order, axis=1).ravel()
            for values in (candidates, scores)
        ]

    def beam_width(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        least: int,
        shard_k: int,
        recall: float,
    ) -> int:
        """Grow the beam width from ``least`` until recall at ``shard_k`` reaches ``recall``."""
        exact_scores = queries @ self.vectors.T
        exact_scores[(self.ids[self.firsts] == ids[:, None]) & (self.sizes == 1)] = (
            -np.inf
        )
        shard_k = min(shard_k, len(self.vectors))
        kth_score = np.partition(exact_scores, -shard_k)[:, [-shard_k]]
        width = least
        while width < len(self.vectors):
            beam_scores = np.take_along_axis(
                exact_scores, self.beams(queries, width), axis=1
            )
            if (
                np.minimum((beam_scores >= kth_score).sum(axis=1), shard_k).mean()
                >= recall * shard_k
            ):
                break
            width = math.ceil(width * BEAM_GROWTH)
        return width


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, shard_k: int, recall: float
) -> pa.Table:
    """Return at least the top ``k`` matches found in one shard for each query.

    ``shard_k`` is how many of a query's overall top ``k`` a shard holds on average.
    """
    if not (len(nodes) and len(block)):
        return pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    shard = _ShardIndex(nodes)
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block)
    sample = slice(None, None, math.ceil(len(ids) / CALIBRATION_QUERIES))
    # Fetch one extra, since one of the matches may be the query itself.
    fetch_k = k + 1
    width = shard.beam_width(ids[sample], queries[sample], 2 * fetch_k, shard_k, recall)

    batches = np.array_split(
        queries, _num_partitions(len(queries) * width, _MAX_BEAM_ENTRIES_PER_BATCH)
    )
    node_ids, scores = map(
        np.concatenate, zip(*(shard.best(batch, width, fetch_k) for batch in batches))
    )
    sizes = np.minimum(shard.sizes[node_ids], fetch_k) * (node_ids >= 0)
    query_ids = np.repeat(ids, fetch_k).repeat(sizes)
    vec_ids = shard.ids[expand_ranges(shard.firsts[node_ids], sizes)]
    matches = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores.repeat(sizes)}
    )
    pairs = matches.filter(query_ids != vec_ids).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return pairs.aggregate([("score", "max")]).rename_columns({"score_max": "score"})
