"""An exact set-similarity self-join under Jaccard distance, using Voronoi partitioning.

Pivots partition a region into Voronoi cells. A set is a *host* (primary copy) in the cell of its
nearest pivot. By the triangle inequality, it can only be within ``radius`` of another cell's host
if it is at most ``2 * radius`` further from that cell's pivot than from its own; within this window
it is copied there as a *replica*. Each cell becomes a new region, in which replicas need not be
compared with each other. Spark splits recursively until a region fits in one task, and the task
continues the same algorithm locally.

Only connectivity is needed, so sets that are already connected are not compared. A cluster of
near-duplicates is thus resolved by its distances to one pivot, and never expanded into pairs.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardspan.llm.frames import join_lookup
from wardspan.llm.text import expand_ranges, lengths_to_offsets, mix_hashes
from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize, materialize_and_count

NUM_PIVOTS = 8
# Approximate number of shingles one task can join. Each set counts as at least MIN_SET_WEIGHT.
REGION_CAPACITY = 1 << 20
MIN_SET_WEIGHT = 512
# A split is only worthwhile if it leaves at most this fraction of the work.
MAX_SPLIT_RATIO = 0.75
_ROUNDING_TOLERANCE = 1e-9


def find_spanning_edges(
    sets_df: DataFrame, threshold: Fraction, capacity: int = REGION_CAPACITY
) -> DataFrame:
    """Return (``doc_id``, ``linked_id``) edges with the similarity graph's connected components.

    ``sets_df`` has ``region``, ``doc_id``, ``host`` and ``shingles``, a non-empty array of distinct
    longs. Every similar pair must lie within one region and include a host.
    """
    members = sets_df.withColumns(
        {"linked_id": lit(None).cast("long"), "parent_hosts": lit(float("inf"))}
    )
    edge_dfs, tiled_dfs = [], []
    for depth in count():
        oversized_df, n_to_split = materialize_and_count(
            _find_oversized_regions(members, capacity), col("cut")
        )
        members = join_lookup(
            members, oversized_df, "region", col("doc_id")
        ).withColumn(
            "host",
            when(col("unlinked_host"), isnull("linked_id")).otherwise(col("host")),
        )
        tiled_dfs.append(
            _assign_tiles(members.filter(~col("cut").eqNullSafe(True)), capacity)
        )
        if not n_to_split:
            break
        members = materialize(
            _cut_regions(members.filter("cut"), threshold, capacity, depth)
        )
        edge_dfs.append(
            members.filter(isnotnull("linked_id")).select("doc_id", "linked_id")
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _link_similar_sets(tile, threshold)

    tiles = union_by_name(tiled_dfs).groupBy("region", "row", "column")
    return union_by_name(
        [*edge_dfs, tiles.applyInArrow(join_tile, "doc_id long, linked_id long")]
    )


def _find_oversized_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Return regions over capacity, their ``total`` and ``hosts`` weights, and whether to split.

    Every remaining candidate pair includes a host, and also a set not linked to the region's pivot.
    Whichever of those two groups has the lower weight is used as the hosts from here on.
    """
    weight = greatest(size("shingles"), lit(MIN_SET_WEIGHT))
    weights_df = members.groupBy("region").agg(
        F.sum(weight).alias("total"),
        F.sum(weight * col("host").cast("int")).alias("hosts"),
        F.sum(weight * isnull("linked_id").cast("int")).alias("unlinked"),
        F.max("parent_hosts").alias("parent_hosts"),
    )
    host_weight = least("hosts", "unlinked")
    return weights_df.filter(col("total") > capacity).select(
        "region",
        "total",
        host_weight.alias("hosts"),
        (col("unlinked") < col("hosts")).alias("unlinked_host"),
        (
            (host_weight > capacity / 2)
            & (host_weight <= MAX_SPLIT_RATIO * col("parent_hosts"))
        ).alias("cut"),
    )


def _cut_regions(
    members: DataFrame, threshold: Fraction, capacity: int, depth: int
) -> DataFrame:
    """Split oversized regions into Voronoi cells, processing each region in task-sized parts."""
    n_parts = ceil(col("total") / capacity)
    set_hash = xxhash64("shingles", lit(depth))
    sampled_df = (
        members.filter("host")
        .groupBy("region", "total", pmod(set_hash, lit(NUM_PIVOTS)).alias("pivot"))
        .agg(min_by(struct("doc_id", "shingles"), set_hash).alias("set"))
    )
    all_part_ids = explode(sequence(lit(0), n_parts - 1))
    pivots_df = sampled_df.select(
        "region", all_part_ids.alias("part"), "set.*", "pivot"
    )
    part_id = pmod(xxhash64(set_hash), n_parts)
    partitioned_df = members.select(
        "region", part_id.alias("part"), "doc_id", "shingles", "host", "hosts"
    )

    def assign_cells(part: pa.Table) -> pa.Table:
        return _partition_region(part, threshold)

    cells_df = (
        partitioned_df.unionByName(pivots_df, allowMissingColumns=True)
        .groupBy("region", "part")
        .applyInArrow(
            assign_cells,
            "region long, doc_id long, shingles array<long>, hosts long,"
            " cell long, host boolean, linked_id long",
        )
    )
    return cells_df.select(
        xxhash64("region", "cell").alias("region"),
        "doc_id",
        "shingles",
        "host",
        "linked_id",
        col("hosts").cast("double").alias("parent_hosts"),
    )


def _assign_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Assign sets to tiles: one for a small region, several for a region that pivots can't split.

    Hosts are hash-partitioned into the first blocks and replicas into the rest. A tile pairs one
    block of hosts (its ``row``) with the same or a later block (its ``column``).
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(2 * weight / capacity)

    is_host = col("host")
    is_small = isnull("total")
    n_host_blocks = count_blocks(col("hosts"))
    n_replica_blocks = count_blocks(col("total") - col("hosts"))
    set_hash = xxhash64("shingles")
    block = when(is_host, pmod(set_hash, n_host_blocks)).otherwise(
        n_host_blocks + pmod(set_hash, n_replica_blocks)
    )
    last_partner = (
        when(is_host, n_host_blocks + n_replica_blocks).otherwise(n_host_blocks) - 1
    )
    paired_df = (
        members.filter(is_small | (n_host_blocks > 0))
        .withColumn("block", when(is_small, 0).otherwise(block))
        .withColumn(
            "partner", explode(sequence(lit(0), coalesce(last_partner, lit(0))))
        )
    )
    return paired_df.select(
        "region",
        least("block", "partner").alias("row"),
        greatest("block", "partner").alias("column"),
        "doc_id",
        "shingles",
        (is_host & (col("block") <= col("partner"))).alias("host"),
    )


class _EncodedSets:
    """A task's sets, dictionary-encoded so that intersections can be computed by array lookup."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        shingles = rows["shingles"].combine_chunks()
        encoded = shingles.flatten().dictionary_encode()
        self.ids = rows["doc_id"].to_numpy()
        self.threshold = threshold
        self.window = 2 * float(1 - threshold) + _ROUNDING_TOLERANCE
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.sizes)
        self.codes = encoded.indices.to_numpy()
        self.marked = np.zeros(len(encoded.dictionary), np.int32)

    def compare(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pivot-by-member Jaccard distances and a mask of pairs that meet the threshold."""
        sizes = self.sizes[members]
        codes = self.codes[expand_ranges(self.offsets[members], sizes)].astype(np.intp)
        starts = lengths_to_offsets(sizes)[:-1]
        intersection = np.empty((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_codes = self.codes[self.offsets[pivot] : self.offsets[pivot + 1]]
            self.marked[pivot_codes] = 1
            intersection[row] = np.add.reduceat(
                self.marked[codes], starts, dtype=np.int32
            )
            self.marked[pivot_codes] = 0
        union = self.sizes[pivots, None] + sizes - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return 1 - intersection / union, is_similar

    def cells(
        self,
        pivots: np.ndarray,
        members: np.ndarray,
        distances: np.ndarray,
        is_host: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pivot-by-member masks for cell membership and for being a host in that cell.

        Ties are broken by hash. Two hosts only need to be compared once, so hosts are replicated
        only to lower-numbered cells.
        """
        excess = distances - distances.min(axis=0)
        id_hashes = mix_hashes(self.ids.view(np.uint64))
        tiebreakers = mix_hashes(
            mix_hashes(id_hashes[pivots, None]) + id_hashes[members]
        ) | np.uint64(1)
        nearest_cell = np.where(excess == 0, tiebreakers, 0).argmax(axis=0)
        cell = np.arange(len(pivots))[:, None]
        return (excess <= self.window) & (
            ~is_host | (cell <= nearest_cell)
        ), is_host & (cell == nearest_cell)


def _partition_region(part: pa.Table, threshold: Fraction) -> pa.Table:
    """Assign one part of a region to Voronoi cells, returning a row per (set, cell) assignment."""
    part = part.sort_by("pivot")
    sets = _EncodedSets(part, threshold)
    candidates, members = np.split(
        np.arange(len(part)), [len(part) - part["pivot"].null_count]
    )
    # Drop pivots within one window of an earlier pivot, as they would only duplicate its cell.
    pivot_distances, _ = sets.compare(candidates, candidates)
    pivots = candidates[~np.triu(pivot_distances <= sets.window, 1).any(axis=0)]
    distances, is_similar = sets.compare(pivots, members)
    is_host = part["host"].take(members).to_numpy()
    in_cell, is_cell_host = sets.cells(pivots, members, distances, is_host)
    cell_idx, member_idx = np.nonzero(in_cell)
    return (
        part.select(["region", "doc_id", "shingles", "hosts"])
        .take(members[member_idx])
        .append_column("cell", pa.array(cell_idx))
        .append_column("host", pa.array(is_cell_host[in_cell]))
        .append_column(
            "linked_id", pa.array(sets.ids[pivots[cell_idx]], mask=~is_similar[in_cell])
        )
    )


def _link_similar_sets(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each set in a tile to the lowest id in its connected component of similar sets."""
    tile = tile.sort_by("doc_id")
    sets = _EncodedSets(tile, threshold)
    labels = np.arange(len(tile))
    shuffled = np.random.default_rng(0).permutation(len(tile))
    regions = [(shuffled, tile["host"].to_numpy()[shuffled])]
    while regions:
        members, is_host = regions.pop()
        outside_largest_component = (
            labels[members] != np.bincount(labels[members]).argmax()
        )
        is_host = min(is_host, outside_largest_component, key=np.count_nonzero)
        if not is_host.any():
            continue
        is_pivot = is_host & (np.cumsum(is_host) <= NUM_PIVOTS)
        pivots = members[is_pivot]
        distances, is_similar = sets.compare(pivots, members)
        for match_mask in is_similar[is_similar.sum(axis=1) > 1]:
            labels_to_merge = labels[members[match_mask]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

        # Drop the pivots, now compared with every member, so even an unsplittable region shrinks.
        members, is_host = members[~is_pivot], is_host[~is_pivot]
        if is_host.any():
            in_cell, is_cell_host = sets.cells(
                pivots, members, distances[:, ~is_pivot], is_host
            )
            if is_cell_host.sum(axis=1) @ in_cell.sum(
                axis=1
            ) > MAX_SPLIT_RATIO * is_host.sum() * len(members):
                regions.append((members, is_host))
            else:
                cells = zip(in_cell, is_cell_host)
                regions += [
                    (members[cell_mask], host_mask[cell_mask])
                    for cell_mask, host_mask in cells
                    if host_mask.any()
                ]
    is_linked = labels != np.arange(len(tile))
    return pa.table(
        {"doc_id": sets.ids[is_linked], "linked_id": sets.ids[labels[is_linked]]}
    )
