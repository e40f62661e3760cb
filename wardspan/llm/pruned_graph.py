"""Directed proximity graph over one shard of vectors, based on Subramanya et al. (2019).

Vectors are mapped onto a sphere by adding one coordinate (Bachrach et al., 2014), which reduces
maximum inner product search to nearest neighbour search. Searches run in batches, so each step
takes only a few vectorized operations.
"""

import math
from typing import NamedTuple

import numpy as np

# Number of entry nodes per search, and number of beam nodes expanded per step.
ENTRY_NODES = 32
STRIDE = 4
# Each insertion batch grows the graph by this fraction. Nodes in the same batch aren't neighbour
# candidates for each other.
BATCH_GROWTH_RATE = 0.3
_SEARCH_BATCH_SIZE = 128
# A beam entry packs similarity, node id and an "expanded" low bit so that the best sorts first.
_EMPTY_SLOT = np.iinfo(np.int64).max


class GraphSettings(NamedTuple):
    """Maximum out-degree, construction beam width, and pruning relaxation factor.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than the
    source node is.
    """

    degree: int = 32
    beam: int = 40
    relaxation: float = 1.2


def project_to_unit_sphere(vectors: np.ndarray, common_scale: bool) -> np.ndarray:
    """Return unit vectors with one extra coordinate.

    With ``common_scale``, all vectors share one scale factor and the extra coordinate pads each to
    unit norm. Otherwise each vector is normalized separately and the extra coordinate is 0.
    """
    axis = None if common_scale else 1
    scaled = vectors / np.abs(vectors).max(axis, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True).max(axis, keepdims=True)
    residual = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, residual * common_scale]).astype(np.float32)


def build_edges(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return each node's out-neighbours, padded with self-loops.

    The last edge always points to the next node, forming a ring that keeps the graph strongly
    connected.
    """
    n_nodes = len(points)
    insertion_order = np.random.default_rng(0).permutation(n_nodes)
    edges = np.repeat(np.arange(n_nodes)[:, None], settings.degree, axis=1)
    n_inserted = 1
    while n_inserted < n_nodes:
        new_nodes = insertion_order[
            n_inserted : n_inserted + math.ceil(BATCH_GROWTH_RATE * n_inserted)
        ]
        entry_nodes = insertion_order[: min(n_inserted, ENTRY_NODES)]
        candidates = beam_search(
            points, edges, points[new_nodes], settings.beam, entry_nodes
        )
        edges[new_nodes] = robust_prune(points, new_nodes, candidates, settings)
        _add_reverse_edges(points, edges, new_nodes, settings)
        n_inserted += len(new_nodes)
    return np.column_stack([edges, np.roll(np.arange(n_nodes), -1)])


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
    entry_nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the ``width`` nearest nodes found per query, nearest first and padded with -1.

    The search is greedy and stops once every node in its beam has been expanded.
    """
    if entry_nodes is None:
        entry_nodes = np.arange(0, len(points), math.ceil(len(points) / ENTRY_NODES))
    batches = np.split(
        queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
    )
    beams = np.concatenate(
        [
            _beam_search_batch(points, edges, batch, width, entry_nodes)
            for batch in batches
        ]
    )
    return np.where(beams == _EMPTY_SLOT, -1, _unpack_node_ids(beams))


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1


def _pack_beam_entries(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-similarities).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _beam_search_batch(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
    entry_nodes: np.ndarray,
) -> np.ndarray:
    beams = np.full((len(queries), width), _EMPTY_SLOT)
    visited = np.zeros(len(queries) * len(points), np.uint16)
    active = np.arange(len(queries))
    frontier = np.tile(entry_nodes, (len(queries), 1))
    while len(active):
        # Deduplicate nodes reached twice in one step: only the last marker written is read back.
        slots = (frontier + active[:, None] * len(points)).ravel()
        positions = np.flatnonzero(visited.take(slots) == 0)
        slots = slots.take(positions)
        markers = (positions & 0x7FFF) + 1
        visited[slots] = markers
        is_new = np.zeros(frontier.shape, bool)
        is_new.put(positions, visited.take(slots) == markers)

        similarities = (points.take(frontier, axis=0) @ queries[active, :, None])[
            ..., 0
        ]
        candidates = np.where(
            is_new, _pack_beam_entries(similarities, frontier), _EMPTY_SLOT
        )
        best = np.sort(np.hstack([beams[active], candidates]))[:, :width]

        expand_idx = (
            np.arange(len(best))[:, None],
            np.argsort(best & 1 == 1, kind="stable")[:, :STRIDE],
        )
        selected = best[expand_idx]
        best[expand_idx] = selected | 1
        beams[active] = best
        unfinished = selected[:, 0] & 1 == 0
        selected = selected[unfinished]
        active = active[unfinished]
        expanded = _unpack_node_ids(
            np.where(selected == _EMPTY_SLOT, selected[:, :1], selected)
        )
        frontier = edges[expanded].reshape(
            len(active), selected.shape[1] * edges.shape[1]
        )
    return beams


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select out-edges for ``nodes`` from ``candidates``, treating -1 and self-loops as padding.

    Candidates are selected nearest first, unless occluded by a closer selected neighbour. A strict
    pass picks edges in diverse directions, then a relaxed pass fills the remaining slots.
    """
    candidates = np.where(candidates < 0, nodes[:, None], candidates)
    selected = np.repeat(nodes[:, None], settings.degree, axis=1)
    for start in range(0, len(nodes), 4 * _SEARCH_BATCH_SIZE):
        batch = slice(start, start + 4 * _SEARCH_BATCH_SIZE)
        # On the unit sphere, one minus the inner product is half the squared distance.
        distances = (
            1
            - (points.take(candidates[batch], axis=0) @ points[nodes[batch], :, None])[
                ..., 0
            ]
        )
        distances[candidates[batch] == nodes[batch, None]] = np.inf
        sorted_candidates = np.take_along_axis(
            candidates[batch], distances.argsort(kind="stable"), axis=1
        )
        distances.sort()
        candidate_points = points.take(sorted_candidates, axis=0)
        similarities = candidate_points @ candidate_points.swapaxes(1, 2).copy()

        dist_to_selected = np.full(distances.shape, np.inf, np.float32)
        n_selected = np.zeros(len(sorted_candidates), int)
        for factor in (1, settings.relaxation**2):
            for rank in range(sorted_candidates.shape[1]):
                is_eligible = factor * dist_to_selected[:, rank] > distances[:, rank]
                rows = np.flatnonzero(is_eligible & (n_selected < settings.degree))
                selected[start + rows, n_selected[rows]] = sorted_candidates[rows, rank]
                n_selected[rows] += 1
                distances[rows, rank] = np.inf
                dist_to_new = 1 - similarities[rows, rank, rank:]
                dist_to_selected[rows, rank:] = np.minimum(
                    dist_to_selected[rows, rank:], dist_to_new
                )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add edges back to ``new_nodes`` from their neighbours, then re-prune those neighbours."""
    sources = np.repeat(new_nodes, settings.degree)
    targets = edges[new_nodes].ravel()
    order = np.flatnonzero(sources != targets)
    order = order[targets[order].argsort(kind="stable")]
    sources, targets = sources[order], targets[order]
    batch_ids, slots = np.divmod(
        np.arange(len(targets)) - targets.searchsorted(targets), settings.degree
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        nodes, rows = np.unique(targets[in_batch], return_inverse=True)
        candidates = np.full((len(nodes), settings.degree), -1)
        candidates[rows, slots[in_batch]] = sources[in_batch]
        edges[nodes] = robust_prune(
            points, nodes, np.hstack([edges[nodes], candidates]), settings
        )
