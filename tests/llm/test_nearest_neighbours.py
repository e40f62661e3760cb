"""Tests for graph search against brute-force k-NN on random, clustered and edge-case vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from wardspan.llm import nearest_neighbours, queries
from wardspan.llm.nearest_neighbours import build_index, search
from wardspan.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_edges,
    project_to_unit_sphere,
    robust_prune,
)
from wardspan.operators.frames import small_frame


def make_vectors_df(spark, rows):
    return small_frame(spark, rows, "vec_id long, embedding array<double>")


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    """Return the exact top-k ``(query_id, rank, vec_id, score)`` rows, given valid vectors."""
    matches = []
    for query_id, query in query_rows:
        best_scores: dict[int, float] = {}
        for vec_id, vector in rows:
            if vec_id != query_id and len(vector) == len(query):
                score = float(np.cumsum(np.multiply(query, vector))[-1])
                best_scores[vec_id] = max(score, best_scores.get(vec_id, -math.inf))
        ranked = sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))[
            :k
        ]
        matches += [(query_id, rank, *match) for rank, match in enumerate(ranked, 1)]
    return matches


def compute_recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of expected matches retrieved with exactly the expected score."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    match_sets = (
        {(query_id, *match) for query_id, _, *match in rows}
        for rows in (actual, expected)
    )
    return len(set.intersection(*match_sets)) / len(expected)


def test_robust_prune_matches_reference():
    points = project_to_unit_sphere(
        np.random.default_rng(1).standard_normal((60, 3)), common_scale=False
    )
    settings = GraphSettings(degree=9)
    all_nodes = np.arange(60)

    def distance(i: int, j: int) -> float:
        return np.linalg.norm(points[i] - points[j])

    for node, edges in enumerate(
        robust_prune(points, all_nodes, all_nodes[None], settings)
    ):
        selected: list[int] = []
        for factor in (1, settings.relaxation):
            for candidate in sorted(
                set(range(60)) - {node}, key=lambda other: distance(node, other)
            ):
                closer = (
                    neighbour
                    for neighbour in selected
                    if distance(node, neighbour) <= distance(node, candidate)
                )
                if all(
                    factor * distance(neighbour, candidate) > distance(node, candidate)
                    for neighbour in closer
                ):
                    selected.append(candidate)
        assert edges.tolist() == (selected + [node] * 9)[:9]


def test_full_width_beam_returns_all_nodes_in_score_order():
    points = project_to_unit_sphere(
        np.random.default_rng(2).standard_normal((150, 6)), common_scale=True
    )
    edges = build_edges(points, GraphSettings(degree=1, beam=2))
    (actual,) = beam_search(points, edges, points[:1], 151)
    assert actual.tolist() == [*np.argsort(-points @ points[0]), -1]


@pytest.mark.parametrize(
    "kind", ["isotropic", "clustered", "uneven lengths", "a third alike"]
)
def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32))
    if kind == "clustered":
        vectors = 0.2 * vectors + rng.standard_normal((40, 32))[np.arange(3000) % 37]
    elif kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1))
    elif kind == "a third alike":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3] * (np.arange(1000) % 2)[:, None]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        make_vectors_df(spark, rows), 1000, GraphSettings(degree=8, beam=16)
    )
    assert index.select("shard").distinct().count() == 3
    actual = search(index, make_vectors_df(spark, rows[::50]), k=10).collect()
    assert compute_recall(actual, brute_force_knn(rows, rows[::50], 10)) >= 0.9


def test_recall_on_sample_table(spark, data_dir):
    source = data_dir / "sf0.1"
    table = pq.read_table(
        source / "embeddings.parquet", columns=["vec_id", "embedding"]
    )
    rows = list(zip(*table.to_pydict().values()))
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, str(source)).collect(), expected
        )
        >= 0.9
    )


def test_handles_ties_duplicates_and_invalid_rows(spark):
    valid_rows = [
        *((vec_id, [1.0, 2.0]) for vec_id in range(30, 0, -1)),
        *[(-7, [2.0, 1.5]), (40, [3.0, 1.0])],
        *[(41, [9.0, 9.0]), (41, [-9.0, 0.0]), (41, [9.0, 9.0])],
        *[(50, [1e-200, 0.0, 0.0]), (51, [0.0, -1e200, 1.0]), (52, [1.0] * 5000)],
    ]
    invalid_rows = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    invalid_rows = [*enumerate(invalid_rows, 60), (None, [1.0, 2.0])]
    index = build_index(
        with_conflicting_columns(make_vectors_df(spark, valid_rows + invalid_rows)),
        shard_rows=16,
    )
    query_rows = [row for row in valid_rows if row[0] in (-7, 2, 50, 52)]
    actual = search(
        index,
        with_conflicting_columns(make_vectors_df(spark, query_rows * 2 + invalid_rows)),
        k=5,
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force_knn(valid_rows, query_rows, 5)
    )


def test_empty_tables(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert search(build_index(empty_df), vectors_df).collect() == []
    assert search(build_index(vectors_df), empty_df).collect() == []
