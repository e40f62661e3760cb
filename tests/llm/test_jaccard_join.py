"""Tests for the Jaccard join and its stages against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import components, voronoi
from wardspan.llm.components import connected_components
from wardspan.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from wardspan.operators import scans
from wardspan.operators.frames import small_frame
from wardspan.sources import files
from wardspan.sources.scratch import materialize_and_count, get_shared_directory


def generate_mutated_sets(seed: int, count: int) -> list[tuple[int, set]]:
    """Generate sets by slightly mutating earlier ones, to cover the range of Jaccard distances."""
    rng, sets = random.Random(seed), []
    for _ in range(count):
        if not sets or rng.random() < 0.04:
            sets.append({rng.randrange(10**6) for _ in range(rng.randint(1, 60))})
            continue
        parent = sorted(rng.choice(sets[-6:]))
        inherited = rng.sample(parent, max(len(parent) - rng.randint(0, 4), 1))
        sets.append(
            {*inherited, *(rng.randrange(10**6) for _ in range(rng.randint(0, 4)))}
        )
    return list(zip(rng.sample(range(-count, count), count), sets))


def make_tile(sets: list[tuple[int, set]]) -> pa.Table:
    ids, shingles = zip(*sets)
    return pa.table(
        {"doc_id": ids, "shingles": map(list, shingles), "host": [True] * len(sets)}
    )


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1)])
def test_single_task_components_match_brute_force(seed, threshold):
    sets = generate_mutated_sets(seed, 400)
    edge_columns = (
        voronoi._link_similar_sets(make_tile(sets), threshold).to_pydict().values()
    )
    actual = brute_force.components(dict(sets), zip(*edge_columns))
    assert actual == brute_force.similar_groups(sets, threshold)


def test_comparison_count_is_linear_for_near_duplicate_cluster(monkeypatch):
    comparison_counts = []
    original_compare = voronoi._EncodedSets.compare

    def spy_compare(sets, pivots, members):
        comparison_counts.append(len(pivots) * len(members))
        return original_compare(sets, pivots, members)

    monkeypatch.setattr(voronoi._EncodedSets, "compare", spy_compare)
    near_duplicates = [(doc_id, {*range(100), 1000 + doc_id}) for doc_id in range(2000)]
    edges = voronoi._link_similar_sets(make_tile(near_duplicates), Fraction(9, 10))
    assert edges["linked_id"].to_pylist() == [0] * 1999
    assert sum(comparison_counts) == voronoi.NUM_PIVOTS * 2000


def test_splitting_and_tiling_oversized_region_preserves_components(spark):
    threshold = Fraction(9, 10)
    near_duplicates = [
        (1000 + n, {*range(50), *range(-9 * n - n % 7, -9 * n)}) for n in range(150)
    ]
    equidistant = [(2000 + n, {*range(100, 110), 10**7 + n // 2}) for n in range(120)]
    sets = generate_mutated_sets(7, 300) + near_duplicates + equidistant
    rows = [(0, doc_id, True, list(shingles)) for doc_id, shingles in sets]
    schema = "region long, doc_id long, host boolean, shingles array<long>"
    region = small_frame(spark, rows, schema)
    edges = voronoi.find_spanning_edges(
        region, threshold, 40 * voronoi.MIN_SET_WEIGHT
    ).collect()
    assert brute_force.components(dict(sets), edges) == brute_force.similar_groups(
        sets, threshold
    )


def test_oversized_text_region_is_split_by_pivots_and_windows(spark, monkeypatch):
    original_cut_regions = voronoi._cut_regions
    depths = []

    def spy_cut_regions(*args):
        depths.append(args[-1])
        return original_cut_regions(*args)

    monkeypatch.setattr(voronoi, "_cut_regions", spy_cut_regions)
    starts = accumulate(random.Random(5).choices([1, 3, 4, 5], k=150))
    rows = [(start, numbered_words(start, start + 82)) for start in starts]
    actual = find_similarity_groups(
        documents(spark, rows), 3, 0.9, 80 * voronoi.MIN_SET_WEIGHT
    ).collect()
    sets = [(doc_id, brute_force.shingle_set(text, 3)) for doc_id, text in rows]
    expected = brute_force.similar_groups(sets, Fraction(9, 10))
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert depths and 10 < len(set(expected.values())) < 100


def test_components_of_path_star_and_duplicate_edges_use_bounded_storage(
    spark, monkeypatch
):
    scratch_pattern = files.join(get_shared_directory(spark), "*", "*")
    scratch_counts = []

    def spy_materialize(*args):
        result = materialize_and_count(*args)
        scratch_counts.append(len(files.glob(spark, scratch_pattern)))
        return result

    monkeypatch.setattr(components, "materialize_and_count", spy_materialize)
    path = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 50) for leaf in range(30)),
        (7, 50),
        (-2, -1),
        (9, 9),
    ]
    actual = connected_components(
        small_frame(spark, edges, "doc_id long, linked_id long")
    ).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(expected.items())
    assert len(scratch_counts) > 5 and len(set(scratch_counts)) == 1


def test_groups_match_brute_force_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(scans, "CROWDED_ROWS", 7)
    passage = generate_text(50, 90)
    long_text = generate_text(51, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "É ß 漢字 🙂\n\n\x00.",
        *(edited(generate_text(seed % 8, 200), seed % 5, seed) for seed in range(60)),
        *(f"{passage} {generate_text(seed, seed % 25)}" for seed in range(100, 130)),
        *(numbered_words(start, start + 42) for start in range(0, 20, 2)),
        numbered_words(500, 511),
        numbered_words(500, 512),
        numbered_words(600, 610),
        numbered_words(600, 611),
        long_text,
        edited(long_text, 300, 1),
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (21, texts[22]),
        (None, texts[20]),
        (None, "alone"),
    ]
    sets = [(doc_id, brute_force.shingle_set(text, 3)) for doc_id, text in rows]
    groups = brute_force.similar_groups(sets[:-2], Fraction(9, 10))
    actual = find_similarity_groups(
        with_conflicting_columns(documents(spark, rows)), 3, 0.9
    ).collect()
    expected = [
        (doc_id, len(shingles), groups.get(doc_id)) for doc_id, shingles in sets
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    at_threshold = len(texts) - 6
    below_threshold = len(texts) - 4
    assert (
        groups[at_threshold + 1] == at_threshold
        and groups[below_threshold + 1] == below_threshold + 1
    )


def test_deduplication_keeps_lowest_id_per_group(spark):
    text = generate_text(1, 300)
    rows = [
        (5, text),
        (2, edited(text, 2, 0)),
        (9, text.upper()),
        (3, None),
        (4, None),
        (7, "x"),
    ]
    rows += [*rows[:2], (None, text), (None, text)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).orderBy("doc_id")
    assert [row.doc_id for row in collect_and_check_passthrough(deduplicated)] == [
        None,
        2,
        3,
        4,
        7,
    ]


def test_empty_table(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []
