"""Test the generic operators against brute-force references on data with ties and edge cases."""

import random
from collections import defaultdict
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit

from tests.support import assert_same_rows, at, collect_rows
from wardspan.operators import (
    frames,
    graphs,
    intervals,
    islands,
    lookups,
    quantiles,
    scans,
)
from wardspan.operators.frames import small_frame

INTERVAL_SCHEMA = "id long, person_id long, {} timestamp_ntz, {} timestamp_ntz"
seeds = st.integers(0, 2**32)


def generate_intervals(seed: int, count: int = 150) -> list[tuple]:
    """Generate intervals on a coarse grid; some are reversed, or skip or span a full cell cycle."""
    rng = random.Random(seed)
    cycle_hours = 24 * intervals.CELLS
    starts = (
        3 * rng.randrange(40) + rng.choice([0] * 9 + [cycle_hours])
        for _ in range(count)
    )
    lengths = [-30, -9, 0, 1, 3, 3, 6, 6, 27] * 8 + [800, 2 * cycle_hours]
    return [
        (
            span_id,
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            at(start),
            at(start + rng.choice(lengths)),
        )
        for span_id, start in enumerate(starts)
    ]


def reference_chains(
    spans: list[tuple], gap: timedelta, running_max: bool
) -> list[tuple]:
    chains = defaultdict(list)
    for person_id in {span[1] for span in spans}:
        person_spans = sorted(span[2:] for span in spans if span[1] == person_id)
        ends = [end for _, end in person_spans]
        chain_starts = [
            start
            for i, (start, _) in enumerate(person_spans)
            if i == 0 or start > (max(ends[:i]) if running_max else ends[i - 1]) + gap
        ]
        for start, end in person_spans:
            chains[person_id, sum(s <= start for s in chain_starts)].append(
                (start, end)
            )
    return [
        (
            *key,
            members[0][0],
            max(end for _, end in members),
            members[-1][0],
            len(members),
        )
        for key, members in chains.items()
    ]


@pytest.mark.parametrize("crowded_rows", [18, 1000])
@pytest.mark.parametrize("running_max", [False, True])
@given(seeds, st.sampled_from([0, 3, 6, 30]))
def test_merge_spans(spark, running_max, crowded_rows, seed, gap_hours):
    spans = generate_intervals(seed)
    gap = timedelta(hours=gap_hours)
    df = small_frame(spark, spans, INTERVAL_SCHEMA.format("a", "b"))
    with mock.patch.object(scans, "CROWDED_ROWS", crowded_rows):
        merged = islands.merge_spans(df, ["person_id"], "a", "b", gap, running_max)
    assert_same_rows(collect_rows(merged), reference_chains(spans, gap, running_max))


@given(seeds)
def test_larger_gap_never_increases_chain_count_and_preserves_all_spans(spark, seed):
    spans = generate_intervals(seed)
    df = small_frame(spark, spans, INTERVAL_SCHEMA.format("a", "b"))
    variants = df.withColumn("hours", explode(lit([0, 2, 6, 24])))
    gap = lit(timedelta(hours=1)) * col("hours")
    merged = islands.merge_spans(variants, ["person_id", "hours"], "a", "b", gap, False)
    totals = sorted(
        collect_rows(merged.groupBy("hours").agg(F.count("*"), F.sum("n_spans")))
    )
    _, chain_counts, span_counts = zip(*totals)
    assert list(chain_counts) == sorted(chain_counts, reverse=True)
    assert set(span_counts) == {len(spans)}


@given(seeds)
def test_interval_joins(spark, seed):
    windows = generate_intervals(seed, 60)
    events = generate_intervals(seed + 1)
    chains = small_frame(
        spark, windows, INTERVAL_SCHEMA.format("chain_start", "chain_end")
    )
    spans = small_frame(
        spark, events, INTERVAL_SCHEMA.format("a", "b")
    ).withColumnRenamed("id", "event")
    pairs = [(w, e) for w in windows for e in events if w[1] == e[1]]
    contained = [(w[0], e[0]) for w, e in pairs if w[2] <= e[2] < w[3]]
    overlapping = [(w[0], e[0]) for w, e in pairs if e[2] < w[3] and e[3] >= w[2]]

    matched_events = intervals.events_in_window(chains, spans, "a")
    assert_same_rows(collect_rows(matched_events.select("id", "event")), contained)
    matched_chains = intervals.chains_with_event(chains, spans, "a")
    assert set(collect_rows(matched_chains.select("id"))) == {
        (window,) for window, _ in contained
    }
    unmatched = [
        (None, e[0]) for e in events if e[0] not in dict(map(reversed, contained))
    ]
    left_joined = intervals.left_join_events_to_chains(chains, spans, "a")
    assert_same_rows(
        collect_rows(left_joined.select("id", "event")), contained + unmatched
    )
    overlap_events = intervals.events_overlapping(chains, spans, "a", "b")
    assert_same_rows(collect_rows(overlap_events.select("id", "event")), overlapping)
    overlap_chains = intervals.chains_overlapped(chains, spans, "a", "b")
    assert set(collect_rows(overlap_chains.select("id"))) == {
        (window,) for window, _ in overlapping
    }


@pytest.mark.parametrize(
    "seed, as_if_large", [(0, False), (1, False), (2, True), (3, True)]
)
def test_count_in_windows(spark, monkeypatch, seed, as_if_large):
    if as_if_large:
        monkeypatch.setattr(intervals, "MAX_BROADCAST_CELLS", 0)
        monkeypatch.setattr(scans, "CROWDED_ROWS", 10)
    windows = generate_intervals(seed, 60)
    events = generate_intervals(seed + 1)
    chains = small_frame(
        spark, windows, INTERVAL_SCHEMA.format("chain_start", "chain_end")
    )
    spans = small_frame(spark, events, INTERVAL_SCHEMA.format("a", "b")).drop("id")
    counts = intervals.count_in_windows(
        chains, spans, "a", "chain_start", "chain_end", "n"
    )
    expected = {
        w[0]: sum(e[1] == w[1] and w[2] <= e[2] < w[3] for e in events) for w in windows
    }
    assert dict(collect_rows(counts.select("id", "n"))) == expected


@given(seeds)
def test_running_aggregates_match_window_semantics(spark, seed):
    rng = random.Random(seed)
    values = [None, None, *range(-5, 5)]
    rows = [
        (key, n, rng.choice(values)) for key in "ab" for n in rng.sample(range(99), 40)
    ]
    df = small_frame(spark, rows, "key string, place int, value long")
    specs = {
        f"{agg}_{following}_{inclusive}": scans.RunningAggregate(
            agg, "value", following, inclusive
        )
        for agg in ("sum", "min", "max")
        for following in (False, True)
        for inclusive in (False, True)
    }
    actual = scans.running_aggregates(
        df, ["key"], ["place"], floor(col("place") / 7), specs
    )

    def compute_expected(key: str, pos: int, spec: scans.RunningAggregate):
        in_window = [
            value
            for other_key, other_pos, value in rows
            if other_key == key and value is not None
            if (
                spec.inclusive
                if other_pos == pos
                else (other_pos > pos) == spec.following
            )
        ]
        return (
            {"sum": sum, "min": min, "max": max}[spec.fold](in_window)
            if in_window
            else None
        )

    expected = [
        (*row, *(compute_expected(*row[:2], spec) for spec in specs.values()))
        for row in rows
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_asof_join_respects_direction_ties_and_tolerance(spark):
    left_rows = [(1, at(hour)) for hour in (0, 10, 10, 23, 30, 31)] + [(2, at(10))]
    right_rows = [(1, at(10), 7), (1, at(10), 5), (1, at(24), 9), (1, None, 1)]
    tolerance = timedelta(hours=6)
    joined = scans.asof_join(
        small_frame(spark, left_rows, "key int, asked timestamp_ntz"),
        small_frame(spark, right_rows, "key int, seen timestamp_ntz, value int"),
        ["key"],
        "asked",
        "seen",
        {
            "earlier": scans.AsOfSpec(later=False, inclusive=True, within=tolerance),
            "later": scans.AsOfSpec(later=True, inclusive=False, within=tolerance),
        },
    )
    no_match = (None, None)
    expected = [
        no_match,
        (5, None),
        (5, None),
        (None, 9),
        (9, None),
        no_match,
        no_match,
    ]
    assert_same_rows(
        collect_rows(joined.select("key", "asked", "earlier.value", "later.value")),
        [row + matches for row, matches in zip(left_rows, expected)],
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quantiles_match_numpy_at_low_and_high_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(0)
    groups = {
        "single": [3.0],
        "worked": [0.0, 1.0, 2.0, 10.0],
        "just_bracketed": rng.normal(size=20),
        "smooth": rng.normal(size=3001),
        "mostly_zero": np.maximum(rng.normal(size=2000) - 0.6, 0),
        "few_values": rng.integers(0, 4, size=1000).astype(float),
    }
    probabilities = {
        "least": 0.0,
        "half": 0.5,
        "most": 0.75,
        "top": 0.9,
        "greatest": 1.0,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = small_frame(spark, rows, "group string, x double")
    actual = quantiles.exact_quantiles(df, ["group"], "x", probabilities, accuracy)
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist(), len(values))
        for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    rng = random.Random(0)
    edges = [(n, (n + 1) % 21) for n in range(21)] + [(3, 9), (3, 9), (5, 5)]
    edges += [(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(55)]
    expected = []
    for source in {edge[0] for edge in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(source, target, hops) for target in frontier]
    actual = graphs.shortest_paths(
        small_frame(spark, edges, "source long, target long")
    )
    assert_same_rows(collect_rows(actual), expected)


def test_connected_components_with_long_paths_cycles_and_tails(spark):
    rng = random.Random(0)
    parents = {n: n + 1 for n in range(140)}
    parents |= {200 + n: 200 + (n + 1) % 16 for n in range(16)}
    parents |= {n: n + 1 for n in range(160, 200)}
    parents |= {n: rng.randrange(1000, 1300) for n in range(1000, 1280)}

    def find_component(node: int) -> int:
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    actual = graphs.connected_components(
        small_frame(spark, parents.items(), "node long, parent long")
    )
    assert_same_rows(
        collect_rows(actual), [(node, find_component(node)) for node in parents]
    )


@pytest.mark.parametrize("max_inline, joined", [(3, False), (2, True)])
def test_concept_set_is_joined_only_when_too_large_to_inline(spark, max_inline, joined):
    events = small_frame(
        spark, [(1, 5), (2, -(2**63)), (3, None), (4, 6)], "id int, code long"
    )
    concepts = small_frame(spark, [(5,), (5,), (-(2**63),)], "concept_id long")
    filtered = lookups.events_in_concept_set(events, "code", concepts, max_inline)
    assert_same_rows(collect_rows(filtered), [(1, 5), (2, -(2**63))])
    assert ("Join" in filtered._jdf.queryExecution().analyzed().toString()) == joined
    assert lookups.events_in_concept_set(
        events, "code", concepts.limit(0), max_inline
    ).isEmpty()


def test_categories_sort_by_their_declared_order(spark):
    bands = small_frame(spark, [(">10",), ("0",), ("6-10",)], "band string")
    ordered = frames.order_by_level(bands, "band", ["6-10", ">10", "0"])
    assert collect_rows(ordered) == [("6-10",), (">10",), ("0",)]
