"""Test bitmaps and bitmap-based monitoring counts against Python sets."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import assert_same_rows, at, collect_rows
from wardspan.operators.bitmaps import Bitmap, bitmap_words, min_member, member_count
from wardspan.operators.frames import small_frame, union_by_name
from wardspan.operators.intervals import Segments
from wardspan.stays import digests
from wardspan.stays.monitoring import (
    COUNT_COLUMNS,
    compute_charting_counts,
    compute_window_digests,
)

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 62, 63, 64, 127, 128, 2**53 + 1, 2**63 - 1]


@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.integers(-200, 200)),
        min_size=100,
        max_size=300,
    )
)
def test_row_and_column_bitmaps_match_python_sets(spark, generated_pairs):
    pairs = [
        *generated_pairs,
        *enumerate(BOUNDARY_IDS, 100),
        *((99, boundary_id) for boundary_id in BOUNDARY_IDS * 2),
    ]
    members_by_key = defaultdict(set)
    for key, member in pairs:
        members_by_key[key].add(member)
    records = [
        (key, index % 3, member)
        for index, (key, member) in enumerate([*pairs, (99, None)])
    ]
    input_df = small_frame(spark, records, "key int, part int, member long")

    words_df = bitmap_words(input_df, ["key"], col("member"))
    result_df = words_df.groupBy("key").agg(F.sum(member_count()), F.min(min_member()))
    assert_same_rows(
        collect_rows(result_df),
        [(key, len(members), min(members)) for key, members in members_by_key.items()],
    )

    bitmap = Bitmap("small", words=2)
    partial_df = input_df.groupBy("key", "part").agg(
        *map(expr, bitmap.built_from("member"))
    )
    merged_df = partial_df.groupBy("key").agg(*map(expr, bitmap.united()))
    expected = [
        (key, len(members & set(range(128)))) for key, members in members_by_key.items()
    ]
    assert_same_rows(
        collect_rows(merged_df.selectExpr("key", bitmap.count())), expected
    )


def test_overlapping_window_counts_are_independent_of_batching_and_common_codes(spark):
    rng = random.Random(3)

    def sample_timestamp():
        return at(rng.choice([0, 6, 12, 766, 25_000]) + rng.randrange(1200) / 180)

    def sample_code():
        return rng.choice([None, *BOUNDARY_IDS, *rng.sample(range(300), 9)])

    windows = [(n, n % 2, sample_timestamp(), sample_timestamp()) for n in range(80)]
    events = [
        (n % 2, sample_timestamp(), sample_code(), rng.random() < 0.7)
        for n in range(4000)
    ]
    expected = []
    for stay_id, person_id, start, end in windows:
        window_events = [
            event
            for event in events
            if event[0] == person_id and start <= event[1] < end
        ]
        measurements, observations = (
            [row for row in window_events if row[3] is measured]
            for measured in (True, False)
        )
        codes = {row[2] for row in measurements} - {None}
        minute_counts = [
            len({str(row[1])[:16] for row in rows})
            for rows in (measurements, observations)
        ]
        if window_events:
            counts = (
                len(measurements),
                len(codes),
                minute_counts[0],
                len(observations),
                minute_counts[1],
            )
            expected.append((stay_id, *counts))

    window_schema = (
        "stay int, person_id long, chain_start timestamp_ntz, chain_end timestamp_ntz"
    )
    event_schema = (
        "person_id long, charted_at timestamp_ntz, code long, measured boolean"
    )
    stays_df = small_frame(spark, windows, window_schema)
    batches = [
        small_frame(spark, batch_rows, event_schema)
        for batch_rows in (events[:900], events[900:])
    ]
    results = [compute_charting_counts(stays_df, union_by_name(batches), ["stay"])]
    for common_codes in ([], BOUNDARY_IDS[::2]):
        digests_df = union_by_name(
            compute_window_digests(Segments(stays_df), batch, ["stay"], common_codes)
            for batch in batches
        )
        results.append(digests.counts(digests.merge(digests_df, ["stay"]), ["stay"]))
    for result_df in results:
        assert_same_rows(
            collect_rows(result_df.select("stay", *COUNT_COLUMNS)), expected
        )
