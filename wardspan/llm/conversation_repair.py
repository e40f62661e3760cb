"""Repair missing, blank, duplicate or mislabelled conversation turns with minimum-cost edits.

Turns are sorted by Spark and streamed through a Viterbi decoder. Very long conversations are first
split into segments. Tasks compute each segment's transition costs from every start state, the same
decoder finds the optimal path across segments, and all segments are then repaired in parallel.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardspan.llm.frames import join_lookup, materialize_and_free, with_group_min
from wardspan.llm.text import to_utf8_bytes
from wardspan.llm.turn_edits import (
    DELETE,
    END,
    FAULTS,
    INSERT,
    VALID_ROLE_TRANSITIONS,
    START,
    Edit,
    EditCosts,
    TurnRepairer,
    Turn,
)
from wardspan.llm.viterbi import Transition
from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize, materialize_and_count

# Conversations with more turns than this are split into segments of roughly this size.
SEGMENT_TURNS = 50_000
_ROWS_PER_TRANSFER = 1000

_TURN_ORDER = "turn", "role", "text"
_EDIT_SCHEMA = (
    "conv_id long, segment int, step long, edit string, cost long, new_role string, turn long,"
    " role string, text binary, fault string"
)
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)


class ConversationRepair:
    """Repairs a DataFrame of turns with integer ``conv_id`` and ``turn``, ``role`` and ``text``.

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows are
    duplicate turns. Text is never truncated, other columns are ignored, and empty input yields no
    rows. Ties between equal-cost repairs are broken by the lexicographic order of their edit codes.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_turns: int = SEGMENT_TURNS,
    ) -> None:
        repairer = TurnRepairer(costs)
        # Wrap the id in a struct to make the join key null-safe.
        turns_df = turns.select(
            struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
            col("turn").cast("long").alias("turn"),
            to_utf8_bytes("role").cast("string").alias("role"),
            to_utf8_bytes().alias("text"),
        )
        counts_df = turns_df.groupBy("key").count().where(col("count") > segment_turns)
        oversized_df, n_oversized = materialize_and_count(counts_df, lit(True))
        self._cut = []
        if n_oversized:
            sized_df = join_lookup(turns_df, oversized_df, "key", struct(*_TURN_ORDER))
            turns_df = sized_df.where(isnull("count"))
            n_segments = math.ceil(
                oversized_df.agg(F.sum("count")).first()[0] / segment_turns
            )
            segments_df = _assign_segments(
                sized_df.where(isnotnull("count")).drop("count"), n_segments
            )
            with_states_df = segments_df.join(
                materialize(_find_boundary_states(segments_df, repairer)),
                ["key", "segment"],
            )
            self._cut = [_repair_segments(with_states_df, repairer)]
        defaults = {"segment": 0, "start": START, "end": END, "seen_before": False}
        single_segment_df = turns_df.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        self._whole = _repair_segments(single_segment_df, repairer)

    def edits(self) -> DataFrame:
        """Return one row per original or inserted turn; ``segment`` and ``step`` give the order.

        ``edit`` is K (keep), R (change role), D (delete) or I (insert). Each row also includes the
        ``cost``, the ``new_role``, the original turn and its ``fault``.
        """
        return union_by_name([self._whole, *self._cut]).withColumn(
            "text", col("text").cast("string")
        )

    def turns(self) -> DataFrame:
        """Return each repaired turn's ``role`` and ``text``; segment and step give the order."""
        retained_df = self.edits().where(col("edit") != DELETE)
        return retained_df.select(
            "conv_id", "segment", "step", col("new_role").alias("role"), "text"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing its faults and the edits applied.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
        faults; and ``illegal`` counts invalid role transitions. ``audit`` lists the edit codes, and
        ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Partial digests can't
        be merged, so each conversation is hashed sequentially.
        """
        sort_cols = "conv_id", "segment", "step"
        reassembled_dfs = (
            df.repartition("conv_id").sortWithinPartitions(*sort_cols)
            for df in self._cut
        )
        return union_by_name(
            _map_sorted_groups(edits_df, 1, _summarize_edits, _REPORT_SCHEMA)
            for edits_df in (self._whole, *reassembled_dfs)
        )


def _map_sorted_groups(
    df: DataFrame,
    n_keys: int,
    func: Callable[[tuple, Iterator], Iterable],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows sharing their first ``n_keys`` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([*map(list, zip(*results))], arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = []
        for key, group in groupby(records, itemgetter(slice(n_keys))):
            for result in func(key, map(itemgetter(slice(n_keys, None)), group)):
                results.append(result)
                if len(results) == _ROWS_PER_TRANSFER:
                    yield to_record_batch(results)
                    results = []
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, schema_ddl)


def _sort_within_segments(segments_df: DataFrame, *constant_cols: str) -> DataFrame:
    """Partition and sort by segment, selecting its id, ``constant_cols`` and the turn fields."""
    sorted_df = segments_df.repartition("key", "segment")
    sorted_df = sorted_df.sortWithinPartitions("key.conv_id", "segment", *_TURN_ORDER)
    return sorted_df.select("key.conv_id", "segment", *constant_cols, *Turn._fields)


def _repair_segments(segments_df: DataFrame, repairer: TurnRepairer) -> DataFrame:
    """Compute the edits for each segment, given its ``start`` and ``end`` states."""

    def repair_segment(key: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
        conv_id, segment, start, end = key
        for step, edit in enumerate(repairer.edits(map(Turn._make, turns), start, end)):
            yield conv_id, segment, step, *edit

    return _map_sorted_groups(
        _sort_within_segments(segments_df, "start", "end"),
        4,
        repair_segment,
        _EDIT_SCHEMA,
    )


def _assign_segments(turns_df: DataFrame, n_segments: int) -> DataFrame:
    """Materialize the turns with a ``segment`` and a cross-segment duplicate flag, ``seen_before``."""
    # A unique id lets range partitioning split identical rows. Materialize it, as retries may differ.
    with_ids_df = materialize(
        turns_df.withColumn("copy", monotonically_increasing_id())
    )
    partitioned_df = with_ids_df.repartitionByRange(
        n_segments, "key", *_TURN_ORDER, "copy"
    )
    assigned_df = partitioned_df.withColumns(
        {"segment": spark_partition_id(), "digest": sha2("text", 256)}
    )
    segments_df = materialize_and_free(assigned_df, replacing=with_ids_df)
    segment = col("segment")
    with_min_df = with_group_min(
        segments_df, ["key", "role", "digest"], segment, segment
    )
    seen_before = (col("group_min") < segment).alias("seen_before")
    flagged_df = with_min_df.select("key", "segment", *_TURN_ORDER, seen_before)
    return materialize_and_free(flagged_df, replacing=segments_df)


def _find_boundary_states(segments_df: DataFrame, repairer: TurnRepairer) -> DataFrame:
    """Find each segment's start and end states in the optimal repair of its whole conversation."""

    def compute_transitions(key: tuple, turns: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*key, *transition)
            for transition in repairer.crossings(map(Turn._make, turns))
        )

    def group_by_start_state(
        transitions: Iterator[tuple],
    ) -> dict[str, list[Transition]]:
        by_start: dict[str, list[Transition]] = {}
        for segment, start, _, end, cost in transitions:
            by_start.setdefault(start, []).append(
                Transition((segment, start), end, cost)
            )
        return by_start

    def find_best_path(key: tuple, transitions: Iterator[tuple]) -> Iterator[tuple]:
        steps = repairer.route(
            group_by_start_state(group)
            for _, group in groupby(transitions, itemgetter(0))
        )
        for (segment, start), (_, end) in pairwise(chain(steps, [(None, END)])):
            yield *key, segment, start, end

    transition_schema = (
        "conv_id long, segment int, start string, place int, end string, cost long"
    )
    transitions_df = _map_sorted_groups(
        _sort_within_segments(segments_df), 2, compute_transitions, transition_schema
    ).repartition("conv_id")
    sorted_df = transitions_df.sortWithinPartitions("conv_id", "segment", "place")
    paths_df = _map_sorted_groups(
        sorted_df,
        1,
        find_best_path,
        "conv_id long, segment int, start string, end string",
    )
    return paths_df.select(struct("conv_id").alias("key"), "segment", "start", "end")


def _summarize_edits(key: tuple, edits: Iterator[tuple]) -> Iterator[tuple]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, b""
    for edit in (Edit._make(row[2:]) for row in edits):
        audit += edit.edit.encode()
        counts["cost"] += edit.cost
        counts[edit.fault] += 1
        if edit.edit != DELETE:
            digest.update(b"%b%b:%b" % (separator, edit.new_role.encode(), edit.text))
            separator = b"\n"
        if edit.edit == INSERT:
            continue
        if previous:
            counts["illegal"] += (
                previous.role[:1],
                edit.role[:1],
            ) not in VALID_ROLE_TRANSITIONS
            if previous.turn is not None:
                counts["gaps"] += max(edit.turn - previous.turn - 1, 0)
        previous = edit
    totals = (counts[name] for name in ("gaps", *FAULTS, "illegal", "cost"))
    yield *key, *totals, audit.decode(), digest.hexdigest()
