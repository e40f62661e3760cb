"""Range joins between time windows and events for the same person.

Joining on person alone compares all of a person's events with all of their windows in one task.
These joins add a time bucket, or *cell*, to the join key: the day number modulo ``CELLS``. This
spreads skewed persons across tasks and compares each event only with windows overlapping its cell.
Cell indexes wrap around, so even a window ending in year 9999 explodes to at most ``CELLS`` rows.

Windows are counted before the join, so they should be cheap to read.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    xxhash64,
)

from wardspan.functions.times import DAY, MINUTE, capped_window_end, time_bucket
from wardspan.operators import scans
from wardspan.operators.bitmaps import bitmap_words, contains_member
from wardspan.operators.frames import union_by_name
from wardspan.operators.scans import RunningAggregate, running_aggregates
from wardspan.sources.scratch import materialize, materialize_and_count

CELLS = 1024
CELLS_PER_BLOCK = 32
MAX_BROADCAST_CELLS = 500_000
_BLOOM_FILTER_BITS = 1 << 24

PERSON = "person_id"
BLOCK = "_block"
SEGMENT_START = "_segment_start"
SEGMENT = (PERSON, BLOCK, SEGMENT_START)
_SEGMENT_END = "_segment_end"
_CELL = "_cell"

# Cell widths in minutes. Width parameters also accept a per-person SQL expression.
_DAY_WIDTH = DAY // MINUTE
_BLOCK_WIDTH = CELLS_PER_BLOCK * _DAY_WIDTH
_CYCLE = CELLS * _DAY_WIDTH
_PERSON_BLOCK_WIDTH = "_block_width"
# Minimum and maximum number of times the block width is halved for a skewed person.
_HALVINGS = 4, 10


def _cell_index(time: Column | str, width: int | str = _DAY_WIDTH) -> Column:
    # A non-nullable join key avoids an inferred null filter that would evaluate it twice.
    cell = floor(pmod(time_bucket(time, MINUTE), lit(_CYCLE)) / F.expr(str(width)))
    return coalesce(cell, lit(0))


def _explode_to_cells(
    rows: DataFrame,
    start: Column | str,
    end: Column | str,
    width: int | str = _DAY_WIDTH,
    name: str = _CELL,
) -> DataFrame:
    """Explode each row into one row per cell from ``start`` to ``end``."""
    first, last, n_cells = (
        f"({minutes} div {width})" for minutes in ("_from", "_to", _CYCLE)
    )
    indexes = f"sequence({first}, least({last}, {first} + {n_cells} - 1))"
    return (
        rows.withColumns(
            {"_from": time_bucket(start, MINUTE), "_to": time_bucket(end, MINUTE)}
        )
        .selectExpr("*", f"explode({indexes}) AS _number")
        .selectExpr(
            "* EXCEPT (_from, _to, _number)", f"pmod(_number, {n_cells}) AS {name}"
        )
    )


def _find_skewed_persons(windows: DataFrame) -> DataFrame | None:
    """Return skewed persons with block widths sized for a few hundred windows each, or None."""
    min_halvings, max_halvings = _HALVINGS
    skew_ratio = col("count") / scans.CROWDED_ROWS
    halvings = least(min_halvings + floor(log2(skew_ratio)), lit(max_halvings))
    width = (_BLOCK_WIDTH / F.pow(2, halvings)).cast("int").alias(_PERSON_BLOCK_WIDTH)
    skewed = (
        windows.groupBy(PERSON).count().filter(skew_ratio > 1).select(PERSON, width)
    )
    materialized, n_skewed = materialize_and_count(skewed, lit(True))
    return materialized if n_skewed else None


def _too_large_to_broadcast(cells: DataFrame) -> bool:
    """Check the actual row count, as Spark underestimates exploded data and may broadcast it."""
    return cells.count() > MAX_BROADCAST_CELLS


def _merge_hint_if(required: bool, side: DataFrame) -> DataFrame:
    return side.hint("merge") if required else side


def _merge_hint_if_large(cells: DataFrame) -> DataFrame:
    return _merge_hint_if(_too_large_to_broadcast(cells), cells)


def _bloom_filter_cells(cells: DataFrame, events: DataFrame) -> DataFrame:
    """If ``cells`` is too large to broadcast, drop most cells with no events before the shuffle.

    Event cells are hashed into a fixed-size Bloom filter, so there are no false negatives.
    """
    if not _too_large_to_broadcast(cells):
        return cells
    bit_index = pmod(xxhash64(concat_ws(":", PERSON, _CELL)), lit(_BLOOM_FILTER_BITS))
    bloom = broadcast(bitmap_words(events, [], bit_index).toDF("_word", "_bits"))
    return cells.join(
        bloom, contains_member(col("_word"), col("_bits"), bit_index), "left_semi"
    )


def _in_window_condition(time: str, start: str, end: str) -> str:
    return f"{start} <= {time} AND {time} < {end}"


def events_in_window(
    windows: DataFrame,
    events: DataFrame,
    time: str,
    start: str = "chain_start",
    end: str = "chain_end",
    keys: Sequence[str] = (PERSON,),
) -> DataFrame:
    """Inner-join events to windows on ``keys`` and ``start <= time < end``."""
    cells = _merge_hint_if_large(
        _explode_to_cells(windows.filter(f"{start} < {end}"), start, end)
    )
    return (
        events.withColumn(_CELL, _cell_index(time))
        .join(cells, [*keys, _CELL])
        .filter(_in_window_condition(time, start, end))
        .drop(_CELL)
    )


def _chain_cells(chains: DataFrame) -> DataFrame:
    return _explode_to_cells(
        chains.filter("chain_start < chain_end"), "chain_start", "chain_end"
    )


def left_join_events_to_chains(
    chains: DataFrame, events: DataFrame, time: str
) -> DataFrame:
    """Like ``events_in_window``, but keep unmatched events, with null chain columns."""
    event_cells = events.withColumn(_CELL, _cell_index(time)).alias("event")
    chain_cells = _merge_hint_if_large(_chain_cells(chains)).alias("chain")
    return event_cells.join(
        chain_cells, _cell_overlap_condition(time, time), "left"
    ).selectExpr(f"event.* EXCEPT ({_CELL})", f"chain.* EXCEPT ({PERSON}, {_CELL})")


def chains_with_event(chains: DataFrame, events: DataFrame, time: str) -> DataFrame:
    """Return chains containing an event, using a semi join. The result may have duplicates."""
    event_cells = events.withColumn(_CELL, _cell_index(time)).alias("event")
    chain_cells = _bloom_filter_cells(_chain_cells(chains), event_cells).alias("chain")
    return chain_cells.join(
        event_cells, _cell_overlap_condition(time, time), "left_semi"
    ).drop(_CELL)


def events_in_first_hours(
    chains: DataFrame, events: DataFrame, time: str, duration: timedelta
) -> DataFrame:
    """Join events up to ``window_end = chain_start + duration``, even past ``chain_end``."""
    windows = chains.withColumn("window_end", col("chain_start") + duration)
    return events_in_window(windows, events, time, end="window_end")


def events_in_first_hours_clipped(
    chains: DataFrame, events: DataFrame, time: str, duration: timedelta
) -> DataFrame:
    """Like ``events_in_first_hours``, but cap ``window_end`` at ``chain_end``."""
    windows = chains.withColumn(
        "window_end", capped_window_end("chain_start", duration, "chain_end")
    )
    return events_in_window(windows, events, time, end="window_end")


def _explode_normalized_spans(spans: DataFrame, start: str, end: str) -> DataFrame:
    return _explode_to_cells(spans, least(start, end), greatest(start, end))


def _cell_overlap_condition(start: str, end: str) -> Column:
    return F.expr(
        f"chain.{PERSON} = event.{PERSON} AND chain.{_CELL} = event.{_CELL}"
        f" AND {start} < chain_end AND {end} >= chain_start"
    )


def events_overlapping(
    chains: DataFrame, events: DataFrame, start: str, end: str
) -> DataFrame:
    """Inner-join chains to events where ``start < chain_end`` and ``end >= chain_start``.

    The same predicate applies unchanged to chains and events that end before they start.
    """
    chain_cells = _merge_hint_if_large(
        _explode_normalized_spans(chains, "chain_start", "chain_end")
    ).alias("chain")
    event_cells = _merge_hint_if_large(
        _explode_normalized_spans(events, start, end)
    ).alias("event")
    # A pair matches in every shared cell; deduplicate by keeping the cell where the overlap starts.
    overlap_start = greatest(least("chain_start", "chain_end"), least(start, end))
    return (
        chain_cells.join(event_cells, _cell_overlap_condition(start, end))
        .filter(col(f"chain.{_CELL}") == _cell_index(overlap_start))
        .selectExpr(f"chain.* EXCEPT ({_CELL})", f"event.* EXCEPT ({PERSON}, {_CELL})")
    )


def chains_overlapped(
    chains: DataFrame, events: DataFrame, start: str, end: str
) -> DataFrame:
    """Like ``events_overlapping``, but semi-join to return only chains, possibly duplicated."""
    event_cells = _merge_hint_if_large(
        _explode_normalized_spans(events, start, end)
    ).alias("event")
    chain_cells = _bloom_filter_cells(
        _explode_normalized_spans(chains, "chain_start", "chain_end"), event_cells
    ).alias("chain")
    return chain_cells.join(
        event_cells, _cell_overlap_condition(start, end), "left_semi"
    ).drop(_CELL)


class Segments:
    """Each person's timeline, split into disjoint segments at every window boundary.

    When windows overlap, a range join duplicates each event once per window. However, an event
    belongs to only one segment, and a segment is entirely inside or outside each window. Events
    can therefore be pre-aggregated per segment (``summarize``) and the much smaller result joined
    to the windows (``per_window``). Segments are also partitioned into blocks of
    ``CELLS_PER_BLOCK`` days, which bounds both the sort size and the summary size. Skewed persons
    get shorter blocks and one-minute cells to limit non-matching join candidates for both windows
    and events. A person's segmentation depends only on their own windows.
    """

    def __init__(
        self, windows: DataFrame, start: str = "chain_start", end: str = "chain_end"
    ):
        valid_windows = windows.filter(f"{start} < {end}")
        days = least(time_bucket(end, DAY) - time_bucket(start, DAY) + 1, lit(CELLS))
        n_windows, n_cells = valid_windows.agg(count("*"), F.sum(days)).first()
        self._bounds = start, end
        self._crowded = (
            _find_skewed_persons(valid_windows)
            if n_windows > scans.CROWDED_ROWS
            else None
        )
        self._large = (n_cells or 0) > MAX_BROADCAST_CELLS or self._crowded is not None
        self._width = _DAY_WIDTH
        self._block_width = _BLOCK_WIDTH
        if self._crowded is not None:
            self._width = f"nvl2({_PERSON_BLOCK_WIDTH}, 1, {_DAY_WIDTH})"
            self._block_width = f"coalesce({_PERSON_BLOCK_WIDTH}, {_BLOCK_WIDTH})"
        self._windows = self._in_blocks(valid_windows)

    def _with_widths(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self._crowded is None else rows.join(self._crowded, PERSON, "left")
        )

    def _in_blocks(self, windows: DataFrame) -> DataFrame:
        blocks = _explode_to_cells(
            self._with_widths(windows), *self._bounds, self._block_width, BLOCK
        )
        return blocks.drop(_PERSON_BLOCK_WIDTH)

    def summarize(
        self, events: DataFrame, time: str, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate the events that fall in any window, grouped by ``SEGMENT``."""
        return self.locate(events, time).groupBy(*SEGMENT).agg(*aggregates)

    def locate(self, events: DataFrame, time: str) -> DataFrame:
        """Return one row per event that falls in any window, with its ``SEGMENT`` key."""
        start, end = self._bounds
        sweep_window = Window.partitionBy(PERSON, BLOCK).orderBy(SEGMENT_START)
        boundaries = f"stack(2, {start}, 1, {end}, -1) AS ({SEGMENT_START}, _opening)"
        sweep_exprs = {_SEGMENT_END: lead(SEGMENT_START), "_open": F.sum("_opening")}
        segments = (
            self._windows.selectExpr(PERSON, BLOCK, boundaries)
            .withColumns(
                {name: expr.over(sweep_window) for name, expr in sweep_exprs.items()}
            )
            .filter(f"{SEGMENT_START} < {_SEGMENT_END} AND _open > 0")
        )
        cells = self._cells_in_own_block(self._with_widths(segments)).drop(
            _PERSON_BLOCK_WIDTH
        )
        return (
            self._with_widths(events)
            .withColumn(_CELL, _cell_index(time, self._width))
            .join(_merge_hint_if(self._large, cells), [PERSON, _CELL])
            .filter(_in_window_condition(time, SEGMENT_START, _SEGMENT_END))
        )

    @staticmethod
    def holds_bound(minute: Column) -> Column:
        """Test whether a located event's segment starts or ends in ``minute``, so may share it."""
        return minute.isin(
            *(time_bucket(bound, MINUTE) for bound in (SEGMENT_START, _SEGMENT_END))
        )

    def per_window(self, summaries: DataFrame) -> DataFrame:
        """Join each window to the summaries of the segments it contains."""
        windows = _merge_hint_if(self._large, self._windows)
        return windows.join(summaries, [PERSON, BLOCK]).filter(
            _in_window_condition(SEGMENT_START, *self._bounds)
        )

    def _cells_in_own_block(self, segments: DataFrame) -> DataFrame:
        """Explode each segment into one row per cell it overlaps within its own block."""
        per_block, per_cycle = (
            f"({span} div {self._width})" for span in (self._block_width, _CYCLE)
        )
        first, last = (f"({minutes} div {self._width})" for minutes in ("_from", "_to"))
        # Offsets from the block's first cell wrap around, so a segment may overlap it in two cycles.
        current_cycle = f"sequence(_first, least(_first + _length, {per_block} - 1))"
        next_cycle = (
            f"sequence(0, least(_first + _length - {per_cycle}, {per_block} - 1))"
        )
        cell_offsets = (
            f"array_union(if(_first < {per_block}, {current_cycle}, array()),"
            f" if(_first + _length >= {per_cycle}, {next_cycle}, array()))"
        )
        bounds = {
            "_from": time_bucket(SEGMENT_START, MINUTE),
            "_to": time_bucket(_SEGMENT_END, MINUTE),
        }
        return (
            segments.withColumns(bounds)
            .selectExpr(
                "* EXCEPT (_from, _to)",
                f"pmod({first} - {BLOCK} * {per_block}, {per_cycle}) AS _first",
                f"{last} - {first} AS _length",
            )
            .selectExpr(
                "* EXCEPT (_first, _length)", f"explode({cell_offsets}) AS _place"
            )
            .selectExpr(
                "* EXCEPT (_place)", f"{BLOCK} * {per_block} + _place AS {_CELL}"
            )
        )


def count_in_windows(
    windows: DataFrame, events: DataFrame, time: str, start: str, end: str, name: str
) -> DataFrame:
    """Add a column ``name`` counting the person's events with ``start <= time < end``.

    The count is the difference between the running totals at the two bounds, so the cost is linear
    in windows and events regardless of how much the windows overlap.
    """
    spans = windows.filter(f"{start} < {end}").select(PERSON, start, end)
    # All events in a segment fall in the same windows, so count them at the earliest timestamp.
    aggregates = [F.min(time).alias("_time"), count("*").alias("_events")]
    counts = Segments(spans, start, end).summarize(events, time, aggregates)
    bounds = spans.select(PERSON, explode(array(start, end)).alias("_time"))
    timeline = (
        union_by_name([counts, bounds])
        .groupBy(PERSON, "_time")
        .agg(F.sum("_events").alias("_events"))
    )
    preceding_sum = {"_before": RunningAggregate("sum", "_events", inclusive=False)}
    totals = running_aggregates(
        materialize(timeline),
        [PERSON],
        ["_time"],
        time_bucket("_time", DAY),
        preceding_sum,
    )
    totals = materialize(
        totals.selectExpr(PERSON, "_time", "coalesce(_before, 0) AS _before")
    )
    event_count = greatest(col("_to_end") - col("_to_start"), lit(0))
    return (
        windows.join(totals.toDF(PERSON, start, "_to_start"), [PERSON, start], "left")
        .join(totals.toDF(PERSON, end, "_to_end"), [PERSON, end], "left")
        .select(*windows.columns, event_count.alias(name))
    )
