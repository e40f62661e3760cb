"""Substring deduplication: hash lines or paragraphs and keep the first occurrence of each.

Units are normalised to their words, with A to Z lowercased, and grouped by a 128-bit digest. Line
hashing alone misses passages that were pasted mid-line or rewrapped, so word shingles that start at
content-defined anchors are hashed as units too.

Each digest's first occurrence is a plain minimum, which is partially aggregated before the shuffle,
and only that occurrence is joined back to its document. Each document then drops the units not
listed as retained, so the copies of a common line are never collected in one task.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    struct,
    when,
)

from wardspan.llm.frames import (
    document_key,
    join_findings,
    materialize_and_free,
    split_by_findings,
)
from wardspan.llm.text import (
    LOWER_WORDS,
    PackedTexts,
    Words,
    expand_ranges,
    offsets_to_segment_ids,
    iter_text_slices,
    split_words,
    to_utf8_bytes,
)
from wardspan.operators.bitmaps import WORD_BITS, bitmap_words, min_member, member_count

UNIT_BREAKS = {"line": rb"\n", "paragraph": rb"\n[ \t\v\f\r]*\n"}
_MAX_LONG = 2**63 - 1
_UNITS_PER_BATCH = 100_000
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class DedupRules:
    """Deduplication settings. Every later duplicate of a ``unit`` is removed, however short.

    Any duplicate passage of ``passage_words`` words also has over 80% of them removed, regardless
    of line breaks. A shorter duplicate of that removed length may be removed as well. Set
    ``passage_words`` to None to deduplicate only lines or paragraphs.
    """

    unit: str = "line"
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BREAKS:
            raise ValueError(f"unit must be one of {list(UNIT_BREAKS)}")
        if self.passage_words is not None and self.passage_words < 5:
            raise ValueError("passage_words must be at least 5")


class _Units(NamedTuple):
    """Sorted index ranges into ``words``. Text ``i`` has units ``offsets[i]:offsets[i + 1]``."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def remove_duplicate_spans(
    docs: DataFrame, rules: DedupRules = DedupRules(), rank: Column | None = None
) -> DataFrame:
    """Return every row, with all but the first occurrence of each unit removed from ``text``.

    Adds ``removed_spans``, code-point offsets into the original text (zero-based ``start``,
    exclusive ``end``), and their total length ``n_removed_chars``. Spans include trailing
    whitespace.

    Occurrences are ordered by integer ``rank``, then id, then position in the text, with nulls
    last. Different texts that share an id are ordered by hash. Duplicate rows count as one
    document, so each gets the same result. Null and empty texts are returned unchanged, a fully
    duplicated text becomes empty, and texts of any length are processed in full. Empty input
    returns no rows.
    """
    findings_df = materialize_and_free(_find_retained_units(docs, rules, rank))
    candidates_df, unmatched_df = split_by_findings(docs, findings_df)
    joined_df, findings_col = join_findings(candidates_df, findings_df, "left")

    @arrow_udf(f"text string, removed_spans {_SPANS_SCHEMA}")
    def remove_spans(texts: pa.Array, retained_units: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        result_type = pa.struct(
            {"text": pa.string(), "removed_spans": pa.list_(span_type)}
        )
        results = (
            row
            for rows, packed in iter_text_slices(texts)
            for row in _cut(packed, retained_units[rows], rules)
        )
        return pa.array(results, result_type, size=len(texts))

    retained_units = col(findings_col)["survivors"]
    input_bytes = when(retained_units.isNotNull(), to_utf8_bytes()).otherwise(lit(b""))
    result = col(findings_col)
    fields = {
        "text": coalesce(result["text"], "text"),
        "removed_spans": result["removed_spans"],
    }
    changed_df = joined_df.withColumn(
        findings_col, remove_spans.asNondeterministic()(input_bytes, retained_units)
    )
    unchanged_df = unmatched_df.withColumn("removed_spans", array().cast(_SPANS_SCHEMA))
    n_removed_chars = expr(
        "aggregate(removed_spans, 0L, (total, at) -> total + at.end - at.start)"
    )
    result_df = unchanged_df.union(changed_df.withColumns(fields).drop(findings_col))
    return result_df.withColumn("n_removed_chars", n_removed_chars)


def deduplicate_substrings(
    docs: DataFrame, rules: DedupRules = DedupRules()
) -> DataFrame:
    """Apply ``remove_duplicate_spans`` and return only the original columns of ``docs``.

    Rows that lose all their words are dropped. Other modified rows have ``n_chars`` updated, if
    that column exists.
    """
    deduped_df = remove_duplicate_spans(
        docs.select("doc_id", "text", struct("*").alias("row")), rules
    )
    is_changed = col("n_removed_chars") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, n_chars).otherwise(col("row.n_chars"))
        )
    retained_df = deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
    return retained_df.select(row.alias("row")).select("row.*")


def _find_retained_units(
    docs: DataFrame, rules: DedupRules, rank: Column | None
) -> DataFrame:
    """Return a ``survivors`` bitmap of retained unit indices for each document that loses units."""
    doc_id, variant = document_key()
    rank_cols = (
        []
        if rank is None
        else [coalesce(rank.cast("long"), lit(_MAX_LONG)).alias("rank")]
    )
    id_cols = coalesce(doc_id, lit(_MAX_LONG)).alias("id"), doc_id.isNull().alias(
        "nameless"
    )
    keyed_df = docs.select(*rank_cols, *id_cols, variant, to_utf8_bytes().alias("text"))
    sort_key_schema = keyed_df.drop("text").schema

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _hash_units(batch, rules)

    first_occurrences_df = (
        keyed_df.mapInArrow(
            hash_batches, f"{sort_key_schema.toDDL()}, number int, high long, low long"
        )
        .groupBy("high", "low")
        .agg(F.min(struct(*sort_key_schema.names, "number")).alias("at"))
        .selectExpr("if(at.nameless, NULL, at.id) AS doc_id", "at.variant", "at.number")
    )
    is_unit = col("word") >= 0
    return (
        bitmap_words(first_occurrences_df, ["doc_id", "variant"], col("number"))
        .groupBy("doc_id", "variant")
        .agg(
            collect_list(when(is_unit, struct("word", "bits"))).alias("survivors"),
            F.sum(when(is_unit, member_count()).otherwise(0)).alias("n_survivors"),
            (-F.min(min_member())).alias("n_units"),
        )
        .filter("n_survivors < n_units")
        .select("doc_id", "variant", "survivors")
    )


def _hash_units(batch: pa.RecordBatch, rules: DedupRules) -> Iterator[pa.RecordBatch]:
    """Emit one row per unit, with its index in the text (``number``) and its digest.

    A text with n units also gets a sentinel row numbered -n, with the document key in place of a
    digest. The sentinel is always retained, so it carries the unit count through deduplication.
    """
    keys = batch.drop_columns("text")
    doc_id, variant, is_null_id = (
        np.int64(keys[name]) for name in ("id", "variant", "nameless")
    )
    sentinel_keys = np.column_stack([doc_id, 2 * variant + is_null_id])
    for rows, texts in iter_text_slices(batch["text"]):
        units = _find_units(texts, rules)
        hashes = memoryview(units.words.hashes)
        spans = zip(units.starts.tolist(), units.ends.tolist())
        digests = b"".join(
            [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in spans]
        )
        text_idx = offsets_to_segment_ids(units.offsets)
        unit_counts = np.diff(units.offsets)
        nonempty_idx = np.flatnonzero(unit_counts)
        row_idx = rows.start + np.concatenate([text_idx, nonempty_idx])
        unit_idx = np.concatenate(
            [
                np.arange(len(text_idx)) - units.offsets[text_idx],
                -unit_counts[nonempty_idx],
            ]
        )
        digest_halves = np.vstack(
            [
                np.frombuffer(digests, np.int64).reshape(-1, 2),
                sentinel_keys[rows][nonempty_idx],
            ]
        )
        for chunk_start in range(0, len(row_idx), _UNITS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _UNITS_PER_BATCH)
            columns = [
                *keys.take(row_idx[chunk]).columns,
                np.int32(unit_idx[chunk]),
                *digest_halves[chunk].T,
            ]
            yield pa.record_batch(
                columns, [*keys.column_names, "number", "high", "low"]
            )


def _find_units(texts: PackedTexts, rules: DedupRules) -> _Units:
    words = split_words(texts, LOWER_WORDS)
    breaks = [
        match.start() for match in re.finditer(UNIT_BREAKS[rules.unit], texts.data)
    ]
    bounds = np.union1d(words.starts.searchsorted(breaks), words.offsets)
    starts, ends = bounds[:-1], bounds[1:]
    if rules.passage_words:
        anchors, shingle_size = _select_anchor_shingles(words, rules.passage_words)
        packed_spans = np.sort(
            np.append(starts, anchors) << 32 | np.append(ends, anchors + shingle_size)
        )
        starts, ends = np.divmod(
            packed_spans[np.diff(packed_spans, prepend=-1) != 0], 1 << 32
        )
    return _Units(words, starts, ends, starts.searchsorted(words.offsets))


def _select_anchor_shingles(words: Words, passage_words: int) -> tuple[np.ndarray, int]:
    """Sample shingles so that every passage contains one, and return their start indices and size.

    Each passage selects the position of its minimum word hash, modulo the number of valid starts.
    Most adjacent passages then select the same one (mod-sampling; Groot Koerkamp and Pibiri, 2024).
    """
    n_candidates = passage_words // 5
    rolling_min = words.hashes >> 32 << 32 | np.arange(
        len(words.hashes), dtype=np.uint64
    )
    window_size = 1
    while step := min(window_size, passage_words - window_size):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    counts = np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
    passage_starts = expand_ranges(words.offsets[:-1], counts)
    anchors = (
        passage_starts
        + (rolling_min[passage_starts].astype(np.uint32) - passage_starts)
        % n_candidates
    )
    return anchors[np.diff(anchors, prepend=-1) != 0], passage_words - n_candidates + 1


def _cut(
    texts: PackedTexts, retained_units: pa.ListArray, rules: DedupRules
) -> Iterator[tuple]:
    """Yield each text without its duplicate units (None if unchanged), and the removed spans."""
    words, starts, ends, offsets = _find_units(texts, rules)
    bitmap_word_idx, bits = (
        field.to_numpy() for field in retained_units.flatten().flatten()
    )
    base_idx = (
        np.repeat(offsets[:-1], retained_units.value_lengths().fill_null(0))
        + bitmap_word_idx * WORD_BITS
    )
    entry_idx, bit_idx = np.nonzero(bits[:, None] >> np.arange(WORD_BITS) & 1)
    duplicate_idx = np.delete(np.arange(len(starts)), base_idx[entry_idx] + bit_idx)
    n_bounds = len(words.starts) + 1
    start_counts, end_counts = (
        np.bincount(bounds[duplicate_idx], minlength=n_bounds)
        for bounds in (starts, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0

    for text_idx, data in enumerate(texts.each()):
        word_slice = slice(*words.offsets[text_idx : text_idx + 2])
        if not is_removed[word_slice].any():
            yield None, []
            continue
        is_boundary = np.diff(is_removed[word_slice], prepend=False, append=False)
        byte_offsets = np.append(
            words.starts[word_slice] - texts.offsets[text_idx], len(data)
        )
        byte_bounds = [0, *byte_offsets[is_boundary].tolist(), len(data)]
        segments = [
            data[start:end].decode(errors="replace")
            for start, end in zip(byte_bounds, byte_bounds[1:])
        ]
        char_bounds = list(accumulate(map(len, segments)))
        yield "".join(segments[::2]), list(zip(char_bounds[::2], char_bounds[1::2]))
