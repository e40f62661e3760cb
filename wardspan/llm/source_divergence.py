"""Vocabulary divergence between the sources of each language, and each source's distinctive terms.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Counts are stored
sparsely, since all terms absent from a source have the same smoothed frequency. Frequencies are
fixed-point integers (parts per billion), so results do not depend on summation order.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from wardspan.llm.frames import join_lookup, materialize_and_free
from wardspan.llm.text import to_utf8_bytes
from wardspan.sources.scratch import materialize

FIXED_POINT_SCALE = 1_000_000_000
# Pseudocount added to every term count (additive smoothing).
SMOOTHING = 2
# Approximate number of (document, term) counts a task buffers before aggregating and emitting them.
BUFFERED_COUNTS = 500_000
# Each tile compares two blocks of about TILE_SOURCES sources over about TILE_TERMS terms.
TILE_SOURCES = 64
TILE_TERMS = 8192

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_TERM_TRANSLATION = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["bucket", "low", "high"]


def audit_sources(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Rank the divergent sources and distinctive terms for each ``lang`` and ``source``.

    Only terms found in at least ``min_documents`` documents of a language are used. The distance
    between two relative frequencies p and q of a term is (p - q)^2 / (p + q), rounded down.

    Output rows also have ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` lists every
    other source of the language, with the distance summed over all retained terms. Part ``term``
    lists the ``top_terms`` terms most overrepresented in the source relative to its language. Rows
    are ranked by descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as empty, and a source without terms still gets its
    pairs. Texts are never truncated, duplicate rows each count, other columns are ignored, and
    empty input returns no rows.
    """
    counts_df = materialize_and_free(
        _filter_by_document_frequency(term_counts(docs), min_documents)
    )
    totals_df = materialize(_totals(counts_df))
    freqs_df = join_lookup(counts_df, totals_df, _GROUP_KEYS, col("term")).withColumn(
        "p", _scaled_frequency("count", "total")
    )
    return _pairwise_divergence(freqs_df).unionByName(
        _top_distinctive_terms(freqs_df, top_terms)
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` per ``lang``, ``source`` and ``term``.

    Each source also gets an empty-term sentinel row, with a count of 0 and its document total.
    """
    encoded_df = docs.select(
        *(to_utf8_bytes(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    partial_df = encoded_df.mapInArrow(
        _count_terms,
        "lang binary, source binary, term binary, count long, documents long",
    )
    keys = (col(name).cast("string").alias(name) for name in (*_GROUP_KEYS, "term"))
    return partial_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, sizes, terms, counts = [], [], [], []
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            frequencies = Counter(text.as_py().translate(_TERM_TRANSLATION).split())
            frequencies[b""] = 0
            labels.append((lang.as_py(), source.as_py()))
            sizes.append(len(frequencies))
            terms += frequencies
            counts += frequencies.values()
            if len(terms) >= BUFFERED_COUNTS:
                yield from _aggregate_term_counts(labels, sizes, terms, counts)
                labels, sizes, terms, counts = [], [], [], []
    if terms:
        yield from _aggregate_term_counts(labels, sizes, terms, counts)


def _aggregate_term_counts(
    labels: list, sizes: list, terms: list, counts: list
) -> list[pa.RecordBatch]:
    label_to_id: dict[tuple, int] = {}
    group_ids = np.repeat(
        [label_to_id.setdefault(label, len(label_to_id)) for label in labels], sizes
    )
    entries = pa.table(
        {"group": group_ids, "term": pa.array(terms, pa.binary()), "n": counts}
    )
    sums = entries.group_by(["group", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("n", "count")]
    )
    lang, source = (
        pa.array(names, pa.binary()).take(sums["group"]) for names in zip(*label_to_id)
    )
    columns = [lang, source, sums["term"], sums["n_sum"], sums["n_count"]]
    return pa.table(columns, [*_GROUP_KEYS, "term", "count", "documents"]).to_batches()


def _filter_by_document_frequency(
    counts_df: DataFrame, min_documents: int
) -> DataFrame:
    """Keep sentinel rows and terms found in at least ``min_documents`` documents of a language.

    ``stands_for_term`` flags one row per language and non-empty term, for counting distinct terms.
    """
    # Counts are already aggregated, so even a common term has at most one row per source.
    term_window = Window.partitionBy("lang", "term")
    is_term = col("term") != ""
    return (
        counts_df.withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .withColumn(
            "stands_for_term",
            is_term & (col("source") == F.min("source").over(term_window)),
        )
        .filter(~is_term | (col("documents") >= min_documents))
        .drop("documents")
    )


def _totals(counts_df: DataFrame) -> DataFrame:
    """Return each source's ``total`` count, and its language's total, term and source counts."""
    lang_window = Window.partitionBy("lang")
    return counts_df.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("total"),
        F.sum(F.sum("count")).over(lang_window).alias("lang_total"),
        F.sum(count_if("stands_for_term")).over(lang_window).alias("n_terms"),
        F.count("*").over(lang_window).alias("n_sources"),
    )


def _scaled_frequency(count: str, total: str) -> Column:
    # Use a decimal: in a large corpus, a common term's count times a billion overflows 64 bits.
    numerator = (col(count) + SMOOTHING).cast("decimal(20,0)") * FIXED_POINT_SCALE
    denominator = greatest(col(total) + SMOOTHING * col("n_terms"), lit(SMOOTHING))
    return 1 + call_function("div", numerator, denominator)


def _rank_within_group(rows: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(desc("value"), "item")
    rank = row_number().over(rank_window).alias("rank")
    return rows.select(*_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank)


def _top_distinctive_terms(freqs_df: DataFrame, top_terms: int) -> DataFrame:
    p, q = col("p"), col("q")
    distance = call_function("div", (p - q) * (p - q), p + q)
    overrepresented_df = freqs_df.withColumn(
        "q", _scaled_frequency("lang_count", "lang_total")
    ).filter("count > 0 AND p > q")
    scored_df = overrepresented_df.withColumns({"item": col("term"), "value": distance})
    return _rank_within_group(scored_df, "term").filter(col("rank") <= top_terms)


def _pairwise_divergence(freqs_df: DataFrame) -> DataFrame:
    """Compare sources in bounded-size tiles, so that a large language is spread over many tasks."""
    n_blocks = ceil(col("n_sources") / TILE_SOURCES)
    n_buckets = greatest(ceil(col("n_terms") / TILE_TERMS), lit(1))
    # Replicate the sentinel row to every bucket: it holds its source's frequency for absent terms.
    target_buckets = when(col("term") == "", sequence(lit(0), n_buckets - 1)).otherwise(
        array(pmod(xxhash64("term"), n_buckets))
    )
    tiled_df = (
        freqs_df.withColumn("block", pmod(xxhash64("source"), n_blocks))
        .withColumn("bucket", explode(target_buckets))
        .withColumn("facing", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(
            *_GROUP_KEYS,
            col("term").cast("binary"),
            "p",
            "n_terms",
            "block",
            *_TILE_KEYS,
        )
    )
    partial_df = tiled_df.groupBy("lang", *_TILE_KEYS).applyInArrow(
        _compare_tile, "lang string, source string, item string, value long"
    )
    return _rank_within_group(
        partial_df.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value")),
        "pair",
    )


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to each source pair's divergence, relative to a baseline.

    The baseline is the distance for a term absent from both sources. The first bucket also adds
    that baseline for every term in the language.
    """
    source, term = (
        tile[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    rows = source.indices.to_numpy()
    columns = term.indices.to_numpy()
    p = tile["p"].to_numpy()
    sentinel_idx = np.flatnonzero(columns == term.dictionary.index(b"").as_py())
    sentinel_idx = sentinel_idx[rows[sentinel_idx].argsort()]
    absent_freqs = p[sentinel_idx]
    block = tile["block"].to_numpy()[sentinel_idx]
    freqs = np.repeat(absent_freqs[:, None], len(term.dictionary), axis=1)
    freqs[rows, columns] = p
    present = freqs != absent_freqs[:, None]

    (key,) = tile.select(["n_terms", *_TILE_KEYS]).slice(0, 1).to_pylist()
    sides = block if key["low"] < key["high"] else np.arange(len(block))
    pair_mask = sides[:, None] != sides
    baseline = _chi_square_distance(absent_freqs[:, None], absent_freqs)
    deltas = np.zeros_like(baseline)
    for left, partners in enumerate(map(np.flatnonzero, pair_mask)):
        cells = np.ix_(partners, present[left])
        excess = _chi_square_distance(freqs[left, present[left]], freqs[cells])
        excess -= baseline[left, partners, None]
        # Count a term present in both sources only once, for the lower-indexed source.
        deltas[left, partners] = (
            excess * (~present[cells] | (partners > left)[:, None])
        ).sum(axis=1)
    values = deltas + deltas.T + baseline * key["n_terms"] * (key["bucket"] == 0)
    left, right = (sentinel_idx[side] for side in np.nonzero(pair_mask))
    columns = [
        tile["lang"].take(left),
        tile["source"].take(left),
        tile["source"].take(right),
    ]
    return pa.table([*columns, values[pair_mask]], [*_GROUP_KEYS, "item", "value"])
