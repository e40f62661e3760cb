"""Quality rules with adaptive thresholds per language and source.

Typical values vary: German words are long, and source code is full of symbols. Each signal's
quartiles are therefore sketched per group, and a document is rejected if it is an outlier within
its group. Unlike a percentile cutoff, this rejects nothing from a group without outliers.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from wardspan.llm import quantile_sketch
from wardspan.llm.frames import document_key, join_lookup, anti_join_findings
from wardspan.llm.text import (
    EXACT_WORDS,
    PackedTexts,
    map_texts,
    lengths_to_offsets,
    mix_hashes,
    shingle_hashes,
    split_words,
)
from wardspan.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNT_COLUMNS = ("n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
LABEL_COLUMNS = ("lang", "source")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two count columns, where one occurrence adds ``step`` to the numerator."""

    name: str
    count: str
    per: str
    step: int = 1
    low_is_bad: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return try_divide(col(self.count), col(self.per))

    def sketched_value(self) -> Column:
        """Return the ratio with the numerator clamped to at least one occurrence.

        When most texts have no occurrences, quartiles of 0 would reject any text with one, while
        tail quantiles would be driven by the outliers being filtered. Clamping puts the threshold
        at several times the ratio that a single occurrence produces in the group's shorter texts.
        """
        return try_divide(greatest(col(self.count), lit(self.step)), col(self.per))

    def noise(self, rate: Column) -> Column:
        """Return the standard deviation of a text's ratio for Poisson occurrences at ``rate``."""
        return sqrt(try_divide(self.step * rate, col(self.per)))


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words"),
    QualitySignal("capitals", "n_capitals", "word_chars"),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines"),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", step=6),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the global base rule and the adaptive thresholds.

    A threshold lies ``reach`` interquartile ranges beyond its quartile. A text also passes within
    ``reach`` standard deviations of its own sampling noise, which protects short texts and groups
    whose interquartile range is narrowed by near-duplicates. A language and source with fewer than
    ``min_group`` distinct texts falls back to the language's thresholds, then to the corpus's.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 4.0
    min_group: int = 50
    signals: tuple[QualitySignal, ...] = SIGNALS


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, labels, full-text counts (0 for null text) and ``base_failed``.

    Words are split on ASCII whitespace and ``word_chars`` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words in any trigram that occurs more than once in the text.
    """
    names = (*COUNT_COLUMNS, *EXTRA_COUNT_COLUMNS)
    counts = map_texts(
        _compute_text_counts, ", ".join(f"{name} long" for name in names)
    ).alias("counts")
    metrics = (
        docs.select(*document_key(), *LABEL_COLUMNS, counts)
        .select("*", "counts.*")
        .drop("counts")
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return metrics.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )


def fit_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a materialized table of ``group`` and ``limits`` (thresholds and quartiles by signal).

    Uses all documents in ``metrics`` that pass the base rule, deduplicated within each source so
    that heavily duplicated texts can't skew the quartiles. Sketches are built per source, then
    merged per language and for the corpus. The result is deterministic, and can be saved and
    applied to other documents later.
    """
    passing = metrics.filter(~col("base_failed")).drop("doc_id").distinct()
    values = array(*(signal.sketched_value() for signal in rules.signals))
    exploded = passing.select(
        *LABEL_COLUMNS, posexplode(values).alias("signal", "value")
    )
    sketches = quantile_sketch.build_sketch(
        exploded, [*LABEL_COLUMNS, "signal"], col("value")
    )
    keys = ["group", "signal"]
    group_sketches = sketches.withColumn("group", explode(array(_group_keys())))
    merged = quantile_sketch.merge(group_sketches, keys)
    quartiles = quantile_sketch.quantile_bounds(
        merged, keys, {"lower": 0.25, "upper": 0.75}
    )

    lower = col("lower.least")
    upper = col("upper.most")
    margin = rules.reach * (upper - lower)
    bounds = {
        "low": lower - margin,
        "lower": lower,
        "upper": upper,
        "high": upper + margin,
    }
    bounds_struct = struct(*(value.alias(name) for name, value in bounds.items()))
    thresholds = (
        F.max(when(col("signal") == signal_idx, bounds_struct)).alias(signal.name)
        for signal_idx, signal in enumerate(rules.signals)
    )
    large_groups = quartiles.filter(col("count") >= rules.min_group)
    return materialize(
        large_groups.groupBy("group").agg(struct(*thresholds).alias("limits"))
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``outliers`` (the names of out-of-range signals) and the ``kept`` flag to ``metrics``."""
    rows = metrics
    join_key = "group"
    threshold_cols = [f"limits{level}" for level in range(len(_group_keys()))]
    for group, name in zip(_group_keys(), threshold_cols):
        rows = join_lookup(
            rows.withColumn(join_key, group),
            thresholds.toDF(join_key, name),
            join_key,
            col("doc_id"),
        )
    effective_thresholds = coalesce(*threshold_cols)

    def flag_outlier(signal: QualitySignal) -> Column:
        value = signal.value()
        bounds = effective_thresholds[signal.name]
        noise_margin = rules.reach * signal.noise(bounds["upper"])
        is_outlier = value > greatest(bounds["high"], bounds["upper"] + noise_margin)
        if signal.low_is_bad:
            is_outlier |= value < least(bounds["low"], bounds["lower"] - noise_margin)
        return when(is_outlier, signal.name)

    return (
        rows.withColumn(
            "outliers", array_compact(array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop(join_key, *threshold_cols)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's key, labels, counts, ``base_failed``, ``outliers`` and ``kept``.

    Metrics are computed once and reused to fit the thresholds. ``docs`` also needs ``lang`` and
    ``source``, where null is treated as a regular value; other columns are dropped. Only the base
    rule applies to a corpus too small to fit thresholds, and empty input produces no rows. A value
    equal to a threshold passes. Null and empty texts fail the base rule, texts are never truncated,
    and duplicate rows each get the same result.
    """
    metrics = materialize(compute_quality_metrics(docs, rules))
    return apply_thresholds(metrics, fit_thresholds(metrics, rules), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = (
        evaluate_quality(docs, rules)
        .filter(~col("kept"))
        .select("doc_id", "variant", *LABEL_COLUMNS)
    )
    return anti_join_findings(
        docs, materialize(rejected.distinct()), also=LABEL_COLUMNS
    )


def _group_keys() -> list[Column]:
    """Return a row's group keys as JSON arrays, from the most specific to the whole corpus."""
    labels = array(*(col(name).cast("string") for name in LABEL_COLUMNS))
    return [to_json(F.slice(labels, 1, level)) for level in (2, 1, 0)]


def _compute_text_counts(texts: PackedTexts) -> pa.Array:
    words = split_words(texts, EXACT_WORDS)

    def count_matching_bytes(byte_set: bytes) -> np.ndarray:
        flags = texts.data.translate(bytes(code in byte_set for code in range(256)))
        return np.diff(
            np.flatnonzero(np.frombuffer(flags, bool)).searchsorted(texts.offsets)
        )

    starts, text_ids, hashes = shingle_hashes(words, 3)
    trigram_ids = (
        pa.array(hashes + mix_hashes(text_ids.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    in_repeat = np.zeros(len(words.hashes), bool)
    in_repeat[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True

    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts.each()
    ]
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - count_matching_bytes(_CONTINUATION_BYTES),
        "n_symbols": count_matching_bytes(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.diff(lengths_to_offsets(in_repeat)[words.offsets]),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": count_matching_bytes(string.ascii_uppercase.encode()),
    }
    return pa.StructArray.from_arrays(counts.values(), list(counts))
