"""Detect and remove benchmark contamination in training text using only Spark built-in functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item's
windows are its n-grams of ``window_words`` words; a shorter item is a single window. Only the
windows' 8-byte hashes are broadcast. Documents probe them without a shuffle, and only hash matches
are materialized and verified word for word.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from wardspan.llm.frames import (
    document_key,
    join_findings,
    let,
    materialize_and_free,
    salted_join,
    split_by_findings,
    anti_join_findings,
)
from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least this percentage of its words match the benchmark.
CONTAMINATION_THRESHOLD_PERCENT = 5
# Approximate limit on the hashes probed per corpus scan; larger benchmarks need multiple scans.
HASHES_PER_SCAN = 4_000_000
# Documents are scanned in chunks of this many words to keep row size independent of text length.
CHUNK_WORDS = 512

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_DOCUMENT_KEY = ["doc_id", "variant"]


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns the document key, ``n_words``, ``n_hit``, ``item_ids`` as sorted strings, ``spans`` of
    matched words (zero-based ``start``, exclusive ``end``) and ``contaminated``. Other columns are
    dropped.

    Text is never truncated. Null and empty texts have no words and never match. Duplicate rows are
    reported once, and different texts sharing an id, including a null id, are reported separately.
    Duplicate items count once; items with a null id match but aren't listed. Empty ``docs`` yields
    no rows, and an empty benchmark matches nothing.
    """
    item_windows_df = materialize(_build_benchmark_windows(benchmark, window_words))
    # All windows of a passage share the same items, so each hit carries only a hash of that set.
    item_set_hashes = (bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    windows_df = materialize(
        item_windows_df.groupBy("window").agg(array(*item_set_hashes).alias("item_set"))
    )
    set_members_df = salted_join(
        item_windows_df, windows_df, "window", col("item_id")
    ).select("item_set", "item_id")

    scanned_df = probe_windows(docs, windows_df, window_words)
    doc_key = struct(*_DOCUMENT_KEY)
    verified_df = salted_join(
        scanned_df.filter(isnotnull("window")), windows_df, "window", doc_key
    )
    end = (col("start") + size("window")).alias("end")
    hits_df = materialize_and_free(
        verified_df.select(*_DOCUMENT_KEY, "start", end, "item_set").distinct()
    )
    matched_sets_df = hits_df.select(*_DOCUMENT_KEY, "item_set").distinct()
    matched_items_df = salted_join(
        matched_sets_df, set_members_df.distinct(), "item_set", doc_key
    ).drop("item_set")

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    aggregated_df = (
        union_by_name(
            [
                scanned_df.filter("start = 0").select(*_DOCUMENT_KEY, "n_words"),
                _merge_hit_spans(hits_df),
                matched_items_df,
            ]
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            coalesce(first("spans", ignorenulls=True), empty_spans).alias("spans"),
        )
    )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return aggregated_df.withColumn("n_hit", n_hit.cast("long")).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= threshold_percent * col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    overlap_df = compute_benchmark_overlap(
        docs, benchmark, window_words, threshold_percent
    )
    contaminated_df = materialize(
        overlap_df.filter("contaminated").select(_DOCUMENT_KEY)
    )
    return anti_join_findings(docs, contaminated_df)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping every row."""
    overlap_df = compute_benchmark_overlap(docs, benchmark, window_words)
    spans_df = materialize(
        overlap_df.filter(col("n_hit") > 0).select(*_DOCUMENT_KEY, "spans")
    )
    candidates_df, unmatched_df = split_by_findings(docs, spans_df)
    joined_df, findings_col = join_findings(candidates_df, spans_df, "left")
    spans = col(findings_col)["spans"]

    def extract_unmatched_text(words: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(words)),
            lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
        )

    leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(
        leading_separators, array_join(let(words, extract_unmatched_text), "")
    )
    text = when(spans.isNull(), col("text")).otherwise(cleaned_text)
    return unmatched_df.union(joined_df.withColumn("text", text).drop(findings_col))


def probe_windows(
    docs: DataFrame, windows_df: DataFrame, window_words: int
) -> DataFrame:
    """Materialize the ``start`` and words of each n-gram whose hash matches one in ``windows_df``.

    Each document also gets a row for its first word, with a null ``window`` unless it matches. The
    scan outputs only these rows, regardless of benchmark size.
    """
    n_scans = max(math.ceil(windows_df.count() / HASHES_PER_SCAN), 1)
    positions_df = _explode_word_positions(docs, window_words)
    hash_bucket = pmod(_hash("window"), lit(n_scans))
    return union_by_name(
        materialize(_scan(positions_df, windows_df.filter(hash_bucket == scan)))
        for scan in range(n_scans)
    )


def _tokenize() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    # `lower` is much faster, but also changes non-ASCII letters, so use it only on ASCII text.
    lowercased = when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _hash(words: Column | str) -> Column:
    return xxhash64(words)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs in the benchmark."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _tokenize()
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    exploded_df = items_df.select("item_id", explode(windows).alias("window"))
    return exploded_df.filter(size("window") > 0).distinct()


def _explode_word_positions(docs: DataFrame, window_words: int) -> DataFrame:
    """Return one row per word with its chunk (``stretch``) and offset in that chunk (``at``).

    A document with no words still produces one row.
    """
    last_index = greatest(size("words") - 1, lit(0))
    chunks = transform(
        sequence(lit(0), last_index, lit(CHUNK_WORDS)),
        lambda offset: F.slice("words", offset + 1, CHUNK_WORDS + window_words - 1),
    )
    start = col("number") * CHUNK_WORDS + coalesce("at", lit(0))
    return (
        docs.select(*document_key(), _tokenize())
        .withColumn("n_words", size("words"))
        .select(
            *_DOCUMENT_KEY, "n_words", posexplode(chunks).alias("number", "stretch")
        )
        .select(
            "*",
            posexplode_outer(F.slice("stretch", 1, CHUNK_WORDS)).alias("at", "word"),
        )
        .withColumns({"start": start, "opening": _hash("word")})
    )


def _scan(positions_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the positions matching a window hash, plus the first position of every document."""
    # Prefilter by first word: most words start no window, and the rest only windows of certain sizes.
    first_words_df = windows_df.select(_hash(col("window")[0]), size("window")).toDF(
        "opening", "size"
    )
    hashes_df = windows_df.select(_hash("window").alias("hash"))
    candidate_window = F.slice("stretch", col("at") + 1, col("size"))
    return (
        positions_df.join(broadcast(first_words_df.distinct()), "opening", "left")
        .select(*_DOCUMENT_KEY, "n_words", "start", candidate_window.alias("found"))
        .join(broadcast(hashes_df.distinct()), _hash("found") == col("hash"), "left")
        .filter("hash IS NOT NULL OR start = 0")
        .selectExpr(
            *_DOCUMENT_KEY,
            "n_words",
            "start",
            "if(hash IS NULL, NULL, found) AS window",
        )
    )


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into spans."""
    start = col("start")
    end = col("end")
    prev_max_end = col("reached")
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy(start, end)
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_span_start = prev_max_end.isNull() | (start > prev_max_end)
    span_ends = array_append(
        collect_list(when(is_span_start, prev_max_end)), F.max(end)
    )
    return (
        hits_df.withColumn("reached", F.max(end).over(preceding_rows))
        .groupBy(_DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(when(is_span_start, start))).alias("start"),
            sort_array(span_ends).alias("end"),
        )
        .select(*_DOCUMENT_KEY, arrays_zip(start, end).alias("spans"))
    )
