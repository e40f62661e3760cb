"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from each other, so pivots cannot partition them. Two exact
filters build the initial regions instead, and the Voronoi join finds the edges within each region:

1. Singleton pruning: the number of shingles that a similar set can lack is bounded. A set with more
   globally unique shingles than that bound has no matches.
2. Length and prefix filtering (Xiao et al., 2008): similar sets are close in size and share one of
   their rarest shingles, so sets that aren't connected this way go to different regions.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from wardspan.llm.components import connected_components
from wardspan.llm.frames import (
    document_key,
    salted_join_counts,
    join_findings,
    materialize_and_free,
    with_group_min,
)
from wardspan.llm.text import (
    LOWER_WORDS,
    PackedTexts,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    shingle_hashes,
    split_words,
)
from wardspan.llm.voronoi import REGION_CAPACITY, find_spanning_edges
from wardspan.sources.scratch import materialize_and_count

# Singleton pruning samples a hash range sized to hold this multiple of the unique shingles needed
# to prune a set. A narrower range is cheaper, but leaves more candidates for the join.
PRUNING_MARGIN = 1.8
# Minimum ratio between consecutive set size classes.
SIZE_CLASS_RATIO = 1.01


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_capacity: int = REGION_CAPACITY,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each text becomes a set of
    64-bit hashes of its shingles of ``shingle_words`` words; a shorter text is a single shingle.
    Two documents match if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the minimum id in the connected component. Texts are never truncated.

    A text that is null or has no words has no shingles and no matches. Rows with the same id are
    treated as one graph node, but all are returned. A null id has no matches and no component.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    singletons = materialize_and_free(
        _find_guaranteed_singletons(docs, shingle_words, similarity)
    )
    # Never broadcast tables that cover a large fraction of the documents, regardless of size.
    candidates, _ = join_findings(
        docs.select("doc_id", "text"), singletons.hint("merge"), "left_anti"
    )
    candidates = materialize_and_free(
        _build_shingle_sets(candidates, shingle_words, lambda hashes: hashes)
    )

    valid_candidates = candidates.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    doc_id = col("doc_id")
    digests = valid_candidates.select(doc_id, "digest").distinct()
    exact_duplicates = with_group_min(digests, ["digest"], doc_id, doc_id)
    distinct_sets = materialize_and_free(
        valid_candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
        )
    ).drop("digest")
    region_members = distinct_sets.join(
        _assign_initial_regions(distinct_sets, similarity).hint("merge"), "doc_id"
    )
    edges = find_spanning_edges(
        region_members, similarity, region_capacity
    ).unionByName(
        exact_duplicates.select("doc_id", col("group_min").alias("linked_id"))
    )
    sizes = singletons.select("doc_id", "n_shingles").union(
        candidates.select("doc_id", "n_shingles")
    )
    grouped = sizes.join(
        connected_components(materialize_and_free(edges)), "doc_id", "left"
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows whose id is null or the minimum of its similarity group, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    is_first = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    id_counts = (
        find_similarity_groups(docs, shingle_words, threshold)
        .groupBy("doc_id", is_first)
        .count()
    )
    duplicate_ids, n_repeated_ids = materialize_and_count(
        id_counts.filter("NOT is_first OR count > 1"), col("is_first")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(duplicate_ids.hint("merge"), join_condition, "left_anti")
    if not n_repeated_ids:
        return unique_docs
    repeated_id_docs = docs.join(
        duplicate_ids.filter("is_first"), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _slack(size: Column, similarity: Fraction) -> Column:
    """Return the maximum number of shingles in a set of ``size`` that a similar set can lack."""
    max_dist = 1 - similarity
    return call_function(
        "div", size.cast("long") * max_dist.numerator, lit(max_dist.denominator)
    )


def _build_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    select_shingles: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each row's key, shingle set size, 128-bit set digest and selected ``shingles``."""

    def shingle_batch(texts: PackedTexts) -> pa.Array:
        words = split_words(texts, LOWER_WORDS)
        _, text_indices, hashes = shingle_hashes(words, shingle_words, short_texts=True)
        split_points = text_indices.searchsorted(np.arange(1, len(texts.offsets) - 1))
        shingle_sets = [
            _sorted_distinct(shingles) for shingles in np.split(hashes, split_points)
        ]
        selected = [select_shingles(shingles) for shingles in shingle_sets]
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "shingles": to_list_array(
                lengths_to_offsets([len(shingles) for shingles in selected]),
                np.concatenate(selected).view(np.int64),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    set_col = map_texts(
        shingle_batch, "n_shingles long, digest binary, shingles array<long>"
    )
    keyed = docs.select(*document_key(), set_col.alias("set"))
    return keyed.select("doc_id", "variant", "set.*")


def _sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_guaranteed_singletons(
    docs: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the key and ``n_shingles`` of rows with too many globally unique shingles to match."""
    max_hash = np.uint64(min(int(PRUNING_MARGIN * (1 - similarity) * 2**64), 2**64 - 1))
    sampled_sets = _build_shingle_sets(
        docs, shingle_words, lambda hashes: hashes[hashes <= max_hash]
    )
    key_cols = ["doc_id", "variant", "n_shingles"]
    unique_shingles = (
        sampled_sets.select(*key_cols, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"), *(F.min(name).alias(name) for name in key_cols)
        )
        .filter(col("holders") == 1)
    )
    unique_counts = unique_shingles.groupBy(key_cols).count()
    return unique_counts.filter(
        col("count") > _slack(col("n_shingles"), similarity)
    ).select(key_cols)


def _select_prefix_shingles(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the shingles in each set's prefix (its ``slack + 1`` rarest) that another set shares.

    ``place`` is the shingle's zero-based rank within its set, by ascending document frequency.
    """
    key_cols = ["doc_id", "variant", "size"]
    keyed = shingle_sets.withColumns(
        {"variant": F.hash("shingles"), "size": F.size("shingles")}
    )
    exploded = keyed.select(*key_cols, explode("shingles").alias("shingle"))
    doc_freqs = materialize_and_free(
        exploded.groupBy("shingle").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ranked = (
        salted_join_counts(exploded, doc_freqs, "shingle", col("doc_id"))
        .repartition(*key_cols)
        .groupBy(key_cols)
        .agg(rarest_first.alias("shared"), (col("size") - count("*")).alias("private"))
    )
    prefix_len = greatest(_slack(col("size"), similarity) + 1 - col("private"), lit(0))
    prefix_cols = posexplode(F.slice("shared", 1, prefix_len.cast("int"))).alias(
        "place", "shingle"
    )
    prefixes = ranked.select("doc_id", "size", "private", prefix_cols)
    ranked_prefixes = prefixes.withColumn("place", col("private") + col("place")).drop(
        "private"
    )
    return materialize_and_free(ranked_prefixes)


def _assign_initial_regions(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the ``region`` and ``host`` flag of each id that may have a match.

    Only about half the slack of the smaller set in a similar pair can be missing from the larger
    one, so their rarest common shingle falls within a shorter prefix of the smaller set. ``host``
    marks sets with any shared shingle in that shorter prefix.
    """
    doc_id, size = col("doc_id"), col("size")
    size_class, min_size_class = (
        floor(log(float(max(1 / similarity, SIZE_CLASS_RATIO)), bound))
        for bound in (size, size - _slack(size, similarity))
    )
    prefixes = _select_prefix_shingles(shingle_sets, similarity).withColumns(
        {
            "host": col("place") <= _slack(size, 2 * similarity / (1 + similarity)),
            "size_class": explode(sequence(min_size_class, size_class)),
        }
    )
    host_id = when(col("host") & (col("size_class") == size_class), doc_id)
    edges = materialize_and_free(
        with_group_min(prefixes, ["shingle", "size_class"], host_id, doc_id)
        .groupBy(doc_id, col("group_min").alias("linked_id"))
        .agg(bool_or("host").alias("host"))
    )
    regions = connected_components(edges).withColumnRenamed("component_id", "region")
    return regions.join(
        edges.groupBy(doc_id).agg(bool_or("host").alias("host")), "doc_id"
    )
