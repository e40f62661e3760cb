"""Jobs that run the corpus operators on a folder of Parquet tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from wardspan.llm import bpe, nearest_neighbours, quality_rules
from wardspan.llm.decontamination import compute_benchmark_overlap
from wardspan.llm.html_extraction import extract_main_text
from wardspan.llm.jaccard_join import find_similarity_groups
from wardspan.llm.language_id import identify_language, train_language_model
from wardspan.llm.licenses import scan_licenses
from wardspan.llm.quality_classifier import score_quality, train_quality_model
from wardspan.llm.sharding import SHARD_BYTES, write_shards
from wardspan.llm.source_divergence import audit_sources
from wardspan.llm.substring_dedup import remove_duplicate_spans
from wardspan.sources import files
from wardspan.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` under ``source``."""
    return spark.read.parquet(files.join(source, f"{name}.parquet"))


def load_multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {VOCABULARY_FILE}, or set TOKENIZER_DIR"
        )
    return bpe.read_vocabulary(Path(folder, VOCABULARY_FILE))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def token_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary(tokenizers)
    return bpe.encode(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similarity_groups(
        read_table(spark, source, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the license notices in each document and their positions."""
    scanned = scan_licenses(read_table(spark, source, "documents"))
    return scanned.select(
        "doc_id",
        size("license_matches").cast("long").alias("n_matches"),
        "licenses",
        "license_matches",
    )


def deduplicated_texts(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and passages that occur earlier, returning each text and its removed spans."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_removed_chars", "removed_spans", "text")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards and return their shard assignments, read back from the files.

    Without ``output``, the files go to a scratch path that lasts only as long as the application.
    """
    docs = read_table(spark, source, "documents")
    written, _ = write_shards(
        docs, output or new_scratch_path(spark, "shards"), max_bytes
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    depth = length(F.bin("shard")) - 1
    return written.select(
        "doc_id", "shard", depth.alias("depth"), n_bytes.alias("n_bytes")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    labels = read_table(spark, source, "labels").filter(_fold_id(5) != 0)
    model = train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", "held_out", "score", predicted)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    evaluated = quality_rules.evaluate_quality(read_table(spark, source, "documents"))
    return evaluated.select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the approximate top 20 embeddings by inner product for every twentieth id."""
    vectors = read_table(spark, source, "embeddings")
    index = nearest_neighbours.build_index(vectors)
    return nearest_neighbours.search(
        index, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Return the divergence between sources per language, and their ten most distinctive terms."""
    return audit_sources(read_table(spark, source, "documents"))
