"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts of any length without truncation and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from wardspan.llm import bpe
from wardspan.llm.decontamination import drop_contaminated
from wardspan.llm.frames import materialize_and_free
from wardspan.llm.jaccard_join import drop_near_duplicates
from wardspan.llm.quality_rules import filter_by_quality
from wardspan.llm.queries import load_multilingual_vocabulary, read_table
from wardspan.llm.substring_dedup import deduplicate_substrings
from wardspan.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Thresholds are
    inclusive, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with null or empty text or a null id are not clustered and are always kept. Other duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, update ``n_chars``, and drop documents left empty.

    A passage is kept in the document with the lowest id, nulls last. Texts that were already null
    or empty are unchanged. Duplicate rows count as one document, so they all get the same edits.
    """
    return deduplicate_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words.

    Null and empty texts are kept. Rows with a null id are checked like any other, and duplicate
    rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return its ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null and empty texts produce no tokens. Null ids and duplicate rows are preserved.
    """
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result and freeing the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(
                materialize_and_free(stage(spark, docs, sf_dir), replacing=docs)
            )
    return docs
