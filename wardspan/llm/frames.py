"""Shared DataFrame helpers for corpus operators: document keys, derived columns and data skew."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardspan.operators import scans
from wardspan.operators.bitmaps import WORD_BITS, bitmap_words, contains_member
from wardspan.session import temporary_settings
from wardspan.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table. Tables are counted before being broadcast.
BROADCAST_ROWS = 500_000


def document_key() -> list[Column]:
    """Return ``doc_id`` and ``variant``, a hash that distinguishes texts sharing an id."""
    return [col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of ``struct`` to ``rows`` as top-level columns."""
    temp_col = unique_column_name(rows, "_fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    # Aggregating an empty array passes the initial value to the finish function without allocating.
    return aggregate(array(), value, lambda acc, _: acc, body)


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, also: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Null-safe join ``findings`` to ``docs`` on ``document_key`` and the columns in ``also``.

    Returns the joined DataFrame and the name of the struct column that holds the findings.
    """
    findings_col = unique_column_name(docs, "_findings")
    doc_id, variant = document_key()
    join_condition = doc_id.eqNullSafe(col(findings_col)["doc_id"]) & (
        variant == col(findings_col)["variant"]
    )
    for name in also:
        join_condition &= col(name).eqNullSafe(col(findings_col)[name])
    return (
        docs.join(
            findings.select(F.struct("*").alias(findings_col)), join_condition, how
        ),
        findings_col,
    )


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for materialized ``findings`` and definite non-matches.

    Only possible matches need to be shuffled for a join. The prefilter is a broadcast bitmap of
    hashed ids with at most ``BROADCAST_ROWS`` words; it is skipped if the findings could saturate it.
    """
    n_findings = findings.count()
    n_bits = WORD_BITS * min(n_findings + 1, BROADCAST_ROWS)
    if n_findings >= n_bits:
        return docs, docs.limit(0)
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), lit(n_bits))
    word_col, bits_col = (unique_column_name(docs, name) for name in ("_word", "_bits"))
    bitmap_df = broadcast(
        bitmap_words(findings, [], bit_index)
        .select("word", "bits")
        .toDF(word_col, bits_col)
    )
    in_bitmap = contains_member(col(word_col), col(bits_col), bit_index)
    return docs.join(bitmap_df, in_bitmap, "left_semi"), docs.join(
        bitmap_df, in_bitmap, "left_anti"
    )


def anti_join_findings(
    docs: DataFrame, findings: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the documents with no match in the materialized ``findings``, unchanged."""
    candidates_df, unmatched_df = split_by_findings(docs, findings)
    return unmatched_df.union(
        join_findings(candidates_df, findings, "left_anti", also)[0]
    )


def materialize_and_free(
    rows: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Call ``materialize`` on ``rows`` and have Spark clean up upstream shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows, replacing=replacing)


def _salt(rows: DataFrame, salt_by: Column) -> Column:
    """Return a salt that can distribute a single key across all shuffle partitions."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(salt_by), lit(n_partitions)).cast("int")


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str | list[str], salt_by: Column
) -> DataFrame:
    """Left-join a materialized ``table`` with one narrow row per ``key``, broadcasting if it fits."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return salted_join(rows, table, key, salt_by, "left")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key`` and a salt derived from ``salt_by`` to handle skewed keys in ``rows``."""
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, _salt(rows, salt_by))
    join_keys = [key, salt_col] if isinstance(key, str) else [*key, salt_col]
    replicated_df = salted_df.select(join_keys).distinct().join(table, key)
    return salted_df.join(replicated_df, join_keys, how).drop(salt_col)


def salted_join_counts(
    rows: DataFrame, counts: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner-join ``rows`` to materialized key counts, salting in proportion to each ``count``."""
    n_salts = ceil(col("count") / scans.CROWDED_ROWS)
    hot_keys_df = counts.filter(n_salts > 1).select(key, n_salts.alias("salts"))
    salt = pmod(F.hash(salt_by), coalesce("salts", lit(1)))
    salted_df = (
        join_lookup(rows, hot_keys_df, key, salt_by)
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated_df = counts.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def with_group_min(
    rows: DataFrame, keys: Sequence[str], value: Column, salt_by: Column
) -> DataFrame:
    """Add ``group_min``, the minimum ``value`` among rows with the same ``keys``.

    Groups are salted by ``salt_by``, so only a large group's partial minima reach a single task.
    """
    salted_keys = [*keys, "salt"]
    salted_df = rows.withColumn("salt", _salt(rows, salt_by))
    partial_min_df = salted_df.groupBy(salted_keys).agg(F.min(value).alias("group_min"))
    group_min_df = partial_min_df.withColumn(
        "group_min", F.min("group_min").over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_min_df, salted_keys).drop("salt")
