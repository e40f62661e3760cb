"""Size-bounded sharding by extendible hashing, using only Spark's built-in functions.

A row's address is a hash of its id and text, and a shard holds all addresses with a given bit
prefix. A bucket is split on its next bit only if it exceeds the byte limit. Shards are therefore
well shuffled, independent of input order, and unaffected by rows added to other shards.

A bucket's id is a 1 followed by its prefix bits, so bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from wardspan.llm import frames
from wardspan.llm.frames import unique_column_name
from wardspan.operators.frames import union_by_name
from wardspan.sources.scratch import materialize, materialize_and_count

SHARD_BYTES = 64 << 20
ADDRESS_BITS = 62
# Each aggregation pass computes bucket sizes for this many additional prefix bits.
BITS_PER_PASS = 8


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, row_size: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``shard`` column added, and the shard directory.

    The directory has ``shard``, ``hash_prefix``, ``depth`` (the prefix length), ``n_rows`` and
    ``n_bytes``. ``row_size`` defaults to the text's UTF-8 byte length, and null counts as 0. Ids
    may be null, a shard may be exactly at the limit, and empty input produces no shards.

    A shard exceeds the limit only if it holds a single oversized row. Duplicate rows stay together
    if they fit; otherwise each copy gets a salted address, which depends on the input order.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    n_bytes = coalesce(
        octet_length("text") if row_size is None else row_size, lit(0)
    ).cast("long")
    address_col = unique_column_name(docs, "_address")
    rows = docs.withColumn(address_col, _address("doc_id", "text"))
    needs_salting = (col("n_bytes") > max_bytes) & (col("n_rows") > 1)
    while True:
        sizes = materialize(
            rows.select(col(address_col).alias("address"), n_bytes.alias("n_bytes"))
        )
        directory, n_hot_keys = materialize_and_count(
            _split_buckets(sizes, max_bytes), needs_salting
        )
        if not n_hot_keys:
            break
        hot_keys = materialize(
            directory.filter(needs_salting).select(col("lowest").alias(address_col))
        )
        join_condition = rows[address_col] == hot_keys[address_col]
        # Generated row ids can change when a task is rerun, so materialize the salted addresses.
        salted_address = _address(address_col, monotonically_increasing_id())
        salted_rows = rows.join(
            _broadcast_if_small(hot_keys), join_condition, "left_semi"
        ).withColumn(address_col, salted_address)
        rows = rows.join(
            _broadcast_if_small(hot_keys), join_condition, "left_anti"
        ).union(materialize(salted_rows))

    depths = directory.agg(collect_set("depth")).first()[0] or [0]
    buckets = array(*(_bucket(col(address_col), depth) for depth in sorted(depths)))
    candidates = rows.withColumn("shard", explode(buckets)).drop(address_col)
    shards = _broadcast_if_small(directory.select("shard"))
    prefix = substring(F.bin("shard"), 2, ADDRESS_BITS).alias("hash_prefix")
    return (
        candidates.join(shards, candidates["shard"] == shards["shard"], "left_semi"),
        directory.select("shard", prefix, "depth", "n_rows", "n_bytes"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    row_size: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under ``path``, which must not exist yet.

    Returns the rows as read back from the files, and the shard directory.
    """
    rows, directory = assign_shards(docs, max_bytes, row_size)
    shuffled = rows.repartition("shard").sortWithinPartitions(
        "shard", xxhash64("doc_id")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path), directory


def _address(*columns: Column | str) -> Column:
    hashed = shiftrightunsigned(xxhash64(*columns), 64 - ADDRESS_BITS)
    return hashed.bitwiseOR(1 << ADDRESS_BITS)


def _bucket(address: Column, depth: int) -> Column:
    return shiftright(address, ADDRESS_BITS - depth)


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if table.count() <= frames.BROADCAST_ROWS else table


def _split_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets until they fit or hold one address, and return the leaf buckets."""
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    needs_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
    pending = sizes.selectExpr(
        "n_bytes", "1 AS n_rows", "address AS lowest", "address AS highest"
    )
    leaves = []
    for min_depth in range(0, ADDRESS_BITS, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS, ADDRESS_BITS)
        deepest_bucket = _bucket(col("lowest"), max_depth)
        bucket_stats = (
            pending.groupBy(deepest_bucket)
            .agg(*aggregations)
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(
                "depth",
                expr(f"shiftright(lowest, {ADDRESS_BITS} - depth)").alias("shard"),
            )
            .agg(*aggregations)
        )
        needs_next_pass = needs_split & (col("depth") == max_depth)
        buckets, n_remaining = materialize_and_count(bucket_stats, needs_next_pass)
        parents = buckets.filter(needs_split).select(col("shard").alias("parent"))
        unsplit = buckets.filter(~needs_split)
        leaves.append(unsplit.filter(col("depth") == 0))
        leaves.append(
            unsplit.join(parents, shiftright("shard", 1) == col("parent"), "left_semi")
        )
        if not n_remaining:
            break
        pending = pending.join(
            buckets.filter(needs_next_pass).select("shard"),
            deepest_bucket == col("shard"),
            "left_semi",
        )
    return union_by_name(leaves)
