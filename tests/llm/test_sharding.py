"""Tests for extendible hashing against recursive bucket splitting, and for shard output files."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wardspan.llm import sharding
from wardspan.llm.sharding import assign_shards, write_shards


def split(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, int]:
    """Split ``(address bits, size)`` rows into buckets and return the bytes per leaf prefix."""
    bucket_rows = [(bits, size) for bits, size in rows if bits.startswith(prefix)]
    total_bytes = sum(size for _, size in bucket_rows)
    if total_bytes > max_bytes and len(bucket_rows) > 1:
        return split(bucket_rows, max_bytes, prefix + "0") | split(
            bucket_rows, max_bytes, prefix + "1"
        )
    return {prefix: total_bytes} if bucket_rows else {}


def test_only_oversized_buckets_split(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 70) for seed in range(400)),
        generate_text(1, 20_000),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "no id")])
    sharded, directory = assign_shards(docs, 900)
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()
    bits = F.bin(sharding._address("doc_id", "text"))
    actual = sharded.select(bits, "text", F.bin("shard")).collect()
    assert len(actual) == len(texts) + 1
    assert all(address.startswith(shard) for address, _, shard in actual)
    expected = split(
        [(address[1:], len((text or "").encode())) for address, text, _ in actual], 900
    )
    assert dict(directory.select("hash_prefix", "n_bytes").collect()) == expected
    assert max(map(len, expected)) > sharding.BITS_PER_PASS


def test_heavily_duplicated_row_is_written_within_shard_size_limit(spark, tmp_path):
    rows = [(1, "ten bytes.")] * 60 + [
        (number, f"text {number:5d}") for number in range(2, 40)
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    written, directory = write_shards(docs, str(tmp_path / "shards"), 200)
    actual = collect_and_check_passthrough(written)
    assert sorted((row.doc_id, row.text) for row in actual) == rows
    rows_per_shard = Counter(row.shard for row in actual)
    assert max(rows_per_shard.values()) <= 20
    assert rows_per_shard == dict(directory.select("shard", "n_rows").collect())
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(rows_per_shard)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path / "shards"))


def test_bucket_at_size_limit_is_not_split(spark):
    _, directory = assign_shards(
        documents(spark, [(1, "abc"), (1, "abc"), (2, "é")]), 8
    )
    assert list(map(tuple, directory.collect())) == [(1, "", 0, 3, 8)]


def test_empty_table(spark, tmp_path):
    written, directory = write_shards(documents(spark, []), str(tmp_path / "shards"))
    assert written.collect() == directory.collect() == []
