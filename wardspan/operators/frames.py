"""Shared DataFrame helpers for joins, unions and ordering."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def attach_features(
    base: DataFrame, features: Iterable[DataFrame], keys: list[str]
) -> DataFrame:
    """Left-join each feature table to ``base``. Common ``keys`` let the joins share one shuffle."""
    return reduce(
        lambda joined, feature: joined.join(feature, keys, "left"), features, base
    )


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct values of ``keys``."""
    return df.select(keys).distinct()


def with_presence_flag(
    base: DataFrame, matches: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true if ``matches`` has a row with the same keys."""
    matched_keys = distinct_keys(matches, keys).withColumn(name, lit(True))
    return base.join(matched_keys, keys, "left").withColumn(name, col(name).isNotNull())


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in count or flag columns, typically after a left join."""
    return df.fillna(0, subset=list(columns))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE FALSE")


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model estimates) without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    if not records:
        return empty_frame(spark, struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that fixed-layout reports keep their rows on empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )


def content_fingerprints(dfs: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return a content fingerprint for each non-empty DataFrame, for change detection."""
    if not dfs:
        return {}
    hashes = {name: df.selectExpr("xxhash64(*) AS hash") for name, df in dfs.items()}
    fingerprint = concat_ws(":", count("*"), F.sum(col("hash").cast("decimal(38,0)")))
    return dict(
        union_with_label(hashes, "name").groupBy("name").agg(fingerprint).collect()
    )


def content_fingerprint(df: DataFrame) -> str:
    """Like ``content_fingerprints``, but for a single, possibly empty DataFrame."""
    return content_fingerprints({"rows": df}).get("rows", "0")


def level_rank(column: str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a categorical value in ``levels``."""
    return array_position(lit(list(levels)), col(column))


def order_by_level(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Sort by a categorical column in ``levels`` order rather than alphabetically."""
    return df.orderBy(level_rank(column, levels))


def first_per_key(
    df: DataFrame, keys: list[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, breaking ties on the other columns.

    Unlike a ranking window, partial aggregation reduces skewed keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*value_columns).alias("row")
    )
    return (
        df.groupBy(keys).agg(F.min(entry).alias("first")).select(*keys, "first.row.*")
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with a 1-based ``position``."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("offset", "entry"))
        .select((col("offset") + 1).alias("position"), "entry.row.*")
    )
