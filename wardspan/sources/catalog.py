"""Publish results as persistent tables in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wardspan.sources import files


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, bucketing and sort order that let lookups skip most of a table.

    Attributes:
        partition_by: A low-cardinality column, used for partition pruning.
        bucket_by: A high-cardinality column, used for bucket pruning and shuffle-free joins.
        sort_by: The sort order within files, used to skip pages by their statistics.
        buckets: The number of buckets.
    """

    partition_by: str
    bucket_by: str
    sort_by: tuple[str, ...]
    buckets: int


def write_clustered(df: DataFrame, layout: TableLayout) -> DataFrameWriter:
    """Return a writer that applies ``layout`` to ``df`` and produces few, evenly sized files."""
    # Rebalancing colocates each bucket's rows but, unlike repartitioning, splits skewed buckets.
    bucket = pmod(F.hash(layout.bucket_by), lit(layout.buckets))
    rebalanced = df.withColumn("_bucket", bucket).hint(
        "rebalance", layout.partition_by, "_bucket"
    )
    return (
        rebalanced.drop("_bucket")
        .write.partitionBy(layout.partition_by)
        .bucketBy(layout.buckets, layout.bucket_by)
        .sortBy(*layout.sort_by)
    )


def publish_table(
    df: DataFrame,
    namespace: str | None,
    name: str,
    layout: TableLayout | None = None,
    folder: str | None = None,
    n_rows: int | None = None,
) -> DataFrame | None:
    """Overwrite the table ``namespace.name`` and return it. Do nothing without a namespace.

    The namespace is created if missing. With a metastore, files are stored in the warehouse.
    Without one, table metadata is lost when the application exits, so files go to a fixed path
    under ``folder`` (or the warehouse), where they persist until a later application overwrites them.
    Pass ``n_rows`` if the row count is known, to avoid counting ``df``.

    Raises:
        OSError: if the table's row count differs from the number written, e.g. when its directory
            isn't shared by all executors. This can't be detected from the path alone.
    """
    if not namespace:
        return None
    spark = df.sparkSession
    table = f"{namespace}.{name}"
    writer = write_clustered(df, layout) if layout else df.write
    create_sql = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)"
    sql_args = [namespace]
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        base_dir = folder or spark.conf.get("spark.sql.warehouse.dir")
        namespace_uri = files.to_absolute_uri(
            spark, files.join(base_dir, f"{namespace}.db")
        )
        create_sql = f"{create_sql} LOCATION ?"
        sql_args = [namespace, namespace_uri]
        writer = writer.options(
            path=files.join(namespace_uri, name), partitionOverwriteMode="static"
        )
    spark.sql(create_sql, sql_args)
    writer.saveAsTable(table, format="parquet", mode="overwrite")
    published = spark.table(table).select(df.columns)
    if published.count() != (df.count() if n_rows is None else n_rows):
        raise OSError(
            f"{table} doesn't hold the rows that were written: name an output folder,"
            " or set spark.sql.warehouse.dir to one, that all executors share"
        )
    return published
