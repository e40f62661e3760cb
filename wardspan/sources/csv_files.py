"""Lossless CSV I/O that preserves large ids, microseconds and full-precision numbers."""

from pyspark.sql import DataFrame, SparkSession

from wardspan.sources import files
from wardspan.sources.schemas import Columns, SchemaError, to_ddl

_CSV_OPTIONS = {"header": True, "nullValue": "NA", "escape": '"'}
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Other tools omit fractional seconds and add a UTC suffix.
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers and ``NA`` for null, overwriting previous output.

    Raises:
        FileExistsError: if overwriting would delete files that Spark didn't write.
    """
    for existing_path in files.glob(df.sparkSession, files.join(path, "[^_.]*")):
        if not existing_path.rpartition("/")[2].startswith("part-"):
            raise FileExistsError(f"Won't replace {path}, which holds {existing_path}")
    df.write.option("timestampNTZFormat", _WRITE_TIMESTAMP_FORMAT).csv(
        path, mode="overwrite", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed value fails the job."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(
            timestampNTZFormat=_READ_TIMESTAMP_FORMAT,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path, **_CSV_OPTIONS)
    )


def read_external_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read an external file or directory like ``read_csv``, allowing reordered or extra columns.

    Raises:
        FileNotFoundError: if ``path`` doesn't exist.
        SchemaError: if the header is missing a declared column.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}")
    header = spark.read.csv(path, **_CSV_OPTIONS).columns
    if missing := [name for name in columns if name not in header]:
        raise SchemaError(f"{path} has no column {', '.join(missing)}")
    file_schema = {f"`{name}`": columns.get(name, "string") for name in header}
    return read_csv(spark, path, file_schema).select(*columns)
