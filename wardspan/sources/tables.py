"""Read clinical input tables from Parquet, the Spark catalog or a JDBC database."""

import copy
import os
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardspan.functions.numbers import nan_to_null
from wardspan.sources import files
from wardspan.sources.jdbc import Database, table_exists, scan_jdbc
from wardspan.sources.schemas import (
    INPUT_SCHEMAS,
    Columns,
    conform_to_schema,
    to_ddl,
    build_sentinel_schema,
    get_parquet_read_types,
)


@dataclass(frozen=True)
class Namespace:
    """A namespace in Spark's catalog."""

    name: str


# A path source is a directory with one Parquet file or directory per table: ``<table>.parquet``.
Source = str | os.PathLike | Namespace | Database


class ClinicalTables:
    """Typed access to the input tables of one source.

    Only the columns that a job requests must exist, so a standard OMOP database supports every
    job that doesn't use this network's schema extensions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        """Read from ``source``, with ``frames`` overriding individual tables by name."""
        self.spark = spark
        self.source = source
        self._frames = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}
        self._patients: DataFrame | None = None

    def replacing(self, **frames: DataFrame) -> "ClinicalTables":
        """Return a copy with the named tables overridden by batch or streaming DataFrames."""
        updated = copy.copy(self)
        updated._frames = {**self._frames, **frames}
        return updated

    def for_patients(self, patients: DataFrame) -> "ClinicalTables":
        """Return a copy filtered to ``patients``, a materialized DataFrame of person IDs."""
        filtered = copy.copy(self)
        filtered._patients = patients
        return filtered

    def read(self, name: str, *columns: str, keep_nan: bool = False) -> DataFrame:
        """Read the given columns, or all declared ones, converting NaN to null unless ``keep_nan``.

        Raises:
            SchemaError: if a column is missing or has an incompatible type.
        """
        declared_types = {
            column: INPUT_SCHEMAS[name][column]
            for column in columns or INPUT_SCHEMAS[name]
        }
        df = conform_to_schema(self._scan(name, declared_types), declared_types, name)
        if self._patients is not None and "person_id" in declared_types:
            df = df.join(self._patients, "person_id", "left_semi").select(
                *declared_types
            )
        double_columns = [
            column for column, dtype in declared_types.items() if dtype == "double"
        ]
        if keep_nan or not double_columns:
            return df
        return df.withColumns(
            {column: nan_to_null(col(column)) for column in double_columns}
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source or the overrides."""
        if name in self._frames or self.source is None:
            return name in self._frames
        if isinstance(self.source, Database):
            return table_exists(self.spark, self.source, name)
        if isinstance(self.source, Namespace):
            return self.spark.catalog.tableExists(f"{self.source.name}.{name}")
        return files.exists(self.spark, self.path(name))

    def path(self, name: str) -> str | None:
        """Return the table's Parquet path, or None if it isn't read from a path source."""
        if name in self._frames or not isinstance(self.source, (str, os.PathLike)):
            return None
        return files.join(self.source, f"{name}.parquet")

    def identity(self, name: str) -> DataFrame:
        """Return rows for change detection: the table's file listing, or else its full contents."""
        if path := self.path(name):
            return files.listing(self.spark, [path])
        df = self._scan(name, {})
        if name not in self._frames and (paths := df.inputFiles()):
            directories = {unquote(path.rpartition("/")[0]) for path in paths}
            return files.listing(self.spark, sorted(directories))
        return df.selectExpr("CAST(struct(*) AS string) AS content")

    def _scan(self, name: str, declared_types: Columns) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in self._opened:
            self._opened[name] = self._open(name)
        if path := self.path(name):
            # The Parquet reader fills missing columns with nulls, so validate one file's schema
            # now and the directory's other files as they are read.
            read_types = get_parquet_read_types(
                self._opened[name].schema, declared_types, name
            )
            schema = (
                build_sentinel_schema(read_types)
                if files.is_folder(self.spark, path)
                else to_ddl(read_types)
            )
            return self.spark.read.schema(schema).parquet(path)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if self.source is None:
            raise KeyError(f"No table {name} was given")
        if isinstance(self.source, Database):
            partition_column = next(
                column
                for column, dtype in INPUT_SCHEMAS[name].items()
                if dtype == "bigint"
            )
            return scan_jdbc(
                self.spark, self.source, table=name, split_by=partition_column
            )
        if isinstance(self.source, Namespace):
            return self.spark.table(f"{self.source.name}.{name}")
        if files.is_unfinished(self.spark, self.source):
            raise FileNotFoundError(
                f"The tables in {self.source} were never completely written"
            )
        return self.spark.read.parquet(self.path(name))


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one input table with all its declared columns."""
    return ClinicalTables(spark, source).read(name)
