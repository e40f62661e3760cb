"""Read from and write to a hospital network's relational database over JDBC."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, namespace, credentials and maximum parallel connections."""

    url: str = field(repr=False)
    namespace: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        """Load settings from environment variables to keep them out of code and arguments.

        The URL is ``OMOP_JDBC_URL``, falling back to PostgreSQL's standard ``PGHOST``, ``PGPORT``,
        ``PGDATABASE`` and ``PGSSLMODE``. Credentials come from ``PGUSER`` and ``PGPASSWORD``, the
        namespace from ``OMOP_SCHEMA`` and the connection limit from ``OMOP_JDBC_CONNECTIONS``.
        """
        get_env = environment.get
        url = get_env("OMOP_JDBC_URL")
        if not url:
            if not (get_env("PGHOST") and get_env("PGDATABASE")):
                raise ValueError("Set OMOP_JDBC_URL, or PGHOST and PGDATABASE")
            url = (
                f"jdbc:postgresql://{get_env('PGHOST')}:{get_env('PGPORT', '5432')}"
                f"/{get_env('PGDATABASE')}?sslmode={get_env('PGSSLMODE', 'require')}"
            )
        connections = int(get_env("OMOP_JDBC_CONNECTIONS", cls.connections))
        return cls(
            url,
            get_env("OMOP_SCHEMA"),
            get_env("PGUSER"),
            get_env("PGPASSWORD"),
            connections,
        )

    def qualified(self, table: str) -> str:
        """Return ``table`` qualified with the namespace, if one is set."""
        return f"{self.namespace}.{table}" if self.namespace else table

    def options(self) -> dict[str, str]:
        """Return the URL and credentials as Spark JDBC options."""
        jdbc_options = {"url": self.url, "user": self.user, "password": self.password}
        return {name: value for name, value in jdbc_options.items() if value}


def _create_reader(
    spark: SparkSession, database: Database, relation: str
) -> DataFrameReader:
    return spark.read.format("jdbc").options(
        **database.options(),
        dbtable=relation,
        preferTimestampNTZ=True,
        fetchsize=_FETCH_SIZE,
    )


def scan_jdbc(
    spark: SparkSession,
    database: Database,
    table: str | None = None,
    query: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Read a ``table`` in the database's namespace or a ``query`` result, lowercasing column names.

    ``split_by`` is an integer column used to range-partition the read. Prefer a row id to a person
    id, since one person's rows can't be split across partitions. Spark pushes down filters and
    projections, and each task closes its connection even on failure.
    """
    if (table is None) == (query is None):
        raise ValueError("Give either a table or a query")
    relation = database.qualified(table) if table else f"({query}) result_rows"
    schema = _create_reader(spark, database, relation).load().schema
    ntz_cols = {
        column.name for column in schema if column.dataType == TimestampNTZType()
    }
    # JDBC returns timestamps as instants in the JVM time zone; read them as text to avoid shifts.
    projection = ", ".join(
        (
            f'CAST("{name}" AS VARCHAR(40)) AS "{name}"'
            if name in ntz_cols
            else f'"{name}"'
        )
        for name in schema.names
    )
    reader = _create_reader(
        spark, database, f"(SELECT {projection} FROM {relation}) source_rows"
    )
    if split_by and database.connections > 1:
        bounds_sql = f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {relation}) id_range"
        lower_bound, upper_bound = (
            _create_reader(spark, database, bounds_sql).load().first()
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=next(
                    name for name in schema.names if name.lower() == split_by
                ),
                lowerBound=int(lower_bound),
                upperBound=int(upper_bound),
                numPartitions=database.connections,
            )
    columns = (
        col(n).cast("timestamp_ntz") if n in ntz_cols else col(n) for n in schema.names
    )
    return reader.load().select(*columns).toDF(*(name.lower() for name in schema.names))


@contextmanager
def connect(spark: SparkSession, database: Database) -> Iterator:
    """Yield a raw JDBC connection for statements Spark has no API for, and close it on exit."""
    manager = spark._jvm.java.sql.DriverManager
    with closing(
        manager.getConnection(database.url, database.user, database.password)
    ) as conn:
        yield conn


def _get_identifier_normalizer(conn) -> Callable[[str], str]:
    """Return the case-folding function that the database applies to unquoted identifiers."""
    return str.upper if conn.getMetaData().storesUpperCaseIdentifiers() else str.lower


def table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    """Return whether the named table or view exists in the database's namespace."""
    with connect(spark, database) as conn:
        normalize = _get_identifier_normalizer(conn)
        namespace = (
            normalize(database.namespace) if database.namespace else conn.getSchema()
        )
        return (
            conn.getMetaData().getTables(None, namespace, normalize(table), None).next()
        )


def write_jdbc(
    df: DataFrame, database: Database, table: str, indexes: Iterable[Sequence[str]] = ()
) -> None:
    """Overwrite ``table``, creating its namespace if needed, and index the given column lists.

    Raises:
        OSError: if the table's row count doesn't match ``df``. A task lost just after committing
            inserts duplicates when retried; rerun the write to fix this.
    """
    target = database.qualified(table)
    namespace = database.namespace
    with connect(df.sparkSession, database) as conn:
        normalize = _get_identifier_normalizer(conn)
        execute = conn.createStatement().execute
        if (
            namespace
            and not conn.getMetaData().getSchemas(None, normalize(namespace)).next()
        ):
            execute(f"CREATE SCHEMA {namespace}")
        # Spark quotes column names, so normalize their case to keep unquoted queries working.
        writer = (
            df.toDF(*map(normalize, df.columns)).write.format("jdbc").mode("overwrite")
        )
        writer.options(**database.options()).save(
            dbtable=target, numPartitions=database.connections, batchsize=_FETCH_SIZE
        )
        count_sql = f"(SELECT COUNT(*) AS n FROM {target}) tally"
        if (
            _create_reader(df.sparkSession, database, count_sql).load().first()[0]
            != df.count()
        ):
            raise OSError(f"{target} doesn't hold exactly the rows that were sent")
        for columns in indexes:
            execute(
                f"CREATE INDEX {table}_by_{columns[0]} ON {target} ({', '.join(columns)})"
            )
