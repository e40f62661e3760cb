"""A persisted chain table that is refreshed incrementally as its inputs change."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.operators.frames import distinct_keys
from wardspan.sources import files
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import CHAIN_MARKER_SCHEMA
from wardspan.sources.scratch import materialize
from wardspan.sources.tables import ClinicalTables
from wardspan.stays.chaining import CHAIN_KEY, chain_visits, eligible_visits
from wardspan.stays.markers import with_chain_markers, with_icu_flags
from wardspan.stays.monitoring import COUNT_COLUMNS
from wardspan.updates.charting_log import ChartingLog


class _BaseChainStore:
    """An updatable chain table that also stores each chain's ``n_visits``.

    Refreshes are idempotent because they write recomputed rows rather than incrementing values.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig = PROTOCOL_CONFIG
    ):
        schema = {**CHAIN_MARKER_SCHEMA, "n_visits": "bigint"}
        self._table = KeyedTable(
            spark, files.join(folder, "chains"), schema, [CHAIN_KEY]
        )
        self._config = config

    def current(self) -> DataFrame:
        """Return the latest version of the table."""
        return self._table.read()

    def first(self) -> DataFrame:
        """Return the initial version of the table, before any refresh."""
        return self._table.read(as_of=0)

    def build(self, tables: ClinicalTables) -> None:
        """Write the chains for all patients, unless the table is already initialized."""
        if self._table.latest_version() is None:
            self._table.overwrite(self._marked(tables))

    def _marked(self, tables: ClinicalTables, **options) -> DataFrame:
        chains = chain_visits(eligible_visits(tables, self._config), self._config)
        return with_chain_markers(chains, tables, self._config, **options)


class ChainStore(_BaseChainStore):
    """A chain table that is refreshed when visits change."""

    def refresh_patients(self, patients: DataFrame, tables: ClinicalTables) -> None:
        """Recompute chains and markers for ``patients`` and delete their obsolete chains."""
        stale_chains = self.current().join(patients, "person_id", "left_semi")
        self._table.upsert(self._marked(tables.for_patients(patients)), stale_chains)


class MarkerStore(_BaseChainStore):
    """A table of fixed chains whose markers are updated with each batch of events.

    Digests of all earlier events are stored alongside it, so only the new events need to be read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig = PROTOCOL_CONFIG
    ):
        super().__init__(spark, folder, config)
        self._log = ChartingLog(spark, files.join(folder, "digests"))

    def deliver(self, events: DataFrame, batch_id: int) -> None:
        """Update counts for the chains containing the charted ``events``. Batch IDs start at 1."""
        new_events = materialize(events)
        patients = distinct_keys(new_events, ["person_id"])
        chains = materialize(
            self.first().drop(*COUNT_COLUMNS).join(patients, "person_id", "left_semi")
        )
        updated_chains = self._log.recount(chains, new_events, self._config, batch_id)
        self._table.upsert(
            with_icu_flags(updated_chains, self._config), version=batch_id
        )

    def _marked(self, tables: ClinicalTables) -> DataFrame:
        return super()._marked(
            tables, count=partial(self._log.recount, batch_id=0, how="left")
        )


def with_change_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the chains in ``after`` with a ``row_state`` of ``new``, ``changed`` or ``same``."""
    row = struct(*CHAIN_MARKER_SCHEMA)
    row_state = (
        when(col("before").isNull(), "new")
        .when(col("before") == row, "same")
        .otherwise("changed")
    )
    return after.join(
        before.select(CHAIN_KEY, row.alias("before")), CHAIN_KEY, "left"
    ).select(*CHAIN_MARKER_SCHEMA, row_state.alias("row_state"))


def diff_measurement_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after counts and ICU flags for chains whose measurement count changed."""
    columns_by_prefix = {
        "measurements": "num_measurements",
        "types": "num_measurement_types",
        "minutes": "distinct_minute_events",
        "icu": "icu_level_care",
    }
    select_exprs = [
        f"{side}.{column} AS {prefix}_{side}"
        for prefix, column in columns_by_prefix.items()
        for side in ("before", "after")
    ]
    return (
        before.alias("before")
        .join(after.alias("after"), CHAIN_KEY)
        .selectExpr(CHAIN_KEY, *select_exprs)
        .filter("measurements_before != measurements_after")
    )
