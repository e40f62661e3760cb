"""A persisted copy of the visit table into which site corrections are merged."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from wardspan.operators.frames import union_by_name
from wardspan.sources import files
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import INPUT_SCHEMAS
from wardspan.sources.scratch import materialize

VISIT_KEY = "visit_occurrence_id"
_CORRECTION_SCHEMA = INPUT_SCHEMAS["visit_correction"]
_CORRECTION_ORDER_COLUMNS = ("corrected_datetime", "correction_id")
_VALID_CORRECTION_PREDICATE = f"""
    ({VISIT_KEY} IS NOT NULL AND corrected_datetime IS NOT NULL
     AND (change_type = 'delete' OR change_type = 'upsert' AND person_id IS NOT NULL)) IS TRUE
"""


class PendingCorrections(NamedTuple):
    """A batch of corrections that has been staged but not yet committed.

    Attributes:
        changes: The row to upsert for each changed visit, with its ``former_person_id``.
        unusable: Invalid corrections to quarantine.
    """

    changes: DataFrame
    unusable: DataFrame

    def affected_patients(self) -> DataFrame:
        """Return the distinct new and former patient IDs of the changed visits."""
        person_ids = explode(array("person_id", "former_person_id")).alias("person_id")
        return self.changes.select(person_ids).dropna().distinct()


class VisitStore:
    """The extract's visits with all committed corrections applied.

    Each row records the last correction applied to it, and deleted visits are kept as tombstones.
    This allows duplicate or superseded corrections to be detected in any batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {**_CORRECTION_SCHEMA, "in_extract": "boolean"}
        self._table = KeyedTable(
            spark, files.join(folder, "visits"), schema, [VISIT_KEY]
        )
        self.quarantine = KeyedTable(
            spark,
            files.join(folder, "unusable_corrections"),
            _CORRECTION_SCHEMA,
            ["correction_id"],
        )

    def load_extract(self, visits: DataFrame) -> None:
        """Load the extract's ``visits``, unless the table is already initialized."""
        if self._table.latest_version() is None:
            null_correction_columns = {
                name: lit(None).cast(_CORRECTION_SCHEMA[name])
                for name in ("change_type", *_CORRECTION_ORDER_COLUMNS)
            }
            self._table.overwrite(
                visits.withColumns({**null_correction_columns, "in_extract": lit(True)})
            )

    def prepare(self, corrections: DataFrame) -> PendingCorrections:
        """Stage each visit's latest valid correction, if it is newer than the stored row."""
        latest_corrections = (
            corrections.filter(_VALID_CORRECTION_PREDICATE)
            .groupBy(VISIT_KEY)
            .agg(
                max_by(
                    struct(*_CORRECTION_SCHEMA), struct(*_CORRECTION_ORDER_COLUMNS)
                ).alias("winner")
            )
            .select("winner.*")
        )
        stored_visits = self._table.read().select(
            VISIT_KEY,
            "in_extract",
            col("person_id").alias("former_person_id"),
            struct(*_CORRECTION_ORDER_COLUMNS).alias("applied"),
        )
        changes = (
            latest_corrections.join(stored_visits, VISIT_KEY, "left")
            .filter(
                col("applied").isNull()
                | (struct(*_CORRECTION_ORDER_COLUMNS) > col("applied"))
            )
            .fillna({"in_extract": False})
        )
        invalid_corrections = corrections.filter(
            f"NOT {_VALID_CORRECTION_PREDICATE}"
        ).distinct()
        return PendingCorrections(materialize(changes), invalid_corrections)

    def commit(self, pending: PendingCorrections) -> None:
        """Quarantine the invalid corrections and upsert the staged changes."""
        self.quarantine.upsert(pending.unusable)
        self._table.upsert(pending.changes)

    def visits(self, pending: PendingCorrections | None = None) -> DataFrame:
        """Return the current visits with their ``origin``, previewing any ``pending`` changes."""
        rows = self._table.read()
        if pending is not None:
            rows = union_by_name(
                [rows.join(pending.changes, VISIT_KEY, "left_anti"), pending.changes]
            )
        origin = (
            when(col("change_type").isNull(), "kept")
            .when(col("in_extract"), "replaced")
            .otherwise("inserted")
        )
        return rows.filter(~col("change_type").eqNullSafe("delete")).select(
            *INPUT_SCHEMAS["visit_occurrence"], origin.alias("origin")
        )
