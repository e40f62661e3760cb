"""Time-partitioned index of stays, so each micro-batch reads only the stays around its own dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, pmod, sequence
from pyspark.sql.types import StructType

from wardspan.functions.times import DAY, time_bucket
from wardspan.operators.frames import distinct_keys
from wardspan.sources.batch_log import PERIODS, BatchLog, shard_id
from wardspan.sources.schemas import CHAIN_SCHEMA, to_ddl
from wardspan.sources.scratch import materialize, scratch_scope

WEEK = 7 * DAY
_CALENDAR_KEYS = ["person_id", "week"]


class ChainCalendar:
    """An index that stores a copy of each chain for every week it overlaps.

    Week numbers wrap around, so a chain that was never closed has at most ``PERIODS`` copies.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path)
        self._shard = shard_id("person_id", col("week"))

    def is_filled(self) -> bool:
        """Return whether this or an earlier run has populated the index."""
        return len(self._log) > 0

    def fill(self, chains: DataFrame) -> None:
        """Populate the index with the output of ``chain_visits``, unless it is already populated."""
        first_week, last_week = (
            time_bucket(bound, WEEK) for bound in ("chain_start", "chain_end")
        )
        weeks = explode(
            sequence(first_week, least(last_week, first_week + PERIODS - 1))
        )
        entries = chains.filter("chain_start < chain_end").withColumn("week", weeks)
        with scratch_scope():
            self._log.append(
                entries.withColumn("week", pmod("week", PERIODS)), self._shard, 0
            )

    def around(self, events: DataFrame, time_col: str) -> DataFrame:
        """Materialize and return the chains that match any of ``events`` on patient and week."""
        bucketed_events = events.withColumn(
            "week", pmod(time_bucket(time_col, WEEK), PERIODS)
        )
        lookup_keys = materialize(
            distinct_keys(bucketed_events, _CALENDAR_KEYS)
            .dropna()
            .withColumn("shard", self._shard)
        )
        candidates = self._log.read_near(
            lookup_keys, StructType.fromDDL(to_ddl({**CHAIN_SCHEMA, "week": "bigint"}))
        )
        return materialize(
            distinct_keys(
                candidates.join(lookup_keys, _CALENDAR_KEYS, "left_semi"),
                list(CHAIN_SCHEMA),
            )
        )
