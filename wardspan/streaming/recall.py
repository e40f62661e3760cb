"""Look up the full history of a micro-batch's keys, for computations with no time bound.

A batch's patients are spread across any stored table, so reading their history from files requires
nearly a full scan. Spark's state store supports direct lookups by key. Per-key state must stay
small, though, so the few hot keys, such as a placeholder patient, are read from a log instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from wardspan.operators.frames import union_by_name
from wardspan.sources.batch_log import BatchLog, shard_id
from wardspan.sources.scratch import materialize

# Keys with more rows than this are read from the batch log instead of the state store.
STATE_ROWS = 1000
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class KeyedHistoryStream:
    """A stream of ``rows`` that gives each micro-batch access to the full history of its ``keys``.

    Attributes:
        feed: The stream to run in update mode. Pass each of its micro-batches to ``history``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], path: str):
        self._keys, self._schema = list(keys), rows.schema
        self._details = rows.drop(*keys).schema
        self._log = BatchLog(rows.sparkSession, path)
        payload_json = to_json(
            struct(*self._details.names), _MICROSECOND_TIMESTAMP_OPTIONS
        )
        # Unlike a list, this sketch has a bounded size. Its count error is at most
        # 2 * rows / tracked items, which is below one up to STATE_ROWS rows, so counts are exact.
        payload_counts = call_function(
            "approx_top_k", payload_json, lit(STATE_ROWS), lit(3 * STATE_ROWS)
        )
        exact_counts = when(count("*") <= STATE_ROWS, payload_counts)
        states = rows.groupBy(*keys).agg(
            struct(exact_counts.alias("rows")).alias("_state")
        )
        self.feed = union_by_name([rows, states])

    def history(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log a micro-batch of ``feed`` and return its rows plus all earlier rows for its keys."""
        materialized_batch = materialize(batch)
        shard = shard_id(struct(*self._keys))
        self._log.append(
            materialized_batch.filter(isnull("_state")).drop("_state"), shard, batch_id
        )
        states = materialized_batch.filter(isnotnull("_state")).select(
            *self._keys, "_state.rows"
        )
        payload = from_json("item", self._details, _MICROSECOND_TIMESTAMP_OPTIONS)
        rows_from_state = states.select(*self._keys, inline("rows")).select(
            *self._keys, inline(array_repeat(payload, col("count").cast("int")))
        )
        hot_keys = states.filter(isnull("rows")).withColumn("shard", shard)
        rows_from_log = self._log.read_near(hot_keys, self._schema).join(
            hot_keys, self._keys, "left_semi"
        )
        return union_by_name([rows_from_state, rows_from_log])
