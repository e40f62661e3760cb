"""Incrementally update visit chains as visits arrive."""

from pyspark.sql import DataFrame

from wardspan.config import PROTOCOL_CONFIG, StudyConfig
from wardspan.sources import files
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import CHAIN_SCHEMA
from wardspan.stays.chaining import PATIENT_SITE_KEYS, VISIT_TIME_COLUMNS, chain_visits
from wardspan.streaming.job import StreamJob
from wardspan.streaming.recall import KeyedHistoryStream


def create_visit_chaining_job(
    eligible_visits: DataFrame, folder: str, config: StudyConfig = PROTOCOL_CONFIG
) -> StreamJob:
    """Create a job that maintains the chain table from a stream of ``eligible_visits``.

    A late visit can extend, merge, split or renumber any of the patient's chains at that site, so
    they are all recomputed and replaced together. This also removes superseded chains.
    """
    spark = eligible_visits.sparkSession
    keys = PATIENT_SITE_KEYS
    table = KeyedTable(
        spark, files.join(folder, "current"), CHAIN_SCHEMA, keys, keep_history=False
    )
    visits = KeyedHistoryStream(
        eligible_visits.select(*keys, *VISIT_TIME_COLUMNS),
        keys,
        files.join(folder, "evidence"),
    )

    def upsert_chains(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            chain_visits(visits.history(batch, batch_id), config), version=batch_id
        )

    return StreamJob(visits.feed, upsert_chains, folder, table.read)
