"""Tests for batch logs and keyed tables: correctness and read/write amplification as they grow."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import assert_same_rows, collect_rows
from wardspan.operators.frames import small_frame
from wardspan.sources import batch_log, files, tiers
from wardspan.sources.keyed_table import KeyedTable
from wardspan.sources.schemas import to_ddl


def test_write_amplification_and_folder_count_grow_logarithmically(spark, tmp_path):
    store = tiers.TieredStore(spark, str(tmp_path))
    bytes_written = 0
    max_folders = 0

    def write_run(first: int, end: int) -> int:
        folder = store.claim(first, end)
        Path(folder, "rows").write_bytes(bytes(end - first))
        files.mark_complete(spark, folder)
        return end - first

    for batch_id in range(64):
        bytes_written += write_run(batch_id, batch_id + 1)
        if runs_to_compact := store.due():
            bytes_written += write_run(
                runs_to_compact[0].first, runs_to_compact[-1].end
            )
            store.remove_superseded()
        max_folders = max(max_folders, len(list(tmp_path.iterdir())))
    assert bytes_written <= 4 * 64 and max_folders == 9
    assert [run[:2] for run in store.live()] == [(0, 64)]


def test_single_patient_lookup_prunes_most_log_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "ROWS_PER_FILE", 50)
    monkeypatch.setattr(tiers, "FAN_IN", 2)
    log = batch_log.BatchLog(spark, str(tmp_path))
    shard = batch_log.shard_id("id")
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        log.append(spark.range(500), shard, batch_id)
    appended_df = log.append(spark.range(7, 8), shard, 6)
    history_df = log.read_near(appended_df, appended_df.schema)
    assert_same_rows(
        collect_rows(history_df.filter("id = 7").select("batch")), zip(range(7))
    )
    folders = set(tmp_path.iterdir())
    assert len(folders) <= 3
    assert (
        len(history_df.inputFiles()) <= 5
        and len(list(tmp_path.glob("*/*.parquet"))) > 60
    )
    with pytest.raises(ValueError, match="expects batch 7"):
        log.append(spark.range(1), shard, 8)

    reopened_log = batch_log.BatchLog(spark, str(tmp_path))
    appended_df = reopened_log.append(spark.range(500), shard, 7)
    assert reopened_log.read_near(appended_df, appended_df.schema).count() == 3501
    assert (
        set(tmp_path.iterdir()) > folders
        and len(set(tmp_path.iterdir()) - folders) == 1
    )


def test_keyed_table_deletes_old_versions_when_history_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiers, "FAN_IN", 1)
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint"}, ["id"], keep_history=False
    )
    for version in range(4):
        table.upsert(spark.range(version, version + 1), version=version)
    assert table.read().count() == 4
    versions = sorted(
        tuple(map(int, folder.name.split("-"))) for folder in tmp_path.iterdir()
    )
    assert versions == [(0, 3), (0, 4), (3, 4)]


def test_keyed_table_upserts_and_deletes_without_rewriting_large_base(spark, tmp_path):
    schema = {"key": "int", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    updates = [
        ([(1, 1), (1, 2), (2, 3), *((key, key**2) for key in range(10, 10_000))], []),
        ([(1, 4), (3, 5)], [1]),
        ([], [2, 9, 10]),
        ([(2, 6), (2, 6)], [3]),
        ([(3, 7)], [1]),
        ([(11, 0)], [12]),
        ([(12, 0)], []),
    ]
    assert collect_rows(table.read()) == []
    snapshots = [[]]
    for rows, deleted_keys in updates:
        deletes_df = small_frame(spark, [(key,) for key in deleted_keys], "key int")
        table.upsert(small_frame(spark, rows, to_ddl(schema)).coalesce(1), deletes_df)
        affected_keys = {*deleted_keys, *(key for key, _ in rows)}
        snapshots.append(
            [row for row in snapshots[-1] if row[0] not in affected_keys] + rows
        )
    for version, snapshot in enumerate(snapshots[1:]):
        assert_same_rows(collect_rows(table.read(as_of=version)), snapshot)
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 4
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet"))
        < 10_100
    )

    table.compact()
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 1
    assert_same_rows(collect_rows(table.read()), snapshots[-1])


def test_keyed_table_ignores_failed_and_replayed_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(spark.range(2), version=0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).filter(raise_error(lit("lost")).isNull()), version=1
        )
    table.upsert(spark.range(5), version=0)
    assert table.read().count() == 2
    table.upsert(spark.range(3), version=1)
    assert table.read().count() == 3
