"""Test that intermediate tables are written to the shared directory and cleaned up after use."""

from collections.abc import Callable
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error

from wardspan import Study
from wardspan.operators.graphs import connected_components
from wardspan.session import run_concurrently
from wardspan.sources import files, scratch
from wardspan.sources.scratch import materialize, delete_materialized, scratch_scope


@pytest.fixture
def stored(spark) -> Callable[[], set[str]]:
    """Return a function that lists the scratch directories added by the test."""
    pattern = files.join(scratch.get_shared_directory(spark), "*", "*")
    existing_paths = set(files.glob(spark, pattern))
    return lambda: set(files.glob(spark, pattern)) - existing_paths


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(3), "three_numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert spark.table("three_numbers").count() == 3


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_directory(SimpleNamespace(conf={}, sparkContext=context))


def test_working_copy_is_cleaned_up_on_exit(spark, stored):
    with scratch.working_copy(spark.range(3)) as df:
        assert df.count() == 3 and stored()
    assert not df.storageLevel.useMemory and not stored()


def test_repeated_replacement_retains_only_one_table(spark, stored):
    df = spark.range(5, numPartitions=1)
    for _ in range(20):
        df = materialize(df.withColumn("id", col("id") + 1), replacing=df)
        assert len(stored()) == 1
    assert sorted(row.id for row in df.collect()) == [20, 21, 22, 23, 24]


def test_failed_replacement_keeps_original_and_removes_partial_output(spark, stored):
    df = materialize(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        materialize(df.filter(raise_error(lit("lost")).isNull()), replacing=df)
    assert df.count() == 3 and len(stored()) == 1


def test_delete_materialized_ignores_external_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    scratch_df = materialize(spark.range(2))
    delete_materialized(
        input_df, scratch_df.select("id"), spark.read.parquet(*scratch_df.inputFiles())
    )
    assert (input_df.count(), scratch_df.count()) == (3, 2)
    delete_materialized(scratch_df, scratch_df)
    assert not files.exists(spark, scratch_df.inputFiles()[0])


def test_scope_deletes_tables_materialized_within_it_on_any_thread(spark):
    existing_files = materialize(spark.range(1)).inputFiles()
    with scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()
        )
    assert files.exists(spark, existing_files[0]) and not files.exists(
        spark, scoped_files[0]
    )


def test_retained_table_moves_to_outer_scope_and_view_outlives_both_scopes(
    spark, stored
):
    with pytest.raises(KeyError), scratch_scope():
        with scratch_scope() as inner_scope:
            retained_df = inner_scope.keep(materialize(materialize(spark.range(4))))
            materialize(retained_df, "four_numbers")
        assert retained_df.count() == 4 and len(stored()) == 2
        raise KeyError
    assert spark.table("four_numbers").count() == 4 and len(stored()) == 1


def test_connected_components_stores_at_most_two_iterations_at_once(
    spark, stored, monkeypatch
):
    original_write = DataFrameWriter.parquet
    table_counts = []

    def write_and_count(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        table_counts.append(len(stored()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    edges = spark.range(1, 200, numPartitions=1).selectExpr(
        "id AS node", "id - 1 AS parent"
    )
    assert connected_components(edges).groupBy("component").count().collect() == [
        (0, 199)
    ]
    assert len(table_counts) > 7 and max(table_counts) == 2


def test_study_cleans_up_all_but_its_two_concept_sets(
    spark, small_source, stored, tmp_path
):
    assert Study(spark, small_source, output=str(tmp_path)).run().count() == 5
    assert len(stored()) == 2 and not any("/table-" in path for path in stored())
