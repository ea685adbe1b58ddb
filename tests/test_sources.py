"""Tests for raw table readers, scratch folders and stored tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from askmart.metrics.jobs import outcomes_by_edit_status
from askmart.sources.files import (
    CHECKPOINT_SETTING,
    Storage,
    iterate,
    materialize,
    materialized,
    create_scratch_folder,
)
from askmart.sources.partitions import PERIOD, PERIOD_SETTING, Partitioning
from askmart.sources.readers import read_source
from askmart.sources.tables import StoredTable
from tests.support import (
    JobInterrupted,
    collect_column_by_key,
    list_parquet_files,
    session_settings,
    interrupt_after,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), ["k"], Partitioning(PERIOD, "day")
    )


@pytest.fixture
def pairs(spark):
    """Return a factory for key-value DataFrames whose `day` column falls in year 2000 + `v`."""
    query = "SELECT *, make_date(2000 + int(v), 2, 3) AS day FROM VALUES {} AS t (k, v)"
    return lambda values: spark.sql(query.format(values))


def reopen_table(table):
    return StoredTable(table.spark, table.path, table.key, table.partitioning)


def read_and_verify_rows(table):
    """Return the table's values by key, verified against a direct Spark read and PyArrow's row count."""
    rows = collect_column_by_key(table.read(), "k", "v")
    assert collect_column_by_key(table.spark.read.parquet(table.path), "k", "v") == rows
    assert pq.read_table(table.path).num_rows == len(rows)
    return rows


def test_catalog_table_is_cast_to_declared_schema(spark, empty_dir):
    spark.sql(
        "SELECT 'extra' AS note, '7' AS user_id, 1 AS id, DATE '2020-01-01' AS date"
    ).createOrReplaceGlobalTempView("user_badges")
    badges_df = read_source(spark, "user_badges", "catalog:global_temp")
    assert badges_df.dtypes == read_source(spark, "user_badges", empty_dir).dtypes
    assert collect_column_by_key(badges_df, "id", "user_id") == {1: 7}


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    retained_file = get_first_input_file(materialize(spark.range(5)))
    with materialized(spark.range(3)) as df:
        temp_file = get_first_input_file(df)
        assert df.count() == 3
    assert all(
        file.is_relative_to(urlparse(checkpoint_dir).path)
        for file in (retained_file, temp_file)
    )
    assert retained_file.exists() and not temp_file.exists()


def test_cluster_does_not_fall_back_to_local_scratch_folder():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)


def test_iterate_keeps_only_final_iteration_files(spark):
    iteration_inputs = []

    def increment_id(df):
        iteration_inputs.append(df)
        return df.selectExpr("id + 1 AS id")

    result_df = iterate(spark.range(1), increment_id, 4)
    files = [
        Path(urlparse(file).path) for df in iteration_inputs for file in df.inputFiles()
    ]
    assert (
        result_df.first().id == 4 and files and not any(file.exists() for file in files)
    )


def test_read_only_query_creates_no_temp_folder(spark, small_dir):
    with interrupt_after(Storage, "make_temporary", after=0):
        assert outcomes_by_edit_status(spark, small_dir).count() == 2


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_overwrites_existing_keys_and_reinserts_deleted_keys(table, pairs):
    delete_condition = col("v") < 0
    table.merge(pairs("(1, 1), (2, 2), (3, 3), (9, -1)"), deleted=delete_condition)
    table.merge(pairs("(1, 10), (2, -1), (3, -1)"), deleted=delete_condition)
    assert read_and_verify_rows(table) == {1: 10}
    table.merge(pairs("(1, 100), (3, NULL), (NULL, 0)"))
    assert read_and_verify_rows(table) == {1: 100, 3: None, None: 0}


def test_merge_rewrites_only_affected_partitions(table, pairs):
    table.replace(pairs("(1, 1), (2, 1), (3, 2), (4, 3)"))
    original_files = list_parquet_files(table.path)
    table.merge(pairs("(1, 2)"))
    assert read_and_verify_rows(table) == {1: 2, 2: 1, 3: 2, 4: 3}
    assert {
        file.parent.name for file in original_files & list_parquet_files(table.path)
    } == {"period=2003"}


def test_table_keeps_original_partition_granularity(spark, table, pairs):
    with session_settings(spark, {PERIOD_SETTING: "day"}):
        table.replace(pairs("(1, 1)").limit(0))
    assert read_and_verify_rows(table) == {}
    table.merge(pairs("(1, 1)"))
    assert Path(table.path, "period=20010203").is_dir()


def test_add_is_idempotent_per_label(spark, table, pairs):
    totals = StoredTable(spark, table.path, ["k"])
    for label in ("monday", "monday", "tuesday", "tuesday"):
        totals.add(pairs("(1, 5L)").drop("day"), label)
    assert (read_and_verify_rows(totals), totals.state().label) == ({1: 10}, "tuesday")


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs("(1, 1)"))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            pairs("(2, 2)").withColumn("v", raise_error("on purpose").cast("int"))
        )
    assert read_and_verify_rows(table) == {1: 1}
    table.merge(pairs("(2, 2)"))
    assert read_and_verify_rows(reopen_table(table)) == {1: 1, 2: 2}


@pytest.mark.parametrize(
    ("write", "renames"), [("merge", 7), ("replace", 4), ("append", 5)]
)
def test_crash_after_any_rename_does_not_lose_or_duplicate_rows(
    spark, tmp_path, pairs, write, renames
):
    key_cols = [] if write == "append" else ["k"]
    expected = {3: 1, 4: 2}
    expected |= {} if write == "replace" else {1: 1, 2: 2}
    for completed_renames in range(1, renames + 1):
        table = StoredTable(
            spark,
            f"{tmp_path}/{completed_renames}",
            key_cols,
            Partitioning(PERIOD, "day"),
        )
        table.replace(pairs("(1, 1), (2, 2)"))
        with interrupt_after(Storage, "move", after=completed_renames), pytest.raises(
            JobInterrupted
        ):
            getattr(table, write)(pairs("(3, 1), (4, 2)"), "load")
        assert collect_column_by_key(reopen_table(table).read(), "k", "v") == expected
        reopen_table(table).finish_publishing()
        assert sorted(pq.read_table(table.path)["k"].to_pylist()) == sorted(expected)
        assert table.state().label == "load"


def test_run_deletes_own_superseded_files_and_archives_those_of_other_runs(
    table, pairs
):
    for value in range(3):
        table.merge(pairs(f"(1, {value})"))
    assert table.superseded_folders() == []

    first_run_files = {file.name for file in list_parquet_files(table.path)}
    reopened_table = reopen_table(table)
    for value in range(3):
        reopened_table.replace(pairs(f"(1, {value})"))
    (folder,) = reopened_table.superseded_folders()
    assert {
        file.name for file in list_parquet_files(folder)
    } == first_run_files and read_and_verify_rows(table) == {1: 2}

    table.replace(pairs("(1, 3)"))
    reopened_table.replace(pairs("(1, 4)"))
    assert len(table.superseded_folders()) == 3


def test_append_rejects_keyed_table_and_merge_requires_key(spark, table, pairs):
    with pytest.raises(ValueError, match="has a key"):
        table.append(pairs("(1, 1)"))
    with pytest.raises(ValueError, match="no key"):
        StoredTable(spark, table.path).merge(pairs("(1, 1)"))
