"""Tests for how much stored model data a refresh reads, shuffles and writes."""

import re
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from askmart.models import tags
from askmart.quality.suite import check_model
from askmart.sources import tables
from askmart.sources.partitions import BUCKET, Partitioning
from askmart.warehouse import QUESTION_MARTS, Warehouse
from tests.small_forum import change, question
from tests.support import (
    list_parquet_files,
    get_physical_plan,
    rows_of,
    session_settings,
)


def test_merge_into_large_files_shuffles_only_batch_and_uses_zstd(spark, tmp_path):
    partitioning = Partitioning(BUCKET, "id", is_scattered=True)
    table = tables.StoredTable(spark, f"{tmp_path}/digests", ["id"], partitioning)
    table.replace(spark.range(400_000).selectExpr("id", "md5(string(id)) AS digest"))
    batch_df = spark.range(399_990, 400_010).selectExpr("id", "'new' AS digest")

    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        table.merge(batch_df, deleted=batch_df.id == 399_990)
    plan_tree = get_physical_plan(write_spy.call_args.args[0]._df).split("\n\n")[0]
    assert not re.search(r"\bExchange", plan_tree[: plan_tree.index("Scan parquet")])
    assert (table.read().count(), table.read().filter("digest = 'new'").count()) == (
        400_009,
        19,
    )
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in list_parquet_files(table.path)
    ]
    assert {row_group.column(1).compression for row_group in row_groups} == {"ZSTD"}

    for _ in range(4):
        table.merge(batch_df)
        assert len(list_parquet_files(table.path)) <= len(row_groups)


def test_dimension_checks_join_volumes_once_without_shuffling_titles(spark, small_dir):
    warehouse = Warehouse(spark, small_dir).publish_missing(QUESTION_MARTS)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(check_model(warehouse, "dim_question"))
    assert len(re.findall(r"Left keys \[\d\]: \[group_key", plan)) == 1
    assert not re.search(r"\) Exchange\nInput .*title#", plan)
