"""Test physical plan properties that determine whether jobs scale to large datasets."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from askmart.analyses import jobs as analyses
from askmart.metrics import jobs as metrics
from askmart.metrics.query import query_metrics
from askmart.models import incremental, tags
from askmart.quality import jobs as quality
from askmart.quality.checks import RowCheck, run_checks
from askmart.quality.suite import SUITE
from askmart.reports.catalog import REPORTS
from askmart.sources import files
from askmart.warehouse import Warehouse
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def warehouse(spark, rough_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Warehouse(spark, rough_dir)


def get_shuffled_columns(df) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_daily_tag_aggregation_uses_one_shuffle(warehouse):
    assert (
        len(get_shuffled_columns(tags.aggregate_tag_days(warehouse["stg_questions"])))
        == 1
    )


@pytest.mark.parametrize("fact", ["fact_votes", "fact_comments"])
def test_deduplication_join_and_window_share_one_event_shuffle(warehouse, fact):
    event_columns, post_columns = get_shuffled_columns(warehouse[fact])
    assert "creation_date" in event_columns and "creation_date" not in post_columns


def test_metric_query_on_sources_scans_once_and_prunes_columns(spark, rough_dir):
    result = metrics.outcomes_by_edit_status(spark, rough_dir)
    (scanned_columns,) = get_scanned_columns(result)
    assert scanned_columns == {
        "id",
        "accepted_answer_id",
        "answer_count",
        "last_edit_date",
    }


@pytest.mark.parametrize(
    "dimension", ["metric_time__year", "question__tag_combination_volume"]
)
def test_metric_query_on_built_warehouse_has_no_join(built, dimension):
    assert "Join" not in get_physical_plan(
        query_metrics(built, ["answer_rate"], [dimension])
    )


def test_top_tag_combinations_uses_one_scan_and_no_join(warehouse):
    result = metrics.top_tag_combinations(warehouse.spark, warehouse.source_dir)
    assert len(get_scanned_columns(result)) == 1 and "Join" not in get_physical_plan(
        result
    )
    assert result.inputFiles() == warehouse["stg_questions"].inputFiles()


def test_time_filters_are_pushed_down_to_parquet_scan(warehouse):
    is_recent = incremental.FACT_QUESTION.selects(warehouse["fact_question"])
    for df in (
        REPORTS["yoy_answer_ratio"].compute(warehouse),
        warehouse.current_questions(["creation_date"]).where(is_recent),
        query_metrics(warehouse, ["total_views"], since=date(2025, 1, 1)),
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(creation_date", get_physical_plan(df)
        )


def test_model_row_checks_share_one_scan(warehouse):
    row_checks = [
        c for c in SUITE["stg_questions"](warehouse) if isinstance(c, RowCheck)
    ]
    assert (
        len(get_scanned_columns(run_checks(warehouse["stg_questions"], row_checks)))
        == 1
    )


def test_fact_question_refresh_prunes_text_columns(warehouse):
    scans = get_scanned_columns(
        warehouse.current_questions(incremental.FACT_QUESTION.inputs)
    )
    assert scans and not set().union(*scans) & {"title", "body", "tags"}


def test_body_column_is_not_shuffled(warehouse):
    dfs = [
        warehouse[name] for name in ("dim_question", "fact_answers", "fact_post_edits")
    ]
    for df in [*dfs, warehouse.current_questions(["body_length"])]:
        shuffles = get_shuffled_columns(df)
        assert shuffles and not any("body#" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "job",
    [
        analyses.tag_pair_performance,
        analyses.activity_by_question_segment,
        analyses.user_activity_summary,
        metrics.mixed_metrics_by_month,
        quality.orphan_references,
        quality.mart_parity_after_refresh,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(warehouse, job):
    with patch.object(
        files, "_write_and_scan", wraps=files._write_and_scan
    ) as write_spy:
        result = job(warehouse.spark, warehouse.source_dir)
    for df in [*[call.args[0] for call in write_spy.call_args_list], result]:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", get_physical_plan(df)
        )
