"""End-to-end tests for the warehouse build and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from askmart.catalog import describe_columns, register_views
from askmart.cli import main
from askmart.models.questions import VOLUME_COLUMN
from askmart.models.registry import CORE_MODELS
from askmart.plans.build import fact_question, warehouse_catalog
from askmart.reports.catalog import REPORTS, publish_reports, run_report
from askmart.sources.tables import StoredTable
from askmart.specs import load_sql_spec
from askmart.warehouse import QUESTION_MARTS, Warehouse
from tests.small_forum import QUESTIONS, TAGS, change, question
from tests.support import (
    JobInterrupted,
    assert_matches_spec,
    assert_same_rows,
    collect_column_by_key,
    list_parquet_files,
    append_raw_file,
    get_physical_plan,
    recorded_scans,
    rows_of,
    run_sql,
    session_settings,
    interrupt_after,
    write_forum,
)


@pytest.mark.parametrize("name", CORE_MODELS)
def test_each_model_is_published_in_its_layer(built, rough_dir, name):
    assert Path(built.output_dir, CORE_MODELS[name].layer, name).is_dir()
    assert_matches_spec(built[name], rough_dir, name)


@pytest.mark.parametrize("name", REPORTS)
def test_published_report_matches_spec_and_sort_order(built, rough_dir, name):
    report = built.table(name, "reports").read()
    if "report_position" in report.columns:
        assert report.isEmpty()
    else:
        assert_matches_spec(report, rough_dir, name)
        assert report.collect() == report.orderBy(*REPORTS[name].order).collect()


@pytest.mark.parametrize("name", ["tag_performance", "tag_combination_performance"])
def test_ranking_report_publishes_only_ranked_rows_in_order(spark, data_root, name):
    source_dir = str(data_root / "sf0.1")
    warehouse = Warehouse(spark, source_dir)
    run_report(warehouse, name)
    published = rows_of(warehouse.table(name, "reports").read())
    expected = run_sql(
        source_dir, f"FROM ({load_sql_spec(name)}) WHERE report_position > 0"
    ).to_pylist()
    assert (
        [row["report_position"] for row in published]
        == list(range(1, len(expected) + 1))
        != []
    )
    assert_same_rows(published, expected)


def test_reports_published_together_share_scans_and_match_standalone_runs(
    spark, tmp_path
):
    # Synthetic edge cases: a duplicate id, a null id and a question with only its id populated.
    edge_cases = [QUESTIONS[3], question(None, "python", "2022-06-04"), {"id": 20}]
    null_answer_count_row = question(21, "dbt", "2008-03-04", answer_count=None)
    source_dir = write_forum(
        tmp_path, posts_questions=[*QUESTIONS, *edge_cases, null_answer_count_row]
    )
    warehouse = Warehouse(spark, source_dir, run_date=date(2022, 12, 31))
    warehouse.publish_all(QUESTION_MARTS)

    with recorded_scans(spark) as scans:
        publish_reports(warehouse)
    # One scan each for the combinations, the discrete profile and all trends; two for all buckets.
    assert scans.count("question_star") == 5
    for name, report in REPORTS.items():
        if report.shared:
            published = warehouse.table(name, "reports").read()
            standalone = report.compute(warehouse)
            assert published.dtypes == standalone.dtypes
            assert_same_rows(rows_of(published), rows_of(standalone))


def test_catalog_builds_only_missing_models_and_lists_all_columns(
    spark, small_dir, tmp_path
):
    fact_question(spark, small_dir, str(tmp_path))
    existing_files = list_parquet_files(tmp_path)
    catalog_df = warehouse_catalog(spark, small_dir, str(tmp_path))
    column_stats = {row[:3]: row[3:] for row in catalog_df.collect()}
    assert existing_files <= list_parquet_files(tmp_path)

    warehouse = Warehouse(spark, small_dir)
    assert {key: value[0] for key, value in column_stats.items()} == {
        (model.layer, name, column): data_type
        for name, model in CORE_MODELS.items()
        for column, data_type in warehouse[name].dtypes
    }
    assert column_stats["staging", "stg_questions", "tags"] == ("string", 9, 1)
    assert column_stats["staging", "stg_users", "creation_date"] == ("timestamp", 0, 0)
    assert column_stats["marts", "dim_question", "tags_group"] == ("string", 9, 2)
    assert_matches_spec(
        spark.sql("SELECT * FROM marts.dim_question"), small_dir, "dim_question"
    )


def build_question_dimension(spark, source_dir, questions):
    warehouse = Warehouse(spark, write_forum(source_dir, posts_questions=questions))
    return register_views(warehouse.publish_missing(["dim_question"]))["dim_question"]


def test_describe_columns_scans_once_and_counts_duplicate_and_null_rows(
    spark, tmp_path
):
    # Synthetic edge cases: a duplicate id and an all-null row.
    dimension = build_question_dimension(
        spark, tmp_path, [*QUESTIONS, QUESTIONS[0], {}]
    )
    column_stats = describe_columns(dimension)
    rows = rows_of(dimension)
    plan = get_physical_plan(column_stats)
    assert plan.count("ReadSchema") == 1 and "Join" not in plan
    assert {row.column_name: row[2:] for row in column_stats.collect()} == {
        name: (11, sum(row[name] is None for row in rows)) for name in dimension.columns
    }
    volumes = {(row["tags_group"], row[VOLUME_COLUMN]) for row in rows}
    assert volumes == {
        ("pandas|python", 4),
        ("python", 2),
        ("dbt", 1),
        ("sql|sql", 1),
        (None, 3),
    }


def test_selecting_volume_column_uses_skew_join_for_hot_key(spark, tmp_path):
    tags = {id_: f"tag{id_ // 2}" if id_ < 500 else "python" for id_ in range(5_000)}
    questions = [
        question(id_, tag, f"{2015 + id_ % 8}-01-01") for id_, tag in tags.items()
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    volumes = build_question_dimension(spark, tmp_path, questions).select(
        "question_id", VOLUME_COLUMN
    )
    with session_settings(spark, settings):
        assert dict(volumes.collect()) == {
            id_: 2 if id_ < 500 else 4_500 for id_ in tags
        }
        assert "skew=true" in get_physical_plan(volumes)


def test_opened_warehouse_raises_for_unpublished_table(built):
    with pytest.raises(LookupError, match="post_votes"):
        built["fact_votes"]


def test_cli_exits_with_error_message_on_invalid_request(built, tmp_path, capsys):
    assert main(["check", "--warehouse", str(tmp_path)]) == 2
    assert "not published" in capsys.readouterr().err
    assert main(["metrics", "--warehouse", built.output_dir, "happiness"]) == 2
    assert "unknown metrics" in capsys.readouterr().err


def test_cli_builds_checks_refreshes_and_queries_warehouse(spark, tmp_path, capsys):
    source_dir = write_forum(
        tmp_path / "raw", posts_questions=QUESTIONS[:5], forum_tags=TAGS
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = [*warehouse_args, "--source", source_dir, "--run-date", "2022-12-31"]

    with interrupt_after(StoredTable, "replace", after=5), pytest.raises(
        JobInterrupted
    ):
        main(["build", *load_args])
    assert main(["build", *load_args]) == 0
    for model in ("staging/stg_questions", "marts/fact_question", "marts/dim_question"):
        assert spark.read.parquet(f"{warehouse_args[1]}/{model}").count() == 5
        assert spark.table(model.replace("/", ".")).count() == 5
    assert main(["check", *warehouse_args]) == 0

    invalid_question = question(20, "sql", "2022-06-30", view_count=-1)
    append_raw_file(source_dir, "question_changes", [change(1, invalid_question)])
    assert main(["refresh", *load_args]) == 0
    assert main(["check", *warehouse_args]) == 1
    stderr = capsys.readouterr().err
    assert "fact_question minimum view_count: 1" in stderr
    assert "stg_questions minimum view_count: 1" in stderr
    assert spark.table("marts.dim_question").count() == 6

    output_dir = str(tmp_path / "result")
    metric_args = [
        "tag_total_questions",
        "--group-by",
        "tag__tag_name",
        "--where",
        "tag IS NOT NULL",
    ]
    assert (
        main(
            [
                "metrics",
                *warehouse_args,
                *metric_args,
                "--order=-tag__tag_name",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    totals = collect_column_by_key(
        spark.read.parquet(output_dir), "tag__tag_name", "tag_total_questions"
    )
    assert totals == {"python": 4, "pandas": 2, "sql": 1}

    query = """
        SELECT concat_ws('/', count(*), (SELECT max(question_year) FROM yoy_answer_ratio))
        FROM dim_question JOIN marts.fact_question USING (question_id)
    """
    assert main(["sql", *warehouse_args, query]) == 0
    assert "6/2022" in capsys.readouterr().out


def test_cli_builds_single_model_and_runs_stream(spark, rough_dir, tmp_path):
    path_args = ["--warehouse", str(tmp_path), "--source", rough_dir]
    assert main(["build", *path_args, "--models", "fact_votes"]) == 0
    assert main(["stream", "vote-velocity", *path_args]) == 0
    warehouse = Warehouse.open(spark, str(tmp_path))
    assert_matches_spec(warehouse["fact_votes"], rough_dir, "fact_votes")
    velocity = warehouse.table("vote_velocity", "live").read()
    assert_matches_spec(velocity, rough_dir, "stream_vote_velocity")
