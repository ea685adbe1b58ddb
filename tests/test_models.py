"""Test models and reports on nine questions against manually calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from askmart.models.calendar import time_spine
from askmart.reports import rankings, trends
from askmart.warehouse import Warehouse
from tests.support import parse_utc, collect_column_by_key, rows_of


@pytest.fixture
def warehouse(spark, small_dir):
    return Warehouse(spark, small_dir, run_date=date(2022, 12, 31))


@pytest.fixture
def star(warehouse):
    return warehouse.question_star(["tags_group", "tag_count", "has_accepted_answer"])


def collect_in_id_order(df, column):
    return [
        value
        for _, value in sorted(collect_column_by_key(df, "question_id", column).items())
    ]


def test_tag_count_includes_empty_and_duplicate_tags(warehouse):
    assert collect_in_id_order(warehouse["stg_questions"], "tag_count") == [
        2,
        2,
        1,
        1,
        1,
        4,
        2,
        1,
        None,
    ]


def test_equivalent_tag_strings_share_group_key(warehouse):
    keys = collect_column_by_key(
        warehouse["canonical_tags"], "raw_tags", "tags_group_id"
    )
    variants = ["python|pandas", "pandas|python", "|python|pandas|"]
    assert len(keys) == 7
    assert {keys[variant] for variant in variants} == {
        "833931b6d8088e259cf2a295253db578"
    }
    assert keys[""] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_questions_with_null_tag_group_share_combination_volume(warehouse):
    volumes = collect_in_id_order(warehouse["dim_question"], "tag_combination_volume")
    assert volumes == [3, 3, 2, 2, 1, 3, 1, 2, 2]


def test_duplicate_tag_counts_question_once_and_answers_twice(warehouse):
    tag_days = {
        (row["tag_name"], row["date_day"]): row
        for row in rows_of(warehouse["fact_tag_daily"])
    }
    python = tag_days["python", parse_utc("2020-01-02")]
    sql = tag_days["sql", parse_utc("2022-06-03")]
    assert len(tag_days) == 10
    assert python["tag_daily_id"] == "fa627f90a8be84231e8f4ad405132839"
    assert (python["total_questions"], python["total_favorites"], python["tag_id"]) == (
        2,
        None,
        1,
    )
    assert (sql["total_questions"], sql["total_answers"]) == (1, 2)
    assert tag_days["dbt", parse_utc("2022-06-01")]["tag_id"] is None


def test_time_spine_ends_one_year_after_leap_day(spark):
    spine = time_spine(spark, date(2024, 2, 29))
    first, last, days = spine.agg(
        F.min("date_day"), F.max("date_day"), count("*")
    ).first()
    assert (first, last, days) == (
        date(2008, 1, 1),
        date(2025, 2, 28),
        (last - first).days + 1,
    )


def test_rankings_include_only_counts_strictly_above_threshold(warehouse, star):
    tags = rankings.tag_performance(warehouse["fact_tag_daily"], min_questions=2)
    assert collect_column_by_key(tags.dropna(), "tag", "report_position") == {
        "python": 1,
        "pandas": 2,
    }
    combinations = rankings.tag_combination_performance(star, min_questions=1)
    positions = collect_column_by_key(
        combinations.dropna(), "tag_combination", "report_position"
    )
    assert positions == {"pandas|python": 1, "python": 2}


def test_yoy_compares_with_latest_prior_year_with_questions(star):
    yearly_df = trends.yoy_answer_ratio(star).orderBy("question_year")
    assert [tuple(row) for row in yearly_df.collect()] == [
        (2020, 1, 0, 0.0, None, None, None),
        (2022, 2, 4, 2.0, 0.0, 2.0, None),
    ]


def test_cohort_filters_by_tags_and_years(star):
    cohort = trends.Cohort(date(2022, 12, 31), tags=["python"], years_back=1)
    yearly_df = trends.yoy_tag_comparison(star, cohort)
    assert collect_column_by_key(yearly_df, "tag", "question_year") == {"python": 2022}


def test_models_can_be_queried_as_views(spark, warehouse):
    warehouse.create_views(["fact_question", "dim_question"])
    answers = spark.sql(
        "SELECT sum(answer_count) FROM fact_question JOIN dim_question USING (question_id)"
        " WHERE tags_group = 'pandas|python'"
    )
    assert answers.first()[0] == 3
