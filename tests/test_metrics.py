"""Test metric queries against published marts and source tables."""

from datetime import date

import pytest

from askmart.metrics import saved
from askmart.metrics.definitions import QUESTION_STAR, TAG_STAR
from askmart.metrics.jobs import metric_query
from askmart.metrics.query import MetricRequestError, query_metrics
from askmart.warehouse import Warehouse
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    collect_column_by_key,
    rows_of,
)

SAVED_QUERIES = {
    name.lower(): value.run
    for name, value in vars(saved).items()
    if isinstance(value, saved.SavedQuery) and value is not saved.TAG_COMBINATIONS
} | {
    "top_tags": saved.top_tags().run,
    "top_tag_combinations": saved.top_tag_combinations,
    "yearly_answer_ratio": saved.build_yearly_query(saved.ANSWER_METRICS).run,
    "yearly_acceptance": saved.build_yearly_query(saved.ACCEPTANCE_METRICS).run,
    "yearly_comparison": saved.build_yearly_query(
        [*saved.ANSWER_METRICS, "acceptance_rate"]
    ).run,
}


@pytest.fixture
def small(spark, small_dir):
    return Warehouse(spark, small_dir)


@pytest.mark.parametrize("name", SAVED_QUERIES)
def test_saved_queries_on_published_marts(built, rough_dir, name):
    assert_matches_spec(SAVED_QUERIES[name](built), rough_dir, name)


@pytest.mark.parametrize("star", [QUESTION_STAR, TAG_STAR], ids=["questions", "tags"])
def test_mart_metrics_match_source_metrics_across_all_dimensions(
    spark, built, rough_dir, star
):
    results = [
        rows_of(query_metrics(warehouse, star.metrics, list(star.dimensions)))
        for warehouse in (built, Warehouse(spark, rough_dir))
    ]
    assert_same_rows(*results)


def test_filter_on_ungrouped_dimensions_applies_before_aggregation(small):
    where = "question__tag_combination_volume = 3 AND metric_time < DATE '2021-01-01'"
    result = query_metrics(small, ["total_questions", "acceptance_rate"], where=where)
    assert rows_of(result) == [{"total_questions": 2, "acceptance_rate": 0.5}]


def test_date_range_is_inclusive_for_both_fact_tables(spark, small_dir):
    date_range = {"since": date(2020, 1, 2), "until": date(2020, 1, 2)}
    metrics = ["total_questions", "tag_total_questions"]
    assert tuple(
        metric_query(spark, small_dir, metrics=metrics, **date_range).first()
    ) == (2, 4)


def test_date_range_combines_with_tag_dimension_filter(small):
    where = "tag__tag_volume > 10000"
    since = date(2022, 1, 1)
    assert (
        query_metrics(small, ["tag_total_questions"], where=where, since=since).first()[
            0
        ]
        == 2
    )


def test_string_literal_in_filter_is_not_parsed_as_dimension(small):
    result = query_metrics(
        small, ["total_questions"], where="question__title != 'tag__tag_name'"
    )
    assert result.first()[0] == 9


def test_group_keys_break_ties_with_limit(small):
    metric = "tag_total_questions"
    top_df = query_metrics(
        small, [metric], ["tag_daily__tag_name"], order_by=[f"-{metric}"], limit=4
    )
    assert [row[0] for row in top_df.collect()] == ["python", "pandas", "", "dbt"]


def test_metrics_from_different_facts_do_not_fan_out(small):
    result = query_metrics(small, ["tag_total_questions", "total_questions"])
    assert collect_column_by_key(result, "total_questions", "tag_total_questions") == {
        9: 12
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"metrics": []}, "at least one"),
        ({"metrics": ["happiness"]}, "unknown metrics: happiness"),
        ({"metrics": ["total_views", "total_views"]}, "only once"),
        (
            {"metrics": ["total_views"], "group_by": ["tag__tag_name"]},
            "by tag__tag_name",
        ),
        (
            {"metrics": ["total_views"], "group_by": ["metric_time__hour"]},
            "by metric_time__hour",
        ),
        (
            {"metrics": ["total_views"], "where": "user__reputation > 1"},
            "by user__reputation",
        ),
        (
            {"metrics": ["total_views"], "where": "score > 1"},
            "not a condition on dimensions",
        ),
        (
            {"metrics": ["total_views"], "where": "question__tag_count"},
            "not a condition",
        ),
        (
            {"metrics": ["total_views", "tag_total_views"], "group_by": ["user"]},
            "tag_total_views",
        ),
        (
            {"metrics": ["total_views"], "order_by": ["-total_score"]},
            "not in the result",
        ),
        ({"metrics": ["total_views"], "limit": -1}, "negative"),
    ],
)
def test_rejects_invalid_request(small, arguments, complaint):
    with pytest.raises(MetricRequestError, match=complaint):
        query_metrics(small, **arguments)
