"""Test approximation error bounds and compare PageRank with a reference power iteration."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from askmart.analyses import jobs
from askmart.analyses.estimates import BUCKETED_QUALITIES
from askmart.specs import load_sql_spec
from tests.support import assert_same_rows, read_raw_rows, rows_of, run_sql


def query_expected_rows(source_dir, spec_name):
    return run_sql(source_dir, load_sql_spec(spec_name)).to_pylist()


def test_decile_bounds_are_within_rank_error_tolerance(spark, any_forum):
    questions = query_expected_rows(any_forum, "questions")
    bounds = rows_of(jobs.approx_quality_deciles(spark, any_forum).orderBy("decile"))
    for quality in BUCKETED_QUALITIES:
        values = sorted(row[quality] for row in questions if row[quality] is not None)
        quality_bounds = [row for row in bounds if row["quality"] == quality]
        assert [row["decile"] for row in quality_bounds] == (
            list(range(1, 10)) if values else []
        )
        for row in quality_bounds:
            min_rank = bisect_left(values, row["upper_bound"]) + 1
            max_rank = bisect_right(values, row["upper_bound"])
            tolerance = len(values) / 1000 + 1
            assert row["questions"] == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(values) * row["decile"] / 10
                <= max_rank + tolerance
            )


def test_approx_distinct_askers_are_within_five_percent(spark, any_forum):
    askers = defaultdict(list)
    for row in query_expected_rows(any_forum, "question_tags"):
        if row["owner_user_id"] is not None and row["creation_date"]:
            for year in (row["creation_date"].year, None):
                askers[row["tag"], year].append(row["owner_user_id"])

    estimates = rows_of(jobs.approx_askers_by_tag(spark, any_forum))
    assert len(estimates) == len(askers)
    for row in estimates:
        owners = askers[row["tag"], row["question_year"]]
        assert row["questions"] == len(owners)
        assert row["approx_askers"] == pytest.approx(len(set(owners)), rel=0.05, abs=2)


def test_finds_all_frequent_tag_groups_with_exact_counts(spark, any_forum):
    questions = query_expected_rows(any_forum, "questions")
    groups = [row["tags_group"] for row in questions if row["tags_group"]]
    expected = [
        {"tags_group": group, "approx_volume": volume, "total_questions": len(groups)}
        for group, volume in Counter(groups).items()
        if volume * 500 >= len(groups)
    ]
    assert_same_rows(
        rows_of(jobs.approx_frequent_tag_groups(spark, any_forum)), expected
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_expertise_rank_matches_reference_pagerank(spark, rough_dir):
    authors = {
        (row["id"], row["parent_id"]): row["owner_user_id"]
        for row in read_raw_rows(rough_dir, "posts_answers")
    }
    edges = [
        (row["owner_user_id"], authors.get((row["accepted_answer_id"], row["id"])))
        for row in read_raw_rows(rough_dir, "posts_questions")
    ]
    edges = [(src, dst) for src, dst in edges if None not in (src, dst) and src != dst]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    users = out_degree.keys() | in_degree.keys()
    rank = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contribs = dict.fromkeys(
            users, sum(rank[u] for u in users - out_degree.keys()) / len(users)
        )
        for asker, author in edges:
            contribs[author] += rank[asker] / out_degree[asker]
        rank = {user: 0.15 / len(users) + 0.85 * contribs[user] for user in users}

    result = jobs.user_expertise_rank(spark, rough_dir)
    expected = [
        dict(zip(result.columns, (u, out_degree[u], in_degree[u], rank[u])))
        for u in users
    ]
    assert_same_rows(rows_of(result), expected)


def test_expertise_rank_is_empty_for_empty_forum(spark, empty_dir):
    assert jobs.user_expertise_rank(spark, empty_dir).isEmpty()
