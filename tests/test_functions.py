"""Test column expression helpers."""

import hashlib
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, repeat

from askmart.functions import keys, numbers, tags, text, times
from tests.support import parse_utc


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("ab#. |é🧩ｚ", max_size=10), min_size=10, max_size=25))
def test_canonical_tag_group_sorts_by_code_point_and_is_idempotent(spark, strings):
    group = tags.canonical_tag_group("col")
    df = spark.range(1).select(explode(lit(strings)))
    for raw_tags, once, twice in df.select(
        "col", group, tags.canonical_tag_group(group)
    ).collect():
        assert (
            once
            == twice
            == ("|".join(sorted(filter(None, raw_tags.split("|")))) or None)
        )


def test_tag_count_group_and_set_handle_empty_and_duplicate_tags(spark):
    raw_tags = lit("|b|a|b|")
    columns = [
        tags.tag_count(raw_tags),
        tags.canonical_tag_group(raw_tags),
        tags.tag_set(raw_tags),
    ]
    assert values(spark, *columns) == [5, "a|b|b", ["a", "b"]]


def test_surrogate_key_distinguishes_null_positions(spark):
    a, null = lit("a"), lit(None)
    parts = [(a, lit(7)), (a, null), (null, a)]
    actual = values(spark, *[keys.surrogate_key(*pair) for pair in parts])
    assert actual[0] == hashlib.md5(b"a-7").hexdigest()
    assert len(set(actual)) == 3


@pytest.mark.parametrize(
    "instant",
    ["1969-12-31 23:59:59.5", "2021-03-14 02:30:00", "2024-12-31 23:59:59.999999"],
)
def test_timestamp_functions_use_utc(spark, instant):
    ts = lit(parse_utc(instant))
    midnight = times.format_utc_timestamp(times.utc_midnight(ts))
    assert values(
        spark, times.format_utc_timestamp(ts), midnight, times.utc_year(ts)
    ) == [
        instant[:19],
        f"{instant[:10]} 00:00:00",
        int(instant[:4]),
    ]


def test_week_starts_on_monday_across_year_boundary(spark):
    starts = [
        times.period_start(lit(parse_utc("2021-01-03")), grain)
        for grain in times.GRAINS
    ]
    assert values(spark, *starts) == [
        date(2021, 1, 3),
        date(2020, 12, 28),
        *[date(2021, 1, 1)] * 3,
    ]
    with pytest.raises(ValueError, match="hour"):
        times.period_start("creation_date", "hour")


def test_seconds_between_rounds_down(spark):
    start = lit(parse_utc("2020-01-01 00:00:00.9"))
    end = lit(parse_utc("2020-01-01 00:00:02.1"))
    durations = [times.seconds_between(start, end), times.seconds_between(end, start)]
    assert values(spark, *durations) == [1, -2]


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (5 * 10**9 - 1, 10**12, 0.0),
        (None, 3, None),
    ],
)
def test_rounded_ratio_rounds_exact_quotient(spark, total, count, expected):
    ratio = numbers.rounded_ratio(lit(total).cast("long"), lit(count).cast("long"))
    assert values(spark, ratio) == [expected]


@pytest.mark.parametrize(
    ("html", "words"),
    [
        ("<p>one<br>two</p>", 2),
        ("<a\nhref='x y'>z", 1),
        ("a<b c", 2),
        ("a > b", 3),
        ("", 0),
    ],
)
def test_word_count_ignores_markup(spark, html, words):
    assert values(spark, text.word_count(lit(html))) == [words]


def test_word_count_handles_many_unclosed_brackets(spark):
    assert values(spark, text.word_count(repeat(lit("< "), 500_000))) == [500_000]
