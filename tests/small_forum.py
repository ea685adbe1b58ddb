"""Nine synthetic questions whose expected results are easy to compute by hand."""

from datetime import date

from tests.support import parse_utc

TAGS = [
    {"id": 1, "tag_name": "python", "count": 20_000},
    {"id": 2, "tag_name": "pandas", "count": 10_000},
    {"id": 3, "tag_name": "sql", "count": 1},
]


def question(
    id_: int,
    tags: str | None,
    created_at: str,
    edited_at: str | None = None,
    **overrides,
) -> dict:
    """Build a raw question row with defaults that pass all data quality checks."""
    counters = {"score": 1, "view_count": 10, "answer_count": 0, "comment_count": 0}
    timestamps = {
        "creation_date": parse_utc(created_at),
        "last_edit_date": edited_at and parse_utc(edited_at),
    }
    text_fields = {"title": "Title", "body": "<p>Body</p>", "tags": tags}
    return {"id": id_} | text_fields | counters | timestamps | overrides


def change(change_id: int, version: dict, day: int = 1, deleted: bool = False) -> dict:
    """Build a change feed row loaded on the given day of July 2022."""
    load_date = date(2022, 7, day)
    return version | {
        "change_id": change_id,
        "load_date": load_date,
        "is_deleted": deleted,
    }


QUESTIONS = [
    question(1, "python|pandas", "2020-01-02", accepted_answer_id=101, answer_count=2),
    question(2, "Pandas|Python", "2020-01-02 23:59:59", "2020-01-05"),
    question(3, "python", "2020-01-03", favorite_count=1),
    question(
        4,
        "python",
        "2022-06-01 12:00",
        "2022-06-02",
        accepted_answer_id=104,
        answer_count=3,
    ),
    question(5, "dbt", "2022-06-01 13:00", answer_count=1),
    question(6, "|python|pandas|", "2022-06-02", answer_count=1),
    question(7, "sql|sql", "2022-06-03", accepted_answer_id=107, answer_count=1),
    question(8, "", "2022-06-05"),
    question(9, None, "2022-06-04"),
]
