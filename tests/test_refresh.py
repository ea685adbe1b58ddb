"""Tests for incremental refreshes: which changes they capture or miss, and how they resume."""

from collections import Counter
from datetime import date, timedelta

import pytest
from askmart.models import incremental
from askmart.models.questions import VOLUME_COLUMN
from askmart.models.tags import fact_tag_daily
from askmart.plans import build
from askmart.sources.tables import StoredTable
from askmart.warehouse import Warehouse
from tests.small_forum import QUESTIONS, TAGS, change, question
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_column_by_key,
    append_raw_file,
    read_raw_rows,
    rows_of,
    write_forum,
)

# Given the nine base questions, the lookback window covers creations from June 2 and edits from May 30.
CHANGES = [
    change(1, question(10, "python", "2022-06-02")),
    change(2, question(11, "python", "2022-06-01 23:59:59")),
    change(3, question(3, "dbt", "2020-01-03", "2022-06-06", title="New", score=50)),
    change(4, QUESTIONS[6], deleted=True),
]


@pytest.fixture
def source(tmp_path):
    tables = {
        "posts_questions": QUESTIONS,
        "forum_tags": TAGS,
        "question_changes": CHANGES,
    }
    return write_forum(tmp_path / "raw", **tables)


def run_refresh(spark, source, strategy, **options):
    warehouse = Warehouse(spark, source)
    return strategy.refresh(
        warehouse[strategy.model],
        warehouse.current_questions(strategy.inputs),
        **options,
    )


def test_fact_refresh_inserts_new_questions_but_skips_late_arrivals_edits_and_deletes(
    spark, source
):
    scores = collect_column_by_key(
        run_refresh(spark, source, incremental.FACT_QUESTION), "question_id", "score"
    )
    assert scores == dict.fromkeys(range(1, 11), 1)


def test_longer_lookback_captures_late_arrivals_and_edits(spark, source):
    fact_df = run_refresh(spark, source, incremental.FACT_QUESTION, lookback_days=1_000)
    assert collect_column_by_key(fact_df, "question_id", "score") == dict.fromkeys(
        range(1, 12), 1
    ) | {3: 50}


def test_retag_updates_volume_on_unchanged_rows_in_both_tag_groups(spark, source):
    append_raw_file(source, "question_changes", [change(5, CHANGES[0], deleted=True)])
    dim_df = run_refresh(spark, source, incremental.DIM_QUESTION)
    volumes = collect_column_by_key(dim_df, "question_id", "tag_combination_volume")
    assert (volumes[3], volumes[4], volumes[5]) == (2, 1, 2)


def test_tag_mapping_keeps_stored_timestamp_when_newer_than_batch(spark, source):
    (row,) = rows_of(
        run_refresh(spark, source, incremental.CANONICAL_TAGS).filter(
            "raw_tags = 'dbt'"
        )
    )
    assert row["creation_date"] == parse_utc("2022-06-01 13:00")
    assert row["last_edit_date"] == parse_utc("2022-06-06")


def replay_loads(source_dir: str, model: str) -> tuple[list[dict], dict]:
    """Replay the loads in plain Python and return a model's expected load log and final rows."""
    timestamp_cols = ["creation_date"] + (
        [] if model == "fact_question" else ["last_edit_date"]
    )
    stored_rows, load_log = {}, []

    def get_max_timestamp(rows, col):
        return max((row[col] for row in rows if row[col]), default=None)

    def upsert(rows) -> set:
        if model != "canonical_tags":
            stored_rows.update({row["id"]: row for row in rows})
            return {row["id"] for row in rows}
        tagged_rows = [
            (row["tags"].lower(), row) for row in rows if row["tags"] is not None
        ]
        for key, row in tagged_rows:
            stored_rows[key] = {
                col: get_max_timestamp([row, stored_rows.get(key, row)], col)
                for col in timestamp_cols
            }
        return {key for key, _ in tagged_rows}

    snapshot = read_raw_rows(source_dir, "posts_questions")
    changes = sorted(
        read_raw_rows(source_dir, "question_changes"), key=lambda row: row["change_id"]
    )
    upsert(snapshot)
    for load_date in sorted({row["load_date"] for row in changes}):
        loaded_changes = [row for row in changes if row["load_date"] <= load_date]
        latest_by_id = {row["id"]: row for row in snapshot + loaded_changes}
        cutoffs = {
            col: get_max_timestamp(stored_rows.values(), col) - timedelta(days=3)
            for col in timestamp_cols
        }
        existing_keys = set(stored_rows)
        active_rows = [
            row for row in latest_by_id.values() if not row.get("is_deleted")
        ]
        batch_keys = upsert(
            [
                row
                for row in active_rows
                if any(row[col] and row[col] >= cutoffs[col] for col in timestamp_cols)
            ]
        )
        counts = {
            "keys_inserted": len(batch_keys - existing_keys),
            "keys_matched": len(batch_keys & existing_keys),
        }
        load_log.append(
            {"load_date": load_date, "model": model, "row_count": len(stored_rows)}
            | counts
        )
    return load_log, stored_rows


@pytest.mark.usefixtures("tiny_pieces")
def test_question_history_matches_row_by_row_replay(spark, any_forum):
    changes = {
        row["change_id"]: row for row in read_raw_rows(any_forum, "question_changes")
    }
    expected = []
    current_by_id = {}
    version_counts = Counter()
    for row in read_raw_rows(any_forum, "posts_questions") + [
        changes[change_id] for change_id in sorted(changes)
    ]:
        tags = sorted(filter(None, (row["tags"] or "").lower().split("|")))
        tracked_values = {
            name: row[name] for name in ("title", "owner_user_id", "accepted_answer_id")
        }
        tracked_values |= {
            "question_id": row["id"],
            "tags_group": "|".join(tags) or None,
        }
        current_row = current_by_id.get(row["id"])
        load_date = row.get("load_date")
        if current_row and (
            row.get("is_deleted") or not tracked_values.items() <= current_row.items()
        ):
            current_by_id.pop(row["id"]).update(valid_to=load_date, is_current=False)
        if row["id"] not in current_by_id and not row.get("is_deleted"):
            version_counts[row["id"]] += 1
            validity = {"valid_from": load_date, "valid_to": None, "is_current": True}
            current_by_id[row["id"]] = (
                tracked_values | validity | {"version": version_counts[row["id"]]}
            )
            expected.append(current_by_id[row["id"]])
    assert_same_rows(rows_of(build.dim_question_history(spark, any_forum)), expected)
