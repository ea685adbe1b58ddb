"""Streams give the batch result whatever the batches, their order and the restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from askmart.sources.readers import read_source
from askmart.sources.tables import StoredTable
from askmart.streaming import answers, questions, votes
from askmart.streaming.runner import Pace
from askmart.warehouse import LIVE, Warehouse
from tests.rough_forum import generate_edge_case_forum
from tests.small_forum import QUESTIONS, question
from tests.support import (
    assert_matches_spec,
    parse_utc,
    collect_column_by_key,
    list_parquet_files,
    append_raw_file,
    read_raw_rows,
    session_settings,
    interrupt_after,
    write_forum,
)

STREAMS = {
    questions.stream_question_upsert: ["question_changes"],
    questions.stream_tag_daily: ["posts_questions"],
    questions.stream_tag_group_volume: ["posts_questions"],
    answers.stream_answer_ingest: ["posts_answers"],
    answers.stream_first_day_answers: ["posts_questions", "posts_answers"],
    votes.stream_vote_velocity: ["post_votes"],
}


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_files_and_a_stop_between_storing_and_committing_a_batch(
    spark, tmp_path, job
):
    source = str(tmp_path / "raw")
    output = str(tmp_path / "out")
    held_back = {}
    for name, rows in generate_edge_case_forum(seed=2, size=200).items():
        if name in STREAMS[job]:
            random.Random(0).shuffle(rows)
            append_raw_file(source, name, rows[0::3])
            rows, held_back[name] = rows[1::3], rows[2::3]
        append_raw_file(source, name, rows)

    with interrupt_after(StoredTable, "merge", after=2), pytest.raises(
        StreamingQueryException
    ):
        job(spark, source, output, Pace(max_files=1))
    for name, rows in held_back.items():
        append_raw_file(source, name, rows)
    assert_matches_spec(
        job(spark, source, output, Pace(max_files=1)), source, job.__name__
    )
    assert_matches_spec(job(spark, source, output), source, job.__name__)


def test_each_answer_is_stored_once_and_a_bad_one_with_its_failed_checks(
    spark, tmp_path
):
    sound = {
        "parent_id": 1,
        "creation_date": parse_utc("2020-02-01"),
        "score": 0,
        "comment_count": 0,
    }
    rows = [
        sound | {"id": 101, "body": "clean"},
        sound | {"id": 102, "body": "lost owner", "owner_user_id": 404},
        sound | {"id": 103, "score": None, "comment_count": -1},
    ]
    source = write_forum(
        tmp_path / "raw", posts_questions=QUESTIONS, posts_answers=rows + rows
    )
    append_raw_file(source, "posts_answers", rows)
    warehouse = Warehouse(spark, source, str(tmp_path / "out"))

    # The first run stops with the answers counted and staged, but not yet quarantined.
    with interrupt_after(StoredTable, "append", after=1), pytest.raises(
        StreamingQueryException
    ):
        answers.stream_answer_ingest(
            spark, source, warehouse.output_dir, Pace(max_files=1)
        )
    summary = answers.stream_answer_ingest(spark, source, warehouse.output_dir)

    staged = warehouse.table("staged_answers", LIVE).read()
    assert collect_column_by_key(staged, "body", "outcome") == {
        "clean": "clean",
        "lost owner": "warned",
    }
    quarantine = warehouse.table("quarantined_answers", LIVE).read()
    failed = collect_column_by_key(quarantine, "answer_id", "failed_checks")
    assert failed == {103: ["not_null:score", "minimum:comment_count"]}
    assert {(row.answers, row.redeliveries) for row in summary.collect()} == {(1, 2)}


@pytest.mark.parametrize(
    "job",
    [
        answers.stream_answer_ingest,
        answers.stream_first_day_answers,
        votes.stream_vote_velocity,
    ],
)
def test_a_batch_neither_reads_nor_writes_the_partitions_of_other_years(
    spark, tmp_path, job
):
    years = range(2010, 2016)
    asked = [question(year, "python", f"{year}-12-31 23:00") for year in years]
    source = write_forum(tmp_path / "raw", posts_questions=asked)
    output = tmp_path / "out"

    def deliver_activity(*years):
        rows = [
            {
                "id": -year,
                "parent_id": year,
                "post_id": year,
                "score": 0,
                "comment_count": 0,
            }
            | {"creation_date": parse_utc(f"{year + 1}-01-01")}
            for year in years
        ]
        append_raw_file(source, "posts_answers", rows)
        append_raw_file(source, "post_votes", rows)

    deliver_activity(*years[:-1])
    job(spark, source, str(output))
    # The files of one year in between are corrupted for the test, so reading them would fail.
    saved = {
        file: file.read_bytes() for file in output.glob("live/*/period=2013/*.parquet")
    }
    for file in saved:
        file.write_bytes(b"not Parquet")
    deliver_activity(years[-1], years[0])
    job(spark, source, str(output))

    assert saved and all(file.read_bytes() == b"not Parquet" for file in saved)
    for file, content in saved.items():
        file.write_bytes(content)
    assert_matches_spec(job(spark, source, str(output)), source, job.__name__)


def test_thirty_batches_and_a_very_late_redelivery_leave_no_folder_behind(
    spark, tmp_path
):
    source = write_forum(tmp_path / "raw", posts_questions=QUESTIONS)
    output = str(tmp_path / "out")
    for day in [*range(1, 30), 1]:
        vote = {
            "id": day,
            "post_id": 1 + day % 3,
            "creation_date": parse_utc(f"2022-07-{day:02d}"),
        }
        append_raw_file(source, "post_votes", [vote])
    session = spark.newSession()
    with session_settings(session, {"spark.sql.shuffle.partitions": "1"}):
        velocity = votes.stream_vote_velocity(
            session, source, output, Pace(max_files=1)
        )
    assert_matches_spec(velocity, source, "stream_vote_velocity")
    assert (
        Warehouse(spark, source, output)
        .table("vote_velocity", LIVE)
        .superseded_folders()
        == []
    )
    assert len(list_parquet_files(output)) <= 2


def test_a_stream_may_start_before_its_first_file(spark, tmp_path):
    source = tmp_path / "raw"
    output = str(tmp_path / "out")
    (source / "posts_questions.parquet").mkdir(parents=True)
    assert questions.stream_tag_group_volume(spark, str(source), output).isEmpty()
    append_raw_file(source, "posts_questions", QUESTIONS[:2])
    groups = questions.stream_tag_group_volume(spark, str(source), output)
    assert collect_column_by_key(groups, "tags_group", "raw_spellings") == {
        "pandas|python": 2
    }


def test_the_change_feed_may_be_partitioned_by_load(spark, rough_dir, tmp_path):
    append_raw_file(
        tmp_path, "posts_questions", read_raw_rows(rough_dir, "posts_questions")
    )
    changes = read_source(spark, "question_changes", rough_dir)
    changes.write.partitionBy("load_date").parquet(
        str(tmp_path / "question_changes.parquet")
    )
    assert (
        read_source(spark, "question_changes", str(tmp_path)).dtypes == changes.dtypes
    )
    current = questions.stream_question_upsert(spark, str(tmp_path))
    assert_matches_spec(current, rough_dir, "stream_question_upsert")


def test_with_an_interval_a_stream_keeps_taking_files_until_it_is_stopped(
    spark, tmp_path
):
    source = write_forum(tmp_path / "raw", posts_questions=QUESTIONS[:4])
    warehouse = Warehouse(spark, source, str(tmp_path / "out"))

    def wait_for(label):
        deadline = time.monotonic() + 120
        while label != warehouse.table("tag_daily", LIVE).state().label:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="1 second")
        running = pool.submit(
            questions.stream_tag_daily, spark, source, warehouse.output_dir, pace
        )
        try:
            wait_for("batch-0")
            append_raw_file(source, "posts_questions", QUESTIONS[4:])
            wait_for("batch-1")
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_spec(running.result(), source, "stream_tag_daily")
