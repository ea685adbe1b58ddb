"""The command line: build, refresh, check and query a warehouse."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from askmart.catalog import register_views
from askmart.metrics.query import MetricRequestError, query_metrics
from askmart.models.incremental import LOOKBACK_DAYS
from askmart.models.registry import MODELS
from askmart.plans import refresh
from askmart.plans.build import warehouse_build
from askmart.plans.cycle import warehouse_refresh_and_check
from askmart.quality.checks import DataQualityError, raise_on_check_errors
from askmart.quality.suite import check_warehouse
from askmart.reports.catalog import create_report_views, publish_reports
from askmart.session import start_session
from askmart.streaming import answers, questions, votes
from askmart.streaming.runner import Pace
from askmart.warehouse import NotPublishedError, Warehouse

_STREAMS = {
    "question-upsert": questions.stream_question_upsert,
    "tag-daily": questions.stream_tag_daily,
    "tag-group-volume": questions.stream_tag_group_volume,
    "answer-ingest": answers.stream_answer_ingest,
    "first-day-answers": answers.stream_first_day_answers,
    "vote-velocity": votes.stream_vote_velocity,
}

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command; return 0 on success, 1 on a data quality failure or 2 on a bad request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("askmart").setLevel(logging.INFO)
    try:
        options.run(start_session(), options)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    except (MetricRequestError, NotPublishedError) as error:
        print(f"askmart: error: {error}", file=sys.stderr)
        return 2
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.models:
        warehouse = Warehouse(
            spark, options.source, options.warehouse, options.run_date
        )
        warehouse.publish_all(options.models)
    else:
        _show(
            warehouse_build(spark, options.source, options.warehouse, options.run_date)
        )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    locations = options.source, options.warehouse
    if options.check:
        report = warehouse_refresh_and_check(spark, *locations, options.lookback_days)
        failed_checks = report.filter("failures > 0")
        _show(failed_checks.orderBy(desc("load_date"), "model", "kind", "subject"))
    elif options.full:
        refresh.full_refresh(spark, *locations)
    else:
        refresh_log = refresh.warehouse_daily_refresh(
            spark, *locations, options.lookback_days
        )
        _show(refresh_log.orderBy(desc("load_date"), "model"))
    warehouse = Warehouse(spark, *locations, options.run_date)
    if not options.check:
        refresh.follow_source(warehouse)
    publish_reports(warehouse.use_stored())


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    report = check_warehouse(Warehouse.open(spark, options.warehouse))
    _show(report.orderBy("model", "kind", "subject"))
    raise_on_check_errors(report)


def _metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, options.warehouse)
    result = query_metrics(
        warehouse,
        options.metrics,
        group_by=options.group_by,
        where=options.where,
        order_by=options.order,
        limit=options.limit,
        since=options.since,
        until=options.until,
    )
    _write_or_show(result, options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, options.warehouse)
    warehouse.create_views(register_views(warehouse).keys() & MODELS.keys())
    create_report_views(warehouse)
    _write_or_show(spark.sql(options.query), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    trigger_config = Pace(options.max_files, options.interval)
    _STREAMS[options.name](spark, options.source, options.warehouse, trigger_config)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    query_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    query_args.add_argument(
        "--output",
        help=f"new Parquet folder for the whole result; else only {_MAX_DISPLAY_ROWS} rows are shown",
    )
    source_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    source_args.add_argument(
        "--source", required=True, help="folder of raw tables, or catalog:NAME"
    )
    batch_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    today = datetime.now(UTC).date()
    batch_args.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )

    parser = argparse.ArgumentParser(prog="askmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    build_parser = subparsers.add_parser(
        "build", parents=[batch_args], help="publish all models and reports"
    )
    build_parser.add_argument(
        "--models", nargs="+", choices=MODELS, help="publish only these models"
    )
    build_parser.set_defaults(run=_build)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[batch_args], help="take in new daily loads"
    )
    refresh_parser.add_argument("--lookback-days", type=float, default=LOOKBACK_DAYS)
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--full", action="store_true", help="rebuild with all changes applied"
    )
    mode_group.add_argument(
        "--check", action="store_true", help="check after each load, keep the reports"
    )
    refresh_parser.set_defaults(run=_refresh)

    check_parser = subparsers.add_parser(
        "check", parents=[warehouse_args], help="run all data checks"
    )
    check_parser.set_defaults(run=_check)

    metrics_parser = subparsers.add_parser(
        "metrics", parents=[query_args], help="query named metrics"
    )
    metrics_parser.add_argument("metrics", type=_names, help="comma-separated metrics")
    metrics_parser.add_argument(
        "--group-by", type=_names, default=[], help="comma-separated dimensions"
    )
    metrics_parser.add_argument("--where", help="Spark SQL condition on dimensions")
    metrics_parser.add_argument(
        "--order", type=_names, default=[], help="--order=-NAME sorts descending"
    )
    metrics_parser.add_argument("--limit", type=int)
    metrics_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day to include"
    )
    metrics_parser.add_argument(
        "--until", type=date.fromisoformat, help="last day to include"
    )
    metrics_parser.set_defaults(run=_metrics)

    sql_parser = subparsers.add_parser(
        "sql", parents=[query_args], help="query models and reports by name"
    )
    sql_parser.add_argument("query", help="a Spark SQL query")
    sql_parser.set_defaults(run=_sql)

    stream_parser = subparsers.add_parser(
        "stream", parents=[source_args], help="keep a live table current"
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--max-files", type=int, default=Pace().max_files, help="files per batch"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, and look this often: '5 minutes'"
    )
    stream_parser.set_defaults(run=_stream)
    return parser
