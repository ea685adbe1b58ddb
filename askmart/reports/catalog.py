"""Registry of the eight standard reports, with their inputs and output sort order."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askmart.reports import profiles, rankings, trends
from askmart.session import run_concurrently
from askmart.sources.files import scratch_tables
from askmart.warehouse import Warehouse

REPORTS_LAYER = "reports"

SharedCounts = Callable[[Warehouse], DataFrame]

_COHORT_COLUMNS = ("tags_group", "tag_count", "has_accepted_answer")


class Report(NamedTuple):
    """A report definition.

    Attributes:
        compute: Builds the report from a warehouse and any report options.
        order: Columns to sort the output by.
        shared: Builds an aggregate shared with other reports. When they are published together,
            it is computed once and passed to each as the ``counts`` option.
    """

    compute: Callable[..., DataFrame]
    order: tuple[str, ...]
    shared: SharedCounts | None = None


def _from_tag_star(report_fn: Callable[..., DataFrame]):
    return lambda warehouse, **options: report_fn(
        warehouse.tag_star(["tag_name"]), **options
    )


def _from_question_star(report_fn: Callable[..., DataFrame], *attributes: str):
    columns = [*attributes, "has_accepted_answer"]
    return lambda warehouse, **options: report_fn(
        warehouse.question_star(columns), **options
    )


def _from_cohort(report_fn: Callable[..., DataFrame]):
    def compute(
        warehouse: Warehouse, counts: DataFrame | None = None, **options
    ) -> DataFrame:
        questions = warehouse.question_star(_COHORT_COLUMNS)
        return report_fn(
            questions, trends.Cohort(warehouse.run_date, **options), counts
        )

    return compute


def _compute_cohort_counts(warehouse: Warehouse) -> DataFrame:
    questions = warehouse.question_star(_COHORT_COLUMNS)
    return trends.Cohort(warehouse.run_date).yearly_outcomes(
        questions, col("tags_group")
    )


def _compute_bucket_counts(warehouse: Warehouse) -> DataFrame:
    buckets = profiles.LENGTH_BUCKETS | profiles.ENGAGEMENT_BUCKETS
    questions = warehouse.question_star([*buckets, "has_accepted_answer"])
    return profiles.compute_bucket_counts(questions, buckets)


REPORTS = {
    "tag_performance": Report(
        _from_tag_star(rankings.tag_performance),
        order=(rankings.POSITION_COLUMN,),
    ),
    "tag_combination_performance": Report(
        _from_question_star(
            rankings.tag_combination_performance, "tags_group", "tag_count"
        ),
        order=(rankings.POSITION_COLUMN,),
    ),
    "yoy_answer_ratio": Report(
        _from_cohort(trends.yoy_answer_ratio),
        order=("question_year",),
        shared=_compute_cohort_counts,
    ),
    "yoy_acceptance_rate": Report(
        _from_cohort(trends.yoy_acceptance_rate),
        order=("question_year",),
        shared=_compute_cohort_counts,
    ),
    "yoy_tag_comparison": Report(
        _from_cohort(trends.yoy_tag_comparison),
        order=("tag", "question_year"),
        shared=_compute_cohort_counts,
    ),
    "content_length_profile": Report(
        _from_question_star(profiles.content_length_profile, *profiles.LENGTH_BUCKETS),
        order=("quality", "decile"),
        shared=_compute_bucket_counts,
    ),
    "discrete_quality_profile": Report(
        _from_question_star(
            profiles.discrete_quality_profile, *profiles.DISCRETE_ATTRIBUTES
        ),
        order=("quality", "bucket"),
    ),
    "engagement_profile": Report(
        _from_question_star(profiles.engagement_profile),
        order=("quality", "decile"),
        shared=_compute_bucket_counts,
    ),
}


def run_report(warehouse: Warehouse, name: str, **options) -> DataFrame:
    """Compute a report, publish it to the reports layer and return it.

    Ranking reports publish only ranked rows, but return both ranked and unranked rows.
    """
    report = REPORTS[name]
    table = warehouse.table(name, REPORTS_LAYER)
    df = report.compute(warehouse, **options)
    if rankings.POSITION_COLUMN in df.columns:
        table.replace(df.dropna(subset=rankings.POSITION_COLUMN).orderBy(*report.order))
        return df
    # The other reports have one row per year or bucket, too few to need a distributed sort.
    table.replace(df.repartition(1).sortWithinPartitions(*report.order))
    return table.read().coalesce(1).orderBy(*report.order)


def publish_reports(warehouse: Warehouse) -> None:
    """Publish all reports from published marts, joining the question star schema only once."""
    warehouse.publish_question_star()
    aggregates = dict.fromkeys(report.shared for report in REPORTS.values())
    run_concurrently(
        warehouse.spark, partial(_publish_report_group, warehouse), aggregates
    )


def _publish_report_group(warehouse: Warehouse, shared: SharedCounts | None) -> None:
    """Publish the reports that use the ``shared`` aggregate; ``None`` selects those without one."""
    with scratch_tables() as materialize:
        options = {"counts": materialize(shared(warehouse))} if shared else {}
        for name, report in REPORTS.items():
            if report.shared is shared:
                run_report(warehouse, name, **options)


def create_report_views(warehouse: Warehouse) -> None:
    """Register each published report as a sorted temporary view of the same name."""
    for name, report in REPORTS.items():
        table = warehouse.table(name, REPORTS_LAYER)
        if table.exists():
            table.read().orderBy(*report.order).createOrReplaceTempView(name)
