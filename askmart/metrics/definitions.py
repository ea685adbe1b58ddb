"""Metric definitions and the dimensions each metric can be sliced by.

Dimensions are named ``<entity>__<attribute>``; a bare entity name refers to its key. A time
dimension is a UTC day, or the first day of a coarser grain given by a suffix such as ``__month``.
``metric_time`` is the primary time dimension of the metric's fact table.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from askmart.functions.times import GRAINS, period_start
from askmart.models.tags import TAG_MEASURES
from askmart.warehouse import Warehouse


class Dimension(NamedTuple):
    """A mart column, optionally truncated to a time grain."""

    column: str
    grain: str | None = None

    def value(self) -> Column:
        """Return the column expression to group and filter by."""
        return period_start(self.column, self.grain) if self.grain else col(self.column)


@dataclass(frozen=True)
class StarSchema:
    """A fact table with its metrics and the dimensions it can join without fan-out.

    ``measures`` are SQL aggregates over the fact table. A ratio divides one measure by another
    after aggregation. ``attributes`` and ``times`` map dimension names to mart columns.
    """

    rows: Callable[[Warehouse, Collection[str]], DataFrame]
    measures: Mapping[str, str]
    ratios: Mapping[str, tuple[str, str]]
    attributes: Mapping[str, str]
    times: Mapping[str, str]

    @cached_property
    def metrics(self) -> tuple[str, ...]:
        """The names of all measures and ratios."""
        return (*self.measures, *self.ratios)

    @cached_property
    def dimensions(self) -> dict[str, Dimension]:
        """All dimensions available for grouping and filtering, keyed by name."""
        dimensions = {
            name: Dimension(column) for name, column in self.attributes.items()
        }
        for name, column in self.times.items():
            dimensions[name] = Dimension(column, "day")
            dimensions |= {
                f"{name}__{grain}": Dimension(column, grain) for grain in GRAINS
            }
        return dimensions

    def measures_of(self, metric: str) -> tuple[str, ...]:
        """Return a ratio's numerator and denominator, or a simple metric's own measure."""
        return self.ratios.get(metric, (metric,))

    def aggregate(self, metric: str) -> Column:
        """Build the expression that aggregates a metric from fact rows."""
        return _build_metric_column(
            [expr(self.measures[name]) for name in self.measures_of(metric)], metric
        )

    def roll_up(self, metric: str) -> Column:
        """Build the expression that rolls up a metric from measures aggregated at a finer grain."""
        return _build_metric_column(
            [F.sum(name) for name in self.measures_of(metric)], metric
        )


def _build_metric_column(measures: list[Column], name: str) -> Column:
    return (try_divide(*measures) if len(measures) == 2 else measures[0]).alias(name)


QUESTION_STAR = StarSchema(
    rows=partial(Warehouse.question_star, keep_unmatched=True),
    measures={
        # question_id is the fact table's primary key, so counting it is an exact distinct count.
        "total_questions": "count(question_id)",
        "total_answers": "sum(answer_count)",
        "questions_with_accepted_answer": "count(accepted_answer_id)",
        "questions_with_answers": "count_if(answer_count > 0)",
        "total_views": "sum(view_count)",
        "total_comments": "sum(comment_count)",
        "total_score": "sum(score)",
        "total_favorites": "sum(favorite_count)",
    },
    ratios={
        "acceptance_rate": ("questions_with_accepted_answer", "total_questions"),
        "question_to_answer_ratio": ("total_answers", "total_questions"),
        "avg_answers_per_question": ("total_answers", "total_questions"),
        "answer_rate": ("questions_with_answers", "total_questions"),
        "avg_views_per_question": ("total_views", "total_questions"),
        "avg_comments_per_question": ("total_comments", "total_questions"),
        "avg_score_per_question": ("total_score", "total_questions"),
    },
    attributes={
        "question": "question_id",
        "user": "owner_user_id",
        "question__user": "owner_user_id",
        "question__title": "title",
        "question__body_length": "body_length",
        "question__title_length": "title_length",
        "question__has_been_edited": "has_been_edited",
        "question__has_accepted_answer": "has_accepted_answer",
        "question__tag_count": "tag_count",
        "question__tags_group": "tags_group",
        "question__tag_combination": "tag_combination",
        "question__tag_combination_volume": "tag_combination_volume",
    },
    times={
        "metric_time": "creation_date",
        "question__creation_date": "creation_date",
        "question__last_activity_date": "last_activity_date",
        "question__last_edit_date": "last_edit_date",
    },
)

TAG_STAR = StarSchema(
    rows=Warehouse.tag_star,
    measures={f"tag_{measure}": f"sum({measure})" for measure in TAG_MEASURES},
    ratios={
        "tag_acceptance_rate": (
            "tag_questions_with_accepted_answer",
            "tag_total_questions",
        ),
        "tag_question_to_answer_ratio": ("tag_total_answers", "tag_total_questions"),
    },
    attributes={
        "tag_daily": "tag_daily_id",
        "tag_daily__tag_name": "tag_name",
        "tag": "tag_id",
        "tag_daily__tag": "tag_id",
        "tag__tag_name": "catalog_name",
        "tag__tag_volume": "tag_volume",
    },
    times={"metric_time": "date_day", "tag_daily__date_day": "date_day"},
)

STAR_SCHEMAS = (QUESTION_STAR, TAG_STAR)
