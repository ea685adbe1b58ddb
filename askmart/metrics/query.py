"""Validate and run metric queries."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, trunc

from askmart.functions.times import GRAINS, is_in_date_range
from askmart.metrics.definitions import STAR_SCHEMAS, StarSchema
from askmart.operators.joins import union_all
from askmart.warehouse import Warehouse

_STRING_LITERAL_PATTERN = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""")


class MetricRequestError(ValueError):
    """Raised for an invalid request, such as an unknown name or an unsupported dimension."""


def query_metrics(
    warehouse: Warehouse,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: str | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Aggregate named metrics by named dimensions, or raise ``MetricRequestError``.

    Question and tag metrics can be combined on ``metric_time``. Each fact table is aggregated
    separately first to avoid fan-out.

    Args:
        metrics: metric names from ``askmart.metrics.definitions``.
        group_by: dimension names; if empty, the result is a single row.
        where: a Spark SQL predicate on dimension names, applied before aggregation.
        order_by: result columns, descending with a leading ``-``; ``group_by`` breaks ties.
        limit: the maximum number of rows to return.
        since, until: inclusive date bounds on ``metric_time``. Unlike a predicate in
            ``where``, these are pushed down to the Parquet scan.
    """
    _validate_request(metrics, group_by, order_by, limit)
    dimensions = list(
        dict.fromkeys([*group_by, *_extract_dimension_names(where or "")])
    )

    aggregated_dfs = []
    for star in STAR_SCHEMAS:
        star_metrics = [name for name in metrics if name in star.metrics]
        if not star_metrics:
            continue
        if unsupported := ", ".join(
            name for name in dimensions if name not in star.dimensions
        ):
            raise MetricRequestError(
                f"{', '.join(star_metrics)} cannot be sliced by {unsupported}"
            )
        fact_df = _apply_filter(
            _select_fact_rows(warehouse, star, dimensions, since, until),
            dimensions,
            where,
        )
        aggregated_dfs.append(
            fact_df.groupBy(*group_by).agg(*map(star.aggregate, star_metrics))
        )

    result_df = union_all(aggregated_dfs)
    if len(aggregated_dfs) > 1:
        # Each group has at most one row per fact table, so max() only merges them into one row.
        result_df = result_df.groupBy(*group_by).agg(
            *[F.max(name).alias(name) for name in metrics]
        )
    if group_by and (order_by or limit is not None):
        result_df = result_df.orderBy(
            *map(_sort_key, dict.fromkeys([*order_by, *group_by]))
        )
    return result_df if limit is None else result_df.limit(limit)


def roll_up_time_grains(
    warehouse: Warehouse, star: StarSchema, metrics: Sequence[str]
) -> DataFrame:
    """Roll up metrics by ``grain`` and ``period_start`` from a single daily aggregation."""
    measures = sorted(
        {measure for metric in metrics for measure in star.measures_of(metric)}
    )
    day = col("metric_time")
    periods = [
        (day if grain == "day" else trunc(day, grain)).alias(grain) for grain in GRAINS
    ]
    return (
        query_metrics(warehouse, measures, ["metric_time"])
        .unpivot(measures, periods, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*map(star.roll_up, metrics))
    )


def join_time_spine(
    spine_df: DataFrame, daily_df: DataFrame, count_metrics: Sequence[str]
) -> DataFrame:
    """Left join the time spine to metrics by ``metric_time``, zero-filling ``count_metrics``."""
    metrics_df = daily_df.withColumnRenamed("metric_time", "date_day")
    return spine_df.join(metrics_df, "date_day", "left").fillna(0, list(count_metrics))


def running_total(metric: str) -> Column:
    """Return a metric's running total over the time spine, which has only one row per day."""
    window = Window.orderBy("date_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(metric).over(window)


def _validate_request(
    metrics: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int | None,
) -> None:
    if not metrics:
        raise MetricRequestError("name at least one metric")
    if unknown := [
        name
        for name in metrics
        if not any(name in star.metrics for star in STAR_SCHEMAS)
    ]:
        raise MetricRequestError(f"unknown metrics: {', '.join(unknown)}")
    columns = [*group_by, *metrics]
    if len(set(columns)) < len(columns):
        raise MetricRequestError("name each metric and dimension only once")
    if missing := [name for name in order_by if name.removeprefix("-") not in columns]:
        raise MetricRequestError(
            f"cannot order by {', '.join(missing)}: not in the result"
        )
    if limit is not None and limit < 0:
        raise MetricRequestError("the limit cannot be negative")


def _extract_dimension_names(condition: str) -> list[str]:
    """Extract the tokens in a condition that are known dimension names or contain ``__``."""
    tokens = re.findall(r"\w+", _STRING_LITERAL_PATTERN.sub(" ", condition).lower())
    return [
        t
        for t in tokens
        if "__" in t or any(t in star.dimensions for star in STAR_SCHEMAS)
    ]


def _select_fact_rows(
    warehouse: Warehouse,
    star: StarSchema,
    dimensions: Sequence[str],
    since: date | None,
    until: date | None,
) -> DataFrame:
    """Return the fact rows in the date range, with a column for each requested dimension."""
    time_column = star.times["metric_time"]
    columns = {star.dimensions[name].column for name in dimensions}
    if since or until:
        columns.add(time_column)
    fact_df = star.rows(warehouse, columns).filter(
        is_in_date_range(time_column, since, until)
    )
    return fact_df.withColumns(
        {name: star.dimensions[name].value() for name in dimensions}
    )


def _apply_filter(
    df: DataFrame, dimensions: Sequence[str], condition: str | None
) -> DataFrame:
    if not condition:
        return df
    try:
        df.select(*dimensions).filter(condition).select(expr(condition))
    except AnalysisException as error:
        raise MetricRequestError(
            f"{condition!r} is not a condition on dimensions"
        ) from error
    return df.filter(condition)


def _sort_key(name: str) -> Column:
    return desc(name[1:]) if name.startswith("-") else asc(name)
