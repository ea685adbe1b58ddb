"""Exact running totals, lags, ranks and quantiles over groups of any size.

A window function sends each group to one task. Here a hot group is range-partitioned by its sort
order into consecutive *slices*. The window runs within each slice, and a small table of slice
summaries carries over the contributions of the other slices. Slice boundaries affect only load
balancing, never the result.

Sort order is always ascending with nulls first; negate a number to sort it descending.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from askmart.operators.joins import join_null_safe
from askmart.operators.skew import detect_hot_keys, isin_null_safe, compute_split_counts
from askmart.sources.files import materialize

_SLICE_COLUMN = "_slice"


class _ScanSpec(NamedTuple):
    """Window columns to add, as mappings from output name to input expression."""

    running: Mapping[str, Column]
    total: Mapping[str, Column]
    previous: Mapping[str, Column]

    def over(
        self, rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in self.running.items()
            }
            | {
                name: F.sum(value).over(full_window)
                for name, value in self.total.items()
            }
            | {name: lag(value).over(window) for name, value in self.previous.items()}
        )


def scan_groups(
    rows: DataFrame,
    by: str,
    order: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    attach: DataFrame | None = None,
    distinct: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add running totals, group totals and lag columns, handling skewed groups.

    Args:
        by: the grouping column; null is treated as its own group.
        order: columns that sort each group without ties.
        running: new columns that sum a non-null value up to and including the current row.
        total: new columns that sum a non-null value over the whole group.
        previous: new columns that hold a value from the previous row, null for the first row.
        attach: one row per group, left-joined on ``by`` without an extra shuffle.
        distinct: drop exact duplicates first, which needs an extra shuffle only for hot groups.
        probe: a cheaper DataFrame with a similar ``by`` distribution, used to detect hot groups.
    """
    spec = _ScanSpec(running or {}, total or {}, previous or {})
    hot_key_sizes = detect_hot_keys(rows if probe is None else probe, by)
    is_hot = isin_null_safe(by, hot_key_sizes)

    regular_rows = rows.filter(~is_hot)
    hot_rows = rows.filter(is_hot)
    if distinct:
        regular_rows = regular_rows.repartition(by).distinct()
        hot_rows = hot_rows.distinct()
    if attach is not None:
        regular_rows = regular_rows.join(attach, by, "left")
    regular_rows = spec.over(regular_rows, [by], order)
    if not hot_key_sizes:
        return regular_rows

    (num_slices,) = compute_split_counts(
        rows.sparkSession, [sum(hot_key_sizes.values())]
    )
    hot_rows = _scan_in_slices(hot_rows, by, order, spec, num_slices)
    if attach is not None:
        # Safe to broadcast: one row per hot group, so at most a few per shuffle partition.
        hot_rows = hot_rows.join(broadcast(attach.filter(is_hot)), by, "left")
    return regular_rows.unionByName(hot_rows)


def _scan_in_slices(
    rows: DataFrame, by: str, order: Sequence[str], spec: _ScanSpec, num_slices: int
) -> DataFrame:
    # Spark resamples for each range partitioning, so materialize to keep the slices stable.
    partitioned = rows.repartitionByRange(num_slices, by, *order)
    sliced = materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    numbered_spec = spec._replace(running={**spec.running, "_place": lit(1)})
    slice_results = numbered_spec.over(sliced, [by, _SLICE_COLUMN], order)
    # Safe to broadcast: one row per slice of a group, so at most a few per shuffle partition.
    slice_carries = broadcast(_compute_slice_carry(sliced, by, order, spec))
    carry = col("_carry")
    is_first_in_slice = col("_place") == 1
    sums = {name: col(name) + carry[name] for name in (*spec.running, *spec.total)}
    lags = {
        name: when(is_first_in_slice, carry[name]).otherwise(col(name))
        for name in spec.previous
    }
    joined = join_null_safe(slice_results, slice_carries, [by, _SLICE_COLUMN], "inner")
    return joined.withColumns(sums | lags).drop(_SLICE_COLUMN, "_place", "_carry")


def _compute_slice_carry(
    sliced: DataFrame, by: str, order: Sequence[str], spec: _ScanSpec
) -> DataFrame:
    """Compute each slice's sum offsets and lag values from the other slices of its group."""
    sums = {**spec.running, **spec.total}
    summary_expr = struct(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            max_by(value, struct(*order)).alias(name)
            for name, value in spec.previous.items()
        ],
    )
    summary = col("_own")
    cross_slice_spec = _ScanSpec(
        *[{name: summary[name] for name in columns} for columns in spec]
    )
    summaries = sliced.groupBy(by, _SLICE_COLUMN).agg(summary_expr.alias("_own"))
    carry = struct(
        *[(col(name) - summary[name]).alias(name) for name in sums], *spec.previous
    )
    return cross_slice_spec.over(summaries, [by], [_SLICE_COLUMN]).select(
        by, _SLICE_COLUMN, carry.alias("_carry")
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order`` must have no ties."""
    sort_keys = {f"_order_{index}": column for index, column in enumerate(order)}
    keyed = rows.withColumns({"_all": lit(0), **sort_keys})
    numbered = scan_groups(keyed, "_all", list(sort_keys), running={output_col: lit(1)})
    return numbered.drop("_all", *sort_keys)


def with_descending_rank(
    rows: DataFrame, by: str, value_col: str, output_col: str
) -> DataFrame:
    """Rank rows in their group: 1 plus the number of rows with a strictly higher ``value_col``."""
    value_counts = rows.groupBy(by, value_col).agg(F.count("*").alias("_ties"))
    value_counts = value_counts.withColumn("_negated", -col(value_col))
    cumulative = scan_groups(
        value_counts, by, ["_negated"], running={"_reached": col("_ties")}
    )
    ranks = cumulative.select(
        by, value_col, (col("_reached") - col("_ties") + 1).alias(output_col)
    )
    return join_null_safe(rows, ranks, [by, value_col], "inner")


def exact_quantiles(
    histogram: DataFrame,
    by: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at position ``ceil(n * quantile)`` per group of n, without interpolation.

    ``histogram`` has one row per group and value, with its frequency in ``weight_col``.
    """
    count = col(weight_col)
    cumulative = scan_groups(
        histogram, by, [value_col], running={"_seen": count}, total={"_size": count}
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_quantile = (
            col("_seen") * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return cumulative.groupBy(by).agg(
        *[
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
    )
