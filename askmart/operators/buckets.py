"""Exact equal-count buckets, equivalent to ``NTILE``, without sorting the rows.

Rows are aggregated into *cells*, initially one per value. A running total over the cells assigns
each to a bucket. Only the few cells that span a bucket boundary are split further: into
progressively narrower id ranges, and into single ids once they are small. Every step is a scan
with partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64

from askmart.functions.numbers import integer_divide
from askmart.operators.joins import union_all
from askmart.operators.ordering import scan_groups
from askmart.sources.files import materialize

# A cell that spans a bucket boundary is split into about this many id ranges, unless all such
# cells together have few enough rows to assign buckets row by row.
_NUM_ID_RANGES = 1_000
_SMALL_ROW_COUNT = 50_000


def aggregate_ntile_cells(
    df: DataFrame,
    by: str,
    value_col: str,
    id_col: str,
    num_buckets: Column | int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute partial ``aggregates`` per group and bucket, ordering by ``value_col``, ``id_col``.

    Each output row covers one combination of ``by``, ``value_col`` and ``bucket``; roll them up to
    get whole buckets. ``id_col`` must be a unique integer, and there should be only a few groups.
    """
    id_range = struct(F.min(id_col).alias("low"), F.max(id_col).alias("high")).alias(
        "ids"
    )
    agg_exprs = [count("*").alias("_rows"), id_range, *aggregates]
    first_bucket = _bucket_for_index(col("_seen") - col("_rows"), num_buckets)
    last_bucket = _bucket_for_index(col("_seen") - 1, num_buckets)

    order, resolved_cells = [value_col], []
    cells = materialize(df.groupBy(by, value_col).agg(*agg_exprs))
    while id_col not in order:
        # At most one cell per boundary is collected. A hash collision only splits an extra cell.
        cell_hash = xxhash64(by, *order)
        boundary_cells = (
            _with_running_count([cells, *resolved_cells], by, order)
            .filter(first_bucket != last_bucket)
            .select(cell_hash.alias("name"), "_rows", "ids")
            .collect()
        )
        if not boundary_cells:
            break
        needs_split = cell_hash.isin([cell.name for cell in boundary_cells])
        resolved_cells.append(cells.filter(~needs_split))
        df = df.filter(needs_split)
        range_width = (
            max(cell.ids.high - cell.ids.low for cell in boundary_cells)
            // _NUM_ID_RANGES
            + 1
        )
        if (
            range_width > 1
            and sum(cell["_rows"] for cell in boundary_cells) > _SMALL_ROW_COUNT
        ):
            order.append(f"_range_{len(order)}")
            df = df.withColumn(order[-1], integer_divide(col(id_col), range_width))
        else:
            order.append(id_col)
        cells = materialize(df.groupBy(by, *order).agg(*agg_exprs))

    bucketed = _with_running_count([cells, *resolved_cells], by, order).withColumn(
        "bucket", first_bucket
    )
    return bucketed.drop(*order[1:], "_rows", "ids", "_seen", "_size")


def _with_running_count(
    cells: Sequence[DataFrame], by: str, order: Sequence[str]
) -> DataFrame:
    row_count = col("_rows")
    return scan_groups(
        union_all(cells),
        by,
        order,
        running={"_seen": row_count},
        total={"_size": row_count},
    )


def _bucket_for_index(index: Column, num_buckets: Column | int) -> Column:
    """Return the 1-based bucket for the 0-based row ``index``; larger buckets come first."""
    base_size = integer_divide(col("_size"), num_buckets)
    num_large_buckets = col("_size") % num_buckets
    large_bucket_index = when(
        index < num_large_buckets * (base_size + 1),
        integer_divide(index, base_size + 1),
    )
    return (
        large_bucket_index.otherwise(
            integer_divide(index - num_large_buckets, base_size)
        )
        + 1
    )
