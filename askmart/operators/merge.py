"""Incremental load operators: lookback filtering, deduplication and upserts by key."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from askmart.functions.times import MICROS_PER_DAY
from askmart.operators.joins import join_null_safe


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, from a batch or a stream.

    Partial aggregation reduces keys with many versions before the shuffle.
    """
    values = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(values, version_col).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*df.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    deleted: Column | bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing rows with matching keys and inserting the rest.

    The batch must have at most one row per key. Rows where ``deleted`` is true delete their key.
    """
    # Spark would push an anti join below the target's projections and shuffle the wide text
    # columns before they are reduced to lengths. An outer join is not pushed down.
    batch_keys = batch.select(*keys, lit(True).alias("_replaced"))
    unchanged = join_null_safe(target, batch_keys, keys, "left").filter(
        col("_replaced").isNull()
    )
    upserts = batch.filter(~lit(deleted).eqNullSafe(True)).select(*target.columns)
    return unchanged.drop("_replaced").unionByName(upserts)


def increment_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, summing every non-key column."""
    existing = join_null_safe(totals, increments.select(*keys), keys, "left_semi")
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    return increments.unionByName(existing).groupBy(*keys).agg(*sums)


def get_max_timestamps(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return each column's maximum in epoch microseconds, omitting columns with no values."""
    maxima = df.agg(*[unix_micros(F.max(name)).alias(name) for name in columns]).first()
    return {
        name: micros for name, micros in maxima.asDict().items() if micros is not None
    }


def within_lookback(watermarks: Mapping[str, int], days: float) -> Column:
    """Return a condition that is true where any column is at most ``days`` before its watermark.

    The bounds are literals, so predicate pushdown can skip older Parquet row groups.
    """
    lookback_micros = round(days * MICROS_PER_DAY)
    conditions = [
        col(name) >= timestamp_micros(lit(micros - lookback_micros))
        for name, micros in watermarks.items()
    ]
    return reduce(operator.or_, conditions, lit(False))
