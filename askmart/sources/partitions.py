"""Partitioning schemes for stored tables. A merge can rewrite each partition independently."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull
from pyspark.sql.types import DateType

from askmart.functions.times import utc_date
from askmart.operators.skew import estimate_input_bytes

PERIOD, BUCKET = "period", "bucket"

# Partition granularity overrides for new tables. By default it is derived from the input size.
PERIOD_SETTING = "spark.askmart.table.period"
BUCKETS_SETTING = "spark.askmart.table.buckets"

_GIB = 1 << 30
# Minimum input size at which each period is selected.
_PERIOD_MIN_BYTES = {"day": 1_024 * _GIB, "month": 16 * _GIB, "year": 0}
_MIN_BUCKETS, _MAX_BUCKETS = 4, 4_096


class Partitioning(NamedTuple):
    """Partitioning by the UTC ``PERIOD`` of a timestamp or date, or a column's hash ``BUCKET``.

    Attributes:
        is_scattered: Whether an upstream shuffle leaves every task with rows from every table
            partition. If so, rows are rebalanced before writing to avoid small files.
    """

    name: str
    column: str
    is_scattered: bool = False

    def detail_for(self, df: DataFrame) -> str | int:
        """Choose the partition granularity (period or number of buckets) for a new table."""
        conf = df.sparkSession.conf
        input_bytes = estimate_input_bytes(df)
        if self.name == BUCKET:
            default = min(max(input_bytes // _GIB, _MIN_BUCKETS), _MAX_BUCKETS)
            return int(conf.get(BUCKETS_SETTING, str(default)))
        default = next(
            period
            for period, min_bytes in _PERIOD_MIN_BYTES.items()
            if input_bytes >= min_bytes
        )
        if (period := conf.get(PERIOD_SETTING, default)) not in _PERIOD_MIN_BYTES:
            raise ValueError(
                f"{PERIOD_SETTING} must be one of {', '.join(_PERIOD_MIN_BYTES)}"
            )
        return period

    def value(self, df: DataFrame, granularity: str | int) -> Column:
        """Return the partition value: a hash bucket, or a period like 2025, 202509 or 20250930.

        Null timestamps and dates map to period 0.
        """
        if self.name == BUCKET:
            return pmod(xxhash64(self.column), granularity)
        is_date = df.schema[self.column].dataType == DateType()
        day = col(self.column) if is_date else utc_date(self.column)
        year = F.year(day).cast("long")
        month = year * 100 + F.month(day)
        return zeroifnull(
            {"year": year, "month": month, "day": month * 100 + F.day(day)}[granularity]
        )
