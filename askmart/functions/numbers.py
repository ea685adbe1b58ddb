"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit, rpad, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(total: Column, count: Column, decimals: int = 2) -> Column:
    """Return ``total / count`` rounded half away from zero; ``count`` must be positive."""
    scale = 10**decimals
    scaled_ratio = integer_divide(
        F.abs(total).cast("decimal(25, 0)") * (2 * scale) + count, count * 2
    )
    return when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def power_of_ten_floor(value: Column) -> Column:
    """Round a positive integer down to the nearest power of ten."""
    return rpad(lit("1"), length(value.cast("string")), "0").cast("long")
