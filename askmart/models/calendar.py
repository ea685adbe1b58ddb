"""Daily time spine model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, expr, lit, sequence

from askmart.functions.times import FORUM_START

FIRST_DAY = FORUM_START.date()


def time_spine(
    spark: SparkSession, run_date: date, start: date = FIRST_DAY
) -> DataFrame:
    """Return one row per day from ``start`` to one year after ``run_date``, inclusive."""
    days = sequence(lit(start), add_months(lit(run_date), 12), expr("INTERVAL 1 DAY"))
    return spark.tvf.explode(days).toDF("date_day")
