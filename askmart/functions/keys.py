"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5

from askmart.functions.times import utc_date

# Key format: the delimiter between parts, the null placeholder and the suffix appended to dates.
# Changing any of these invalidates keys that downstream consumers have stored.
PART_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
MIDNIGHT_SUFFIX = " 00:00:00+00"


def surrogate_key(*parts: Column) -> Column:
    """Return the lowercase hex MD5 hash of the parts concatenated as strings; never null."""
    string_parts = [
        coalesce(part.cast("string"), lit(NULL_PLACEHOLDER)) for part in parts
    ]
    return md5(concat_ws(PART_SEPARATOR, *string_parts))


def tag_day_key(tag_name: Column, date_day: Column) -> Column:
    """Return the surrogate key for a tag and UTC day."""
    day = concat(utc_date(date_day).cast("string"), lit(MIDNIGHT_SUFFIX))
    return surrogate_key(tag_name, day)
