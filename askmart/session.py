"""Spark session setup and concurrent job submission."""

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

# Results do not depend on these settings. They provide readable timestamps, Parquet row group
# skipping on timestamp columns, and skew handling even for joins that feed an aggregation.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    name: str = "askmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying any recommended settings that are not already set."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker."""
    return spark.tvf.inline(
        from_json(lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
