"""Detect skewed keys and salt them to distribute their rows across tasks."""

import logging
import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_log = logging.getLogger(__name__)

# A key with more rows than this setting is divided into splits of roughly that size.
ROWS_PER_SPLIT_SETTING = "spark.askmart.skew.rowsPerPiece"
DEFAULT_ROWS_PER_SPLIT = 50_000

# A few splits per shuffle partition are enough to balance the tasks.
_SPLITS_PER_PARTITION = 8

SALT_COLUMN = "_salt"

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLES_PER_SPLIT = 100
# Skip sampling if the input is too small to fill one split even at this minimum row size.
_MIN_BYTES_PER_ROW = 8
# Spark's default minimum file split size per task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

KeyValue = int | str | None


def compute_split_counts(spark: SparkSession, row_counts: Iterable[int]) -> list[int]:
    """Return the number of splits to use for each row count."""
    rows_per_split = _get_rows_per_split(spark)
    max_splits = _get_max_splits(spark)
    return [
        min(math.ceil(row_count / rows_per_split), max_splits)
        for row_count in row_counts
    ]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input tables, excluding those of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input too small to be read in parallel, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = max(estimate_size_bytes(df), estimate_input_bytes(df))
    return (
        df.repartition(cores, *columns) if size_bytes < cores * _MIN_SPLIT_BYTES else df
    )


def detect_hot_keys(df: DataFrame, key: str) -> dict[KeyValue, int]:
    """Return estimated row counts for the hot keys of an integer or string column, including null.

    Runs one Spark job on a sample of the column, unless the input is very small. The estimates
    only affect how work is distributed, so sampling error never changes query results.
    """
    threshold = _get_rows_per_split(df.sparkSession)
    if estimate_size_bytes(df) < threshold * _MIN_BYTES_PER_ROW:
        return {}
    fraction = min(1.0, _SAMPLES_PER_SPLIT / threshold)
    grouped_sample = df.select(key).sample(fraction, seed=0).groupBy(key)
    return get_hot_keys_from_counts(
        grouped_sample.agg(ceil(count("*") / fraction).alias("_rows")), key, "_rows"
    )


def get_hot_keys_from_counts(
    counts_df: DataFrame, key: str, count_column: str
) -> dict[KeyValue, int]:
    """Return the hot keys and their row counts from a DataFrame of per-key counts.

    The number of keys is capped at the maximum splits per shuffle. Any omitted key is no larger
    than those returned, so it fits in one split, a small fraction of a shuffle partition.
    """
    spark = counts_df.sparkSession
    hot_keys_df = counts_df.select(key, count_column).filter(
        col(count_column) > _get_rows_per_split(spark)
    )
    row_counts = dict(
        hot_keys_df.orderBy(desc(count_column)).take(_get_max_splits(spark))
    )
    if row_counts:
        _log.info(
            "%d hot values of %s hold about %d rows",
            len(row_counts),
            key,
            sum(row_counts.values()),
        )
    return row_counts


def isin_null_safe(key: str, values: Collection[KeyValue]) -> Column:
    """Test whether the column is in ``values``, which may include null. Never returns null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        in_values | col(key).isNull()
        if None in values
        else in_values & col(key).isNotNull()
    )


@dataclass(frozen=True)
class Salting:
    """Salt counts for the hot values of a join key. All other values use a single salt."""

    key: str
    salts: dict[KeyValue, int]

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "Salting":
        """Build a ``Salting`` from the distribution of ``key`` in ``df``."""
        return cls.of_sizes(df.sparkSession, key, detect_hot_keys(df, key))

    @classmethod
    def of_sizes(
        cls, spark: SparkSession, key: str, row_counts: Mapping[KeyValue, int]
    ) -> "Salting":
        """Build a ``Salting`` from the row count of each hot key."""
        return cls(
            key,
            dict(
                zip(
                    row_counts,
                    compute_split_counts(spark, row_counts.values()),
                    strict=True,
                )
            ),
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the salted side to the replicated side."""
        return [self.key, SALT_COLUMN] if self.salts else [self.key]

    def scatter(self, df: DataFrame, row_id: str) -> DataFrame:
        """Salt each row by hashing ``row_id``, so that task retries are deterministic."""
        if not self.salts:
            return df
        salt = pmod(xxhash64(row_id), self._salt_count()).cast("int")
        # Make the salt non-nullable, or Spark would recompute it in a null filter below the join.
        return df.withColumn(SALT_COLUMN, coalesce(salt, lit(0)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.salts:
            return df
        return df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        key = col(self.key)
        salt_count = when(key.isNull(), self.salts.get(None, 1))
        non_null_salts = {
            value: salts for value, salts in self.salts.items() if value is not None
        }
        if non_null_salts:
            salt_count_map = create_map(
                *map(lit, chain.from_iterable(non_null_salts.items()))
            )
            salt_count = salt_count.when(
                isin_null_safe(self.key, non_null_salts),
                element_at(salt_count_map, key),
            )
        return salt_count.otherwise(1)


def _get_max_splits(spark: SparkSession) -> int:
    return _SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_rows_per_split(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT)))
