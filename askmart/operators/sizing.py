"""Task sizing for data that is much larger in memory than on disk.

Spark sizes tasks and chooses broadcasts by compressed bytes. An id takes about a byte in a file, a
few in a shuffle and fifty or more in a hash table, and text expands many times when it is sorted.
These context managers only change how actions divide their work, never the results.
"""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from askmart.operators.joins import union_all

# Target number of input rows per partition when shuffling ids.
ROWS_PER_TASK_SETTING = "spark.askmart.shuffle.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_MIB = 1 << 20
_SCAN_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * _MIB,
    "spark.sql.files.openCostInBytes": _MIB // 2,
}
# A row group cannot be split, so write row groups that are smaller than an input split.
_ROW_GROUP_SETTINGS = {"parquet.block.size": 8 * _MIB}
_ID_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * _MIB,
    "spark.sql.autoBroadcastJoinThreshold": _MIB // 2,
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each task can sort its input in memory."""
    return _override_settings(
        spark,
        _get_lower_size_settings(spark, _SCAN_SIZE_SETTINGS) | _ROW_GROUP_SETTINGS,
    )


@contextmanager
def sized_for_ids(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily bound the task size of joins and aggregations on the ids of ``inputs``.

    Counts the input rows, which for Parquet files reads only the footers.
    """
    spark = inputs[0].sparkSession
    row_count = union_all(df.select() for df in inputs).count()
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = max(
        math.ceil(row_count / rows_per_task),
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
    )
    settings = _get_lower_size_settings(spark, _ID_SHUFFLE_SETTINGS) | {
        _SHUFFLE_PARTITIONS_SETTING: num_partitions
    }
    with limit_split_size(spark), _override_settings(spark, settings):
        yield


def _get_lower_size_settings(
    spark: SparkSession, sizes: Mapping[str, int]
) -> dict[str, int]:
    """Return the size settings that are lower than the session's current values."""
    return {
        key: size
        for key, size in sizes.items()
        if size < _parse_bytes(spark.conf.get(key))
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
