"""Tables stored as plain Parquet folders, compatible with any Parquet reader."""

import json
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros
from pyspark.sql.types import StructType

from askmart.operators.joins import join_null_safe, union_all
from askmart.operators.merge import increment_totals, upsert
from askmart.operators.skew import estimate_input_bytes, repartition_small_input
from askmart.sources.folders import FILES, PARTITIONS, WHOLE, TableFolder, TableWrite
from askmart.sources.partitions import Partitioning

# A merge compacts ``is_scattered`` partitions unless their average file size exceeds this.
_SMALL_FILE_BYTES = 1 << 20


class BatchOverlap(NamedTuple):
    """Statistics on how a batch overlaps a stored table.

    Attributes:
        partitions: Partitions affected by the batch.
        rows: Number of rows in the batch.
        matched: Number of batch keys already in the table.
        newest: The batch's maximum per requested timestamp column, as in ``get_max_timestamps``.
    """

    partitions: list[int]
    rows: int
    matched: int
    newest: dict[str, int]


class StoredTable(TableFolder):
    """A table that supports full overwrites, appends and merges on ``key``.

    A merge rewrites only the old and new partitions of the batch's keys. ``append``, ``merge`` and
    ``add`` are no-ops if their label matches the table's current one, making retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        file_order: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.spark = spark
        self.key = list(key)
        self.partitioning = partitioning
        self.file_order = file_order

    def read(self) -> DataFrame:
        """Read the table. The returned DataFrame is valid until the next write."""
        state = self.state()
        if not state.version:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self._scan(self._locations(state), state)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to. Only the table's writer may call this."""
        return self._read_partitions(self._partitions_of(rows))

    def overlap(
        self,
        batch: DataFrame,
        matched: DataFrame | None = None,
        time_columns: Sequence[str] = (),
    ) -> BatchOverlap:
        """Look up a batch's keys across the table, reading only the key and partitioning columns.

        The table is not scanned if its rows with those keys are passed as ``matched``.
        """
        if matched is None:
            matched = join_null_safe(
                self.read(), batch.select(*self.key), self.key, "left_semi"
            )
        partition = self._partition(batch).alias("partition")
        incoming = batch.select(partition, lit(False).alias("old"), *time_columns)
        existing = matched.select(partition, lit(True).alias("old"))
        max_exprs = [unix_micros(F.max(name)).alias(name) for name in time_columns]
        grouped = union_all([incoming, existing]).groupBy("partition", "old")
        stats = grouped.agg(count("*").alias("rows"), *max_exprs).collect()
        row_counts = [
            sum(row.rows for row in stats if row.old == is_old)
            for is_old in (False, True)
        ]
        partition_maxima = {
            name: [row[name] for row in stats if row[name] is not None]
            for name in time_columns
        }
        max_timestamps = {
            name: max(micros) for name, micros in partition_maxima.items() if micros
        }
        return BatchOverlap(
            sorted({row.partition for row in stats}), *row_counts, max_timestamps
        )

    def replace(self, rows: DataFrame, label: str = "", **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.publish(self._stage(rows, WHOLE), label, **notes)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` to a table that has no merge key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; merge into it instead")
        if self._lacks(label):
            file_pattern = PARTITIONS + FILES if self.partitioning else FILES
            self.publish(
                self._stage(rows, file_pattern if self.exists() else WHOLE), label
            )

    def merge(
        self, batch: DataFrame, label: str = "", deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key, or delete the key where ``deleted`` is true."""
        if self._lacks(label):
            self.publish(self.stage_merge(batch, deleted), label)

    def add(self, increments: DataFrame, label: str) -> None:
        """Add ``increments``, one row per key, to the stored totals."""
        if self.exists() and self._lacks(label):
            increments = increment_totals(
                self.read_near(increments), increments, self.key
            )
        self.merge(increments, label)

    def stage_merge(
        self,
        batch: DataFrame,
        deleted: Column | bool = False,
        partitions: Collection[int] | None = None,
    ) -> TableWrite:
        """Stage a merge without publishing it. Pass the affected ``partitions`` if known."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge on")
        if not self.exists():
            return self._stage(batch.filter(~lit(deleted).eqNullSafe(True)), WHOLE)
        if partitions is None:
            can_change_partition = (
                self.partitioning and self.partitioning.column not in self.key
            )
            partitions = (
                self.overlap(batch).partitions
                if can_change_partition
                else self._partitions_of(batch)
            )
        existing = self._read_partitions(partitions)
        is_compacted = self._is_gathered(existing)
        if is_compacted:
            name = self.partitioning.name
            batch = batch.withColumn(name, self._partition(batch)).hint(
                "rebalance", name
            )
        merged = upsert(existing, batch, self.key, deleted)
        unit = PARTITIONS if self.partitioning else WHOLE
        return self._stage(merged, unit, partitions, is_compacted)

    def _is_gathered(self, existing: DataFrame) -> bool:
        """Return whether ``is_scattered`` data is compacted, so only new rows need a shuffle."""
        if not (self.partitioning and self.partitioning.is_scattered):
            return False
        return (
            estimate_input_bytes(existing)
            > len(existing.inputFiles()) * _SMALL_FILE_BYTES
        )

    def _stage(
        self,
        rows: DataFrame,
        unit: str,
        partitions: Collection[int] = (),
        is_compacted: bool = False,
    ) -> TableWrite:
        self.finish_publishing()
        spec = self.partitioning
        granularity = (
            spec.detail_for(rows) if spec and unit == WHOLE else self.state().detail
        )
        write, staging_dir = self._begin(unit, rows.schema.json(), granularity)
        partition_columns = [spec.name] if spec else []

        output = (
            rows.withColumn(spec.name, spec.value(rows, granularity)) if spec else rows
        )
        if spec and spec.is_scattered and not is_compacted:
            output = output.hint("rebalance", spec.name)
        elif spec and unit == WHOLE:
            output = repartition_small_input(output, spec.name)
        if self.file_order:
            output = output.sortWithinPartitions(*partition_columns, *self.file_order)
        output.write.parquet(
            staging_dir, partitionBy=partition_columns, compression="zstd"
        )

        if spec:
            # Emptied partitions must be overwritten too, and an empty table must keep its schema.
            written = self._storage.matching(staging_dir, PARTITIONS)
            expected = self._names([0] if unit == WHOLE and not written else partitions)
            for name in set(expected) - set(written):
                rows.limit(0).write.parquet(staging_dir + name)
        return write

    def _lacks(self, label: str) -> bool:
        self.finish_publishing()
        return not label or label != self.state().label

    def _partition(self, rows: DataFrame) -> Column:
        return (
            self.partitioning.value(rows, self.state().detail)
            if self.partitioning
            else lit(0)
        )

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        if not self.partitioning:
            return []
        return [
            row[0] for row in rows.select(self._partition(rows)).distinct().collect()
        ]

    def _read_partitions(self, partitions: Collection[int]) -> DataFrame:
        self.finish_publishing()
        if not self.partitioning:
            return self.read()
        partition_dirs = [self.path + name for name in self._names(partitions)]
        return self._scan(
            list(filter(self._storage.exists, partition_dirs)), self.state()
        )

    def _names(self, partitions: Collection[int]) -> list[str]:
        return [f"/{self.partitioning.name}={value}" for value in partitions]

    def _scan(self, locations: Sequence[str], state: TableWrite) -> DataFrame:
        schema = StructType.fromJson(json.loads(state.schema))
        return self.spark.read.schema(schema).parquet(*locations).select(*schema.names)
