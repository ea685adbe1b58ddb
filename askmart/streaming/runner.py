"""Write a stream to a stored table with exactly-once semantics.

Spark's checkpoint records which files make up each batch and replays an unfinished batch after a
restart. Writes are idempotent: each carries its batch's label, so a replay skips completed writes.
No stream uses a watermark, because posts can arrive years late and must not be dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askmart.sources.files import materialized
from askmart.sources.readers import stream_source
from askmart.sources.tables import StoredTable
from askmart.warehouse import Warehouse

# State grows with the number of keys, so it is kept on disk unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an ``interval``, such as ``"5 minutes"``, a stream processes all available files and
    stops. On restart, it resumes with the files that have arrived since.
    """

    max_files: int = 1_000
    interval: str | None = None

    def read(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Read a raw table as a stream, with at most ``max_files`` files per trigger."""
        options = {"maxFilesPerTrigger": str(self.max_files)}
        return stream_source(warehouse.spark, source, warehouse.source_dir, options)


def run_stream(
    stream: DataFrame,
    target: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
    config: Pace,
) -> DataFrame:
    """Run ``stream``, passing each batch of new or updated rows and its label to ``write_batch``.

    Returns the ``target`` table once the stream stops. The checkpoint is stored next to that table.
    """
    spark = target.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the streaming state exactly once, whether downstream
        # steps read it several times or, in a replay, not at all.
        with materialized(batch, spark) as materialized_batch:
            write_batch(materialized_batch, f"batch-{batch_id}")

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(spark):
        query = writer.start(checkpointLocation=f"{target.work_folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        write_batch(spark.createDataFrame([], stream.schema).limit(0), "no-files-yet")
    return target.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
