"""Shared storage access and materialization of intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from askmart.operators.skew import estimate_input_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


class Storage:
    """Wrapper around a location's Hadoop FileSystem, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at ``location``."""
        return self._files.exists(self._path(location))

    def is_file(self, location: str) -> bool:
        """Return whether ``location`` is a file."""
        return self._files.isFile(self._path(location))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths matching the glob ``folder + pattern``, minus the ``folder`` prefix."""
        statuses = self._files.globStatus(self._path(folder + pattern)) or []
        split_paths = [
            status.getPath().toString().rsplit("/", pattern.count("/"))
            for status in statuses
        ]
        return ["".join(f"/{name}" for name in parts[1:]) for parts in split_paths]

    def read_text(self, location: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._path(location))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path(location), False)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to ``target``, which must not already exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary(self, folder: str) -> None:
        """Create a folder that is deleted when the application exits."""
        self._files.mkdirs(self._path(folder))
        self._files.deleteOnExit(self._path(folder))

    def remove_own(self, location: str) -> None:
        """Recursively delete a file or folder that the caller created during this run."""
        self._files.delete(self._path(location), True)
        self._files.cancelDeleteOnExit(self._path(location))


def files_mark(rows: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's input files, based on their paths and total size."""
    paths_hash = sha256("\n".join(sorted(rows.inputFiles())).encode()).hexdigest()
    return f"{estimate_input_bytes(rows)} bytes in files {paths_hash}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the checkpoint folder, deleted when the application exits."""
    folder = f"{_get_checkpoint_folder(spark)}/askmart-{uuid4().hex}"
    Storage(spark, folder).make_temporary(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates lineage and survives executor loss. Parquet also enables column pruning and
    provides an accurate size, which Spark uses to decide whether to broadcast the result.
    """
    return _write_and_scan(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, reading them back with ``spark`` if given."""
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_scan(rows, spark, folder)
    finally:
        Storage(spark, folder).remove_own(folder)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a ``materialize`` function whose scratch tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def iterate(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing each result and then deleting the previous one."""
    df = start
    with ExitStack() as stack:
        for _ in range(iterations - 1):
            with stack.pop_all():
                df = stack.enter_context(materialized(step(df)))
        return materialize(step(df)) if iterations else start


def _write_and_scan(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
