"""Apply vectorised Python functions to text columns in small Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmart.operators.skew import repartition_small_input

Batches = Iterable[pa.RecordBatch]

# This batch size keeps working arrays in the CPU cache. A fixed per-row overhead also limits the
# row count of batches with very short texts.
_BATCH_BYTES = 512 * 1024
_ROW_BYTES = 256

# Arrays summed across tasks are shuffled in this many slices, each reduced independently.
_NUM_SLICES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def split_batches(
    batches: Batches, column: str | int = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the byte size of a text or binary column."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy() + _ROW_BYTES
        )
        boundaries = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _BATCH_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*boundaries.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_cols: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the columns computed from each row's text.

    ``batch_fn`` takes a batch of texts, with nulls replaced by empty strings, and returns one
    sequence per field of ``schema``. Computed columns replace passthrough columns of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in computed_schema.names
    ]
    input_cols = list(dict.fromkeys([*passthrough_cols, text]))
    text_index = input_cols.index(text)

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, text_index):
            columns = zip(
                batch_fn(batch.column(text_index).fill_null("")),
                arrow_types,
                strict=True,
            )
            results = [pa.array(values, arrow_type) for values, arrow_type in columns]
            passthrough = batch.columns[: len(passthrough_cols)]
            yield pa.record_batch(
                [*passthrough, *results], [*passthrough_cols, *computed_schema.names]
            )

    input_df = df.select(*[f"`{name.replace('`', '``')}`" for name in input_cols])
    positional_df = repartition_small_input(
        input_df.toDF(*map(str, range(len(input_cols))))
    )
    return positional_df.mapInArrow(
        process_batches,
        StructType([*input_df.schema[: len(passthrough_cols)], *computed_schema]),
    )


def sum_over_batches(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
    sized_by: str = "text",
) -> np.ndarray:
    """Sum all batches into one array of ``shape``; ``accumulate`` adds each batch in place."""

    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in split_batches(batches, sized_by):
            accumulate(total, batch)
        if total.any():
            cells = [
                part.tobytes() for part in np.array_split(total.ravel(), _NUM_SLICES)
            ]
            yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "cells": cells})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(cells.as_buffer(), dtype) for cells in batch["cells"]
            )
        yield pa.record_batch({"slice": batch["slice"][:1], "cells": [total.tobytes()]})

    schema = "slice long, cells binary"
    slices = (
        df.mapInArrow(compute_partial_sums, schema)
        .groupBy("slice")
        .applyInArrow(merge, schema)
    )
    cells = b"".join(row.cells for row in sorted(slices.collect()))
    total = np.frombuffer(cells, dtype) if cells else np.zeros(math.prod(shape), dtype)
    return total.reshape(shape)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each action completes."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def uniform_hash(salt: str, *columns: str) -> Column:
    """Hash the columns to a value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def unique_column_name(prefix: str, df: DataFrame) -> str:
    """Return a column name longer than any in ``df``, so that it cannot collide with one."""
    return prefix + "_" * max(map(len, df.columns))
