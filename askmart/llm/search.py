"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table of *segments*, each holding the attribute slices of a few thousand rows.
Queries are packed into *blocks*. A task scores one block against one segment (a *tile*) and emits
only the top k rows per query, which avoids broadcasting either side or materialising a cross join.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from askmart.llm import bit_slices
from askmart.llm.words import positions_within_segments
from askmart.sources.files import materialize

_SEGMENT_SCHEMA = "segment long, ids binary, attributes long, slices binary"
_BLOCK_SCHEMA = "block long, ids binary, weights binary"

# Sized so that a batch's sums over one segment fit in the CPU cache.
_QUERY_BATCH_SIZE = 8


def quantise(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """Quantise each ``embedding`` component x to floor(scale * x).

    Returns ``vec_id`` and ``vector``. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Extra columns are ignored regardless of their names.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, rows_per_segment: int = 8_192) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, one row per segment, ready to be persisted."""
    segments = _assign_buckets(vectors, "segment", rows_per_segment)
    return segments.groupBy("segment").applyInArrow(_slice_segment, _SEGMENT_SCHEMA)


def top_k(
    index: DataFrame, queries: DataFrame, k: int, queries_per_block: int = 512
) -> DataFrame:
    """Return the top ``k`` matches (``query_id``, ``rank``, ``vec_id``, ``score``) per query.

    Queries must be quantised and have unique ids. Rows with the query's own id are excluded; if
    fewer than ``k`` rows remain, all are returned. Ties are broken by ``vec_id``. Index rows are
    not deduplicated. The shorter of two vectors is zero-padded. Scores are exact whenever they fit
    in 64 bits. An empty index or query set returns no rows.
    """
    blocks = _assign_buckets(queries, "block", queries_per_block).groupBy("block")
    index = materialize(index)
    blocks = materialize(blocks.applyInArrow(_pack_block, _BLOCK_SCHEMA))
    # Tiles are small but expensive to score, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ["segment", "block"]
    left = index.withColumn("block", _explode_bucket_ids(blocks, "block")).repartition(
        num_partitions, *tile_keys
    )
    right = blocks.withColumn(
        "segment", _explode_bucket_ids(index, "segment")
    ).repartition(num_partitions, *tile_keys)

    def search_tile(segment: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(segment, block, k)

    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _assign_buckets(vectors: DataFrame, bucket_col: str, bucket_size: int) -> DataFrame:
    """Hash rows by id into buckets of about ``bucket_size``, spreading out identical vectors."""
    bucket = pmod(
        xxhash64(lit(bucket_col), "vec_id"),
        max(math.ceil(vectors.count() / bucket_size), 1),
    )
    return vectors.select(bucket.alias(bucket_col), "vec_id", "vector")


def _explode_bucket_ids(buckets: DataFrame, bucket_col: str) -> Column:
    max_bucket_id = buckets.agg(F.max(bucket_col)).first()[0] or 0
    return explode(sequence(lit(0), lit(max_bucket_id).cast("long")))


def _as_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    vectors = vectors.sort_by("vec_id")
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row_idx, positions_within_segments(lengths)] = pc.list_flatten(
        vectors["vector"]
    ).to_numpy()
    return vectors["vec_id"].to_numpy(), matrix


def _slice_segment(vectors: pa.Table) -> pa.Table:
    ids, matrix = _as_matrix(vectors)
    slices = bit_slices.slice_attributes(matrix)
    row = {"ids": ids.tobytes(), "attributes": len(slices), "slices": slices.tobytes()}
    return pa.Table.from_pylist([{"segment": vectors["segment"][0].as_py(), **row}])


def _pack_block(queries: pa.Table) -> pa.Table:
    ids, matrix = _as_matrix(queries)
    row = {
        "block": queries["block"][0].as_py(),
        "ids": ids.tobytes(),
        "weights": matrix.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _search_tile(segments: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    # Each side has one row, or none if no id hashed to that bucket.
    for segment, block in zip(segments.to_pylist(), blocks.to_pylist()):
        vec_ids, query_ids = (
            np.frombuffer(side["ids"], np.int64) for side in (segment, block)
        )
        shape = (segment["attributes"], -1, math.ceil(len(vec_ids) / 64))
        attributes = np.frombuffer(segment["slices"], np.uint64).reshape(shape)
        weights = np.frombuffer(block["weights"], np.int64).reshape(len(query_ids), -1)
        weights = weights[:, : len(attributes)]

        magnitudes = np.abs(weights.astype(float))
        max_sum = magnitudes.sum(axis=1).max() * 2.0 ** (attributes.shape[1] - 1)
        adder = bit_slices.WeightedSums(
            attributes,
            bit_slices.required_slice_count(max_sum),
            bit_slices.required_slice_count(magnitudes.max()),
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            query_batch = slice(start, start + _QUERY_BATCH_SIZE)
            sums = adder.of(weights[query_batch])
            candidate_mask = bit_slices.pack_bitmaps(
                vec_ids != query_ids[query_batch, None]
            )
            query_idx, row_idx = bit_slices.top_k_rows(sums, candidate_mask, k)
            scores = bit_slices.decode_sums(sums, query_idx, row_idx)
            matches.append(
                np.stack([query_ids[query_batch][query_idx], vec_ids[row_idx], scores])
            )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])
