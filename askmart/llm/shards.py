"""Write a corpus as shards of token ids, pre-shuffled into training order.

Documents, each followed by the end-of-text token, are concatenated into one stream and split into
fixed-length sequences. A keyed permutation assigns each sequence a *slot* (its position in training
order), and each shard holds a contiguous range of slots. The output depends only on the documents
and the key, not on Spark partitioning.

Texts are tokenised once and their tokens shuffled once. Stream offsets are computed by sorting only
document metadata, then grouped by the intermediate file that holds the tokens.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmart.llm import feistel, shard_files
from askmart.llm.batches import Batches, freeing_shuffles, map_texts, split_batches
from askmart.llm.shard_files import ShardLayout
from askmart.llm.words import positions_within_segments
from askmart.operators.joins import union_all
from askmart.operators.ordering import scan_groups
from askmart.sources.files import materialize, scratch_tables

_PIECE_SCHEMA = "slot long, sequence long, start long, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, crc32 long, "
    "doc_ids array<long>, doc_starts array<int>, path string"
)
_DOCUMENT_BATCH_SIZE = 512

# Target number of shards, subject to the minimum and maximum sequences per shard below.
_TARGET_SHARD_COUNT = 256
_SMALLEST_SHARD, _LARGEST_SHARD = 1 << 10, 1 << 16


def write_training_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer: tiktoken.Encoding,
    key: str,
    sequence_length: int = 2_048,
    sequences_per_shard: int | None = None,
    waves: int = 2,
) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as shards and return one index row per sequence.

    Null and empty texts are skipped, duplicate rows are preserved, and long texts span multiple
    sequences. The last sequence in the stream is padded with end-of-text tokens. Empty input writes
    a manifest and no shards. An interrupted run can be retried in the same directory, but a
    complete training set is never overwritten. Rows with a null or duplicate id are ordered by
    content, and extra columns are ignored.

    Args:
        output_dir: a location that PyArrow can access from every executor.
        key: the shuffle seed, which determines both document packing and sequence order.
        sequences_per_shard: defaults to a power of two that scales with the corpus size.
        waves: the number of write passes; each shuffles only the tokens for its own shards.

    Returns:
        slot, shard, byte_offset, path: the sequence's position in training order and on disk.
        sequence, n_tokens, crc32: its index in the stream, unpadded token count, and checksum.
        doc_ids, doc_starts: its documents, and the token offset at which each starts or continues.
    """
    if shard_files.is_finished(output_dir):
        raise FileExistsError(f"{output_dir} already holds a training set")
    token_type = "<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4"
    with freeing_shuffles(docs.sparkSession), scratch_tables() as store:
        encoded = store(_encode(docs, tokenizer, token_type))
        total_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
        sequences = -(-total_tokens // sequence_length)
        layout = ShardLayout(
            sequences=sequences,
            sequence_length=sequence_length,
            sequences_per_shard=sequences_per_shard or _choose_shard_size(sequences),
            token_type=token_type,
            end_of_text=tokenizer.eot_token,
            vocabulary=tokenizer.name,
            key=key,
        )
        offsets = store(_compute_stream_offsets(encoded, key))
        wave_bounds = [layout.shards * wave // waves for wave in range(waves + 1)]
        shard_ranges = [
            range(*pair) for pair in pairwise(wave_bounds) if range(*pair)
        ] or [range(0)]
        wave_indexes = [
            store(_write_shards(offsets, shards, output_dir, layout))
            for shards in shard_ranges
        ]
        index = materialize(union_all(wave_indexes))
    shard_files.write_manifest(output_dir, layout)
    return index


def _choose_shard_size(sequences: int) -> int:
    target_size = 1 << (sequences // _TARGET_SHARD_COUNT).bit_length()
    return min(max(target_size, _SMALLEST_SHARD), _LARGEST_SHARD)


def _encode(
    docs: DataFrame, tokenizer: tiktoken.Encoding, token_type: str
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> list[Sequence]:
        encoder = broadcast_tokenizer.value
        token_ids = [
            encoder.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        ]
        eot_bytes = np.array(encoder.eot_token, token_type).tobytes()
        tokens = [ids.astype(token_type).tobytes() + eot_bytes for ids in token_ids]
        return [
            [len(ids) + 1 for ids in token_ids],
            list(map(zlib.crc32, tokens)),
            tokens,
        ]

    non_empty_docs = docs.select(col("doc_id").cast("long"), "text").where(
        col("text") != ""
    )
    return map_texts(
        non_empty_docs,
        encode,
        "n_tokens long, checksum long, tokens binary",
        ["doc_id"],
    )


def _compute_stream_offsets(encoded: DataFrame, key: str) -> DataFrame:
    """Return each stored document's ``file``, ``row`` and ``start`` offset in the token stream."""
    identity_cols = ["doc_id", "checksum", "n_tokens"]
    location_cols = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]
    doc_metadata = encoded.select(*identity_cols, *location_cols)
    # Number duplicates so that they hash differently instead of clustering in one sequence.
    order_cols = ["checksum", "n_tokens", "file", "row"]
    numbered = scan_groups(doc_metadata, "doc_id", order_cols, running={"copy": lit(1)})
    keyed = numbered.withColumns(
        {"all": lit(0), "order": xxhash64(lit(key), "doc_id", "copy")}
    )
    end_offsets = scan_groups(
        keyed,
        "all",
        ["order", "doc_id", "copy"],
        running={"end": col("n_tokens")},
        probe=encoded.withColumn("all", lit(0)),
    )
    return end_offsets.select(
        "file", "row", (col("end") - col("n_tokens")).alias("start")
    )


def _write_shards(
    offsets: DataFrame, shards: range, output_dir: str, layout: ShardLayout
) -> DataFrame:
    """Return the index rows for ``shards``; evaluating them writes the files as a side effect."""
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def split_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_docs = pa.Table.from_batches(batches).sort_by("row")
        return _split_file_by_sequence(
            file_docs["file"][0].as_py(), file_docs["start"].to_numpy(), shards, layout
        )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches(batches, "tokens")
            for row in batch.to_pylist()
        )
        for shard, shard_chunks in groupby(rows, itemgetter("shard")):
            path = shard_files.shard_path(output_dir, shard)
            index_rows = []
            shard_files.write_atomically(
                path, _assemble_sequences(shard_chunks, path, layout, index_rows)
            )
            yield pa.RecordBatch.from_pylist(index_rows, schema)

    # Offsets are tiny compared with their tokens, so pin the partition count to prevent coalescing.
    num_partitions = int(offsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        offsets.repartition(num_partitions, "file")
        .groupBy("file")
        .applyInArrow(split_file, _PIECE_SCHEMA)
    )
    # Slots are dense, so the ranges are known without the sampling pass of repartitionByRange.
    sharded = chunks.withColumn("shard", expr(f"slot div {layout.sequences_per_shard}"))
    partition_id = (col("shard") - shards.start).cast("int")
    sharded = sharded.repartitionById(max(len(shards), 1), partition_id)
    return sharded.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )


def _split_file_by_sequence(
    location: str, starts: np.ndarray, shards: range, layout: ShardLayout
) -> Batches:
    """Split a file's documents at sequence boundaries and yield the chunks within ``shards``."""
    seq_len = layout.sequence_length
    token_size = np.dtype(layout.token_type).itemsize
    file_system, path = shard_files.resolve_filesystem(location)
    with pq.ParquetFile(path, filesystem=file_system) as file:
        for batch in file.iter_batches(_DOCUMENT_BATCH_SIZE, use_threads=False):
            batch_starts, starts = starts[: len(batch)], starts[len(batch) :]
            chunk_counts = (
                (batch_starts + batch["n_tokens"].to_numpy() - 1) // seq_len
                - batch_starts // seq_len
                + 1
            )
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            sequence = batch_starts[doc_idx] // seq_len + positions_within_segments(
                chunk_counts
            )
            slot = feistel.permute(sequence, layout.sequences, layout.key)

            shard = slot // layout.sequences_per_shard
            in_range = (shard >= shards.start) & (shard < shards.stop)
            doc_idx, sequence, slot = (
                doc_idx[in_range],
                sequence[in_range],
                slot[in_range],
            )
            relative_offsets, tokens = (
                batch_starts[doc_idx] - sequence * seq_len,
                batch["tokens"].to_pylist(),
            )
            chunks = [
                tokens[i][
                    max(-offset, 0) * token_size : (seq_len - offset) * token_size
                ]
                for i, offset in zip(doc_idx.tolist(), relative_offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "slot": slot,
                    "sequence": sequence,
                    "start": np.maximum(relative_offsets, 0),
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "tokens": pa.array(chunks, pa.binary()),
                }
            )


def _assemble_sequences(
    chunks: Iterable[dict], path: str, layout: ShardLayout, index_rows: list
) -> Iterator[bytes]:
    """Concatenate sorted chunks into padded sequences, adding a row for each to ``index_rows``."""
    pad_token = np.array(layout.end_of_text, layout.token_type).tobytes()
    for slot, group in groupby(chunks, itemgetter("slot")):
        slot_chunks = list(group)
        tokens = b"".join(chunk["tokens"] for chunk in slot_chunks)
        num_tokens = len(tokens) // len(pad_token)
        padded = tokens + pad_token * (layout.sequence_length - num_tokens)
        index_rows.append(
            {
                "slot": slot,
                "shard": slot_chunks[0]["shard"],
                "byte_offset": slot % layout.sequences_per_shard * layout.stride,
                "sequence": slot_chunks[0]["sequence"],
                "n_tokens": num_tokens,
                "crc32": zlib.crc32(padded),
                "doc_ids": [chunk["doc_id"] for chunk in slot_chunks],
                "doc_starts": [chunk["start"] for chunk in slot_chunks],
                "path": path,
            }
        )
        yield padded
