"""Tests that training shards decode back to the source documents."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from askmart.llm import shards
from askmart.llm.feistel import permute
from askmart.llm.shard_files import read_manifest, read_sequences
from askmart.llm.shards import write_training_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    JobInterrupted,
    session_settings,
    interrupt_after,
)

RNG = random.Random(17)
ROWS = [(i, generate_text(RNG, RNG.randint(1, 60))) for i in range(120)]
ROWS += [
    (200, generate_text(RNG, 8_000)),
    (201, None),
    (202, ""),
    (None, "漢字 😀 <|endoftext|>"),
]
ROWS += [ROWS[0]] * 60
SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training set"))
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, ROWS), "tokens", "slot", "start"
    )
    return (
        output_dir,
        write_training_shards(
            docs, output_dir, tokenizer, "key", **SHARD_OPTIONS
        ).collect(),
    )


def read_shard_files(output_dir):
    return {path.name: path.read_bytes() for path in Path(output_dir).glob("shard-*")}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_key_dependent_and_consistent_on_subsets():
    indexes = np.arange(10_000)
    slots = permute(indexes, 10_000, "a")
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05
    assert (slots == permute(indexes, 10_000, "b")).sum() < 10
    assert (slots[7::100] == permute(indexes[7::100], 10_000, "a")).all()
    assert len(set(permute(indexes + 10**12, 2 * 10**12, "a"))) == 10_000


def test_shards_round_trip_all_non_empty_documents(written, tokenizer):
    output_dir, index = written
    sequences = list(read_sequences(output_dir))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    assert all(row.crc32 == zlib.crc32(sequences[row.slot]) for row in index)

    documents, token_buffer = [], []
    for row in sorted(index, key=lambda row: row.sequence):
        chunks = np.split(sequences[row.slot][: row.n_tokens], row.doc_starts[1:])
        for doc_id, chunk in zip(row.doc_ids, chunks, strict=True):
            token_buffer += chunk.tolist()
            if token_buffer[-1] == tokenizer.eot_token:
                documents.append((doc_id, tokenizer.decode(token_buffer[:-1])))
                token_buffer = []
    assert Counter(documents) == Counter(row for row in ROWS if row[1])


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    manifest = read_manifest(output_dir)
    sequences = np.array(list(read_sequences(output_dir)))
    sizes = [
        len(content) for _, content in sorted(read_shard_files(output_dir).items())
    ]
    assert len(sizes) == manifest.shards > 2 and set(sizes[:-1]) == {100 * 64 * 2}
    for slot in (1, 100, 257, manifest.sequences, manifest.sequences + 500):
        assert [seq.tolist() for seq in read_sequences(output_dir, slot)] == sequences[
            slot:
        ].tolist()
    row = index[-1]
    assert (
        Path(row.path).read_bytes()[row.byte_offset :][:128]
        == sequences[row.slot].tobytes()
    )


def test_rerun_with_different_partitioning_is_byte_identical(
    spark, written, tokenizer, tmp_path
):
    docs = table(spark, DOCS_SCHEMA, reversed(ROWS)).repartition(3)
    with interrupt_after(shards, "materialize", after=0), pytest.raises(JobInterrupted):
        write_training_shards(
            docs, str(tmp_path), tokenizer, "other key", **SHARD_OPTIONS
        )
    assert read_shard_files(tmp_path) != read_shard_files(written[0])
    with pytest.raises(FileNotFoundError):
        read_manifest(str(tmp_path))

    with session_settings(spark, LARGE_DATA_SETTINGS):
        write_training_shards(
            docs, str(tmp_path), tokenizer, "key", waves=3, **SHARD_OPTIONS
        )
    assert read_shard_files(tmp_path) == read_shard_files(written[0])


def test_empty_input_writes_empty_dataset_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    empty_df = table(spark, DOCS_SCHEMA, [])
    assert (
        write_training_shards(empty_df, str(tmp_path), tokenizer, "key").collect() == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_shards(empty_df, str(tmp_path), tokenizer, "key")
