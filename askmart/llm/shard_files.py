"""Training set file format, readable by a trainer without Spark.

``shard-NNNNNN.bin`` stores complete sequences of little-endian token ids contiguously, in slot
order. Sequences have a fixed size, so any slot's byte offset can be computed directly.
``manifest.json`` is written last as the commit marker; a directory without it is incomplete.
"""

import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import numpy as np
from pyarrow import fs

_MANIFEST_FILENAME = "manifest.json"


class ShardLayout(NamedTuple):
    """Layout of a training set, as stored in its manifest."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_of_text: int
    vocabulary: str
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)


def shard_path(directory: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{directory}/shard-{shard:06d}.bin"


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a file system and a path within it."""
    uri = urlsplit(location)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), (
            unquote(uri.path) if uri.scheme else os.path.abspath(location)
        )
    # Hadoop and PyArrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def write_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    file_system, path = resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def write_manifest(directory: str, layout: ShardLayout) -> None:
    """Write the manifest, marking the training set as complete."""
    write_atomically(
        f"{directory}/{_MANIFEST_FILENAME}",
        [json.dumps(layout._asdict(), indent=2).encode()],
    )


def read_manifest(directory: str) -> ShardLayout:
    """Read a training set's layout, raising ``FileNotFoundError`` if the set is incomplete."""
    file_system, path = resolve_filesystem(f"{directory}/{_MANIFEST_FILENAME}")
    with file_system.open_input_stream(path) as stream:
        return ShardLayout(**json.loads(stream.read()))


def is_finished(directory: str) -> bool:
    """Return whether the directory contains a complete training set."""
    file_system, path = resolve_filesystem(f"{directory}/{_MANIFEST_FILENAME}")
    return file_system.get_file_info(path).is_file


def read_sequences(directory: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``first_slot``; resuming costs one seek."""
    layout = read_manifest(directory)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        file_system, path = resolve_filesystem(shard_path(directory, shard))
        with file_system.open_input_file(path) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.token_type)
