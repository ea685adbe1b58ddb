"""Exact token counts, updated incrementally without re-encoding whole documents.

``build_trees`` converts documents into a table of segment trees that can be persisted.
``apply_edits`` applies an edit log to that table and returns the updated trees.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmart.llm.batches import Batches, map_texts, split_batches
from askmart.llm.segment_tree import TokenCounter, SegmentTree

# Leaves are stored as one concatenated text; their character counts give the segment boundaries.
_TREE_SCHEMA = "text string, n_tokens long, char_sums array<int>, token_sums array<int>"
_EDITED_SCHEMA = f"doc_id long, {_TREE_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long"
_OUTPUT_CHARS = 1 << 20


def build_trees(
    docs: DataFrame, tokenizer: tiktoken.Encoding, segment_chars: int = 256
) -> DataFrame:
    """Build a segment tree of token counts for each document.

    Returns ``doc_id``, ``text``, ``n_tokens``, ``char_sums`` and ``token_sums`` for each input row.

    Null text is treated as empty and has no tokens. Special token strings are encoded as ordinary
    text. Segments are about ``segment_chars`` long, or longer where the text has no whitespace.
    Long texts are not truncated, and extra columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def build_batch(texts: pa.Array) -> list[Sequence]:
        count_tokens = _make_token_counter(broadcast_tokenizer)
        trees = [
            SegmentTree.of(text, count_tokens, segment_chars)
            for text in texts.to_pylist()
        ]
        return [
            texts,
            *zip(*[(tree.tokens[1], tree.chars, tree.tokens) for tree in trees]),
        ]

    return map_texts(docs, build_batch, _TREE_SCHEMA, ["doc_id"])


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer: tiktoken.Encoding,
    segment_chars: int = 256,
) -> DataFrame:
    """Apply edits to each tree, adding ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit (``doc_id``, ``edit_id``, ``start``, ``removed``, ``inserted``) replaces ``removed``
    code points at ``start``, a zero-based offset into the text after all earlier edits. Edits are
    deduplicated and applied in ``edit_id`` order, with ties broken by their remaining fields.
    Ranges are clamped to the text, and null fields default to 0 or the empty string. Edits with no
    matching document are ignored. Rows of ``trees`` with the same id each receive that id's edits;
    rows with a null id receive none.

    Edits are streamed, so there is no limit on the number per document. Trees with no edits are
    returned unchanged, and empty ``trees`` returns no rows. Extra columns are ignored.
    """
    broadcast_tokenizer = trees.sparkSession.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_EDITED_SCHEMA))

    def replay_partition(batches: Batches) -> Batches:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        count_tokens = _make_token_counter(broadcast_tokenizer)
        buffer = []
        buffered_chars = 0
        for _, doc_rows in groupby(rows, _document_key):
            for row in _replay_edits(doc_rows, count_tokens, segment_chars):
                buffer.append(row)
                buffered_chars += len(row["text"]) + segment_chars
            if buffered_chars > _OUTPUT_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    sort_fields = ("edit_id", "start", "removed")
    numeric_cols = [zeroifnull(name).cast("long").alias(name) for name in sort_fields]
    edit = struct(*numeric_cols, coalesce("inserted", lit("")).alias("inserted"))
    edit_log = (
        edits.where(col("doc_id").isNotNull())
        .select("doc_id", edit.alias("edit"))
        .distinct()
    )
    stored_trees = trees.select("doc_id", "text", "char_sums", "token_sums")
    trees_and_edits = stored_trees.unionByName(edit_log, allowMissingColumns=True)
    partitioned = trees_and_edits.repartition(coalesce("doc_id", xxhash64("text")))
    ordered = partitioned.sortWithinPartitions("doc_id", asc_nulls_first("edit"))
    return ordered.mapInArrow(replay_partition, _EDITED_SCHEMA)


def _make_token_counter(tokenizer: Broadcast) -> TokenCounter:
    encode = tokenizer.value.encode_ordinary
    return lambda text: len(encode(text))


def _document_key(row: dict) -> object:
    """Return the grouping key; null ids get unique keys so those rows are not buffered together."""
    return object() if row["doc_id"] is None else row["doc_id"]


def _replay_edits(
    doc_rows: Iterable[dict], count_tokens: TokenCounter, segment_chars: int
) -> Iterator[dict]:
    """Yield the updated trees for one document id, given its tree rows followed by its edits."""
    documents: list[tuple[SegmentTree, dict]] = []
    for row in doc_rows:
        if (edit := row["edit"]) is None:
            tree = SegmentTree.restore(row["text"], row["char_sums"], row["token_sums"])
            stats = {
                "n_tokens_before": tree.tokens[1],
                "n_edits": 0,
                "reencoded_chars": 0,
            }
            documents.append((tree, {"doc_id": row["doc_id"], **stats}))
            continue
        for tree, stats in documents:
            stats["n_edits"] += 1
            stats["reencoded_chars"] += tree.edit(
                edit["start"],
                edit["removed"],
                edit["inserted"],
                count_tokens,
                segment_chars,
            )
    for tree, stats in documents:
        sums = {
            "n_tokens": tree.tokens[1],
            "char_sums": tree.chars,
            "token_sums": tree.tokens,
        }
        yield {"text": "".join(tree.segments), **sums, **stats}
