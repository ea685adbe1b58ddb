"""Detect documents that contain copied or paraphrased benchmark items.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages by cosine similarity. Short quotations and loose paraphrases can score low, so candidates
also come from exact lookups of an item's n-grams and of spans covering much of its IDF weight.
Each candidate is then verified by aligning the surrounding words with the item.
The corpus is scanned in place and never materialized.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from askmart.llm import alignment
from askmart.llm.batches import map_texts, unique_column_name
from askmart.llm.latent import (
    BLOCK_WORDS,
    Blocks,
    LatentSpace,
    count_block_frequencies,
    fit_latent_space,
    to_term_ids,
)
from askmart.llm.run_index import NgramIndex
from askmart.llm.weight_index import WeightedWordIndex
from askmart.llm.words import RaggedArray, hash_alphanumeric_tokens
from askmart.operators.joins import union_all
from askmart.sources.files import materialize, scratch_tables

COPY, PARAPHRASE = "copy", "paraphrase"

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, kind: string, cosine: double, lcs_share: double>>"
)
# To distinguish passages, the latent space needs one dimension for every few benchmark passages.
_CHARS_PER_DIMENSION = 600
_MIN_RANK = 128
_PASSAGE_BATCH_SIZE = 512
# Assumed maximum length of a paraphrase, as a multiple of the item's length.
_REGION_EXPANSION_FACTOR = 2

# Maps (benchmark partition id, documents, carry columns) to the ``matches`` in that partition.
_SearchFn = Callable[[int, DataFrame, Sequence[str]], DataFrame]


class MatchCriteria(NamedTuple):
    """Thresholds for matching a document span to a benchmark item.

    Attributes:
        cosine: minimum cosine similarity with a benchmark passage's latent reconstruction for a
            passage to be a candidate, relative to the similarity of an exact copy.
        run_words: number of consecutive item words that counts as a copy, regardless of cosine.
        copy_share: minimum fraction of the item's words matched in order, allowing gaps, for a copy.
        paraphrase_share: the same minimum for a paraphrase, which must also contain the answer.
            An item without an explicit answer is exempt if this fraction and ``weight_share`` are
            reached within a span of twice its length.
        weight_share: minimum fraction of an item's or answer's IDF weight that must be present.
            This prevents matches on common words alone.
        answer_words: number of trailing words used in place of a missing answer, to confirm a
            paraphrase that exceeds that span but meets the cosine threshold.
        min_words: shorter items must match verbatim. To rule out chance matches, the explicit
            answer must follow immediately, or be nearby and bring the total to this many words.
        rare_words: a short item also matches if its IDF weight, alone or with its explicit answer
            nearby, exceeds that of this many of the rarest words.
    """

    cosine: float = 0.35
    run_words: int = 13
    copy_share: float = 0.7
    paraphrase_share: float = 0.35
    weight_share: float = 0.5
    answer_words: int = 6
    min_words: int = 8
    rare_words: int = 2


class _BenchmarkItem(NamedTuple):
    """An item's hashed words, with normalized per-word IDF weights for its text and its answer."""

    item_id: int | None
    words: list[int]
    weights: dict[int, float]
    answer: dict[int, float]
    named_answer: list[int]


class _BenchmarkPassages(NamedTuple):
    """The scaled latent vector, item index and word offset of each benchmark passage.

    Attributes:
        is_long: whether the item is long enough to match by cosine, rather than only verbatim.
    """

    vectors: np.ndarray
    item: np.ndarray
    first_word: np.ndarray
    is_long: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    carry: Sequence[str] = ("doc_id",),
    max_rank: int = 512,
) -> DataFrame:
    """Return each document's ``carry`` columns, benchmark ``matches`` and ``contaminated`` flag.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. ``matches`` lists the best
    match per item, sorted by ``item_id``, with its ``kind``, ``cosine`` and ``lcs_share``.
    Case and punctuation are ignored. Null or empty texts and an empty benchmark yield no matches.
    Texts are never truncated. Duplicate documents are preserved, while benchmark items are
    deduplicated. Empty input returns no rows. Other columns are ignored, and result columns
    replace carried columns of the same name.

    Args:
        max_rank: maximum rank of the latent space, which grows with the benchmark. It also bounds
            the size of the benchmark partition sent to tasks. Larger benchmarks are searched one
            partition at a time, each with its own latent space fitted on all documents.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        "item_id", "text", answer.cast("string").alias("answer")
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length(concat_ws(" ", "text", "answer")))).first()[0] or 1
    )
    dimensions = math.ceil(total_chars / _CHARS_PER_DIMENSION)
    num_partitions = math.ceil(dimensions / max_rank)
    rank = min(max(dimensions, _MIN_RANK), max_rank)
    frequencies = count_block_frequencies(docs)

    def search_partition(
        partition_id: int, df: DataFrame, carry_cols: Sequence[str]
    ) -> DataFrame:
        partition = items.filter(
            pmod(xxhash64("item_id", "text"), num_partitions) == partition_id
        )
        searcher = _BenchmarkSearcher(
            partition.toArrow(),
            fit_latent_space(docs, partition, frequencies, rank),
            criteria,
        )
        return map_texts(df, searcher, f"matches {_MATCHES_SCHEMA}", carry_cols)

    results = _search_benchmark_partitions(
        docs, search_partition, num_partitions, carry
    )
    matches = sort_array("matches")
    return results.withColumns(
        {"matches": matches, "contaminated": size("matches") > 0}
    )


def _search_benchmark_partitions(
    docs: DataFrame, search_fn: _SearchFn, num_partitions: int, carry: Sequence[str]
) -> DataFrame:
    """Combine each row's ``matches`` across partitions, storing only the matches between passes."""
    if num_partitions == 1:
        return search_fn(0, docs, carry)
    join_key, prior_matches_col = (
        unique_column_name(name, docs) for name in ("row", "earlier")
    )
    keyed_docs = docs.withColumn(
        join_key, struct("doc_id", xxhash64("text").alias("content"))
    )
    with scratch_tables() as store:
        passes = (
            search_fn(partition_id, keyed_docs, [join_key])
            for partition_id in range(1, num_partitions)
        )
        matched_dfs = [
            store(df.filter(size("matches") > 0).dropDuplicates([join_key]))
            for df in passes
        ]
        merged_matches = flatten(collect_list("matches")).alias(prior_matches_col)
        matches_by_row = materialize(
            union_all(matched_dfs).groupBy(join_key).agg(merged_matches)
        )
    results = search_fn(0, keyed_docs, [join_key, *carry]).join(
        matches_by_row, join_key, "left"
    )
    matches = concat("matches", coalesce(prior_matches_col, array()))
    return results.withColumn("matches", matches).drop(join_key, prior_matches_col)


class _BenchmarkSearcher:
    """Searches batches of texts for the items in one benchmark partition."""

    def __init__(
        self, benchmark: pa.Table, space: LatentSpace, criteria: MatchCriteria
    ):
        self.space, self.criteria = space, criteria
        self.chance_weight = criteria.rare_words * space.idf.max()
        # Append an empty sentinel item to avoid special-casing an empty benchmark.
        texts, answers = (
            hash_alphanumeric_tokens(pa.array([*benchmark[name].to_pylist(), ""]))
            for name in ("text", "answer")
        )
        item_ids = [*benchmark["item_id"].to_pylist(), None]
        self.items = list(map(self._item, item_ids, texts.runs(), answers.runs()))

        blocks = Blocks.of(texts)
        item_lengths = texts.sizes()
        vectors = space.project(blocks)
        squared_norms = np.square(vectors).sum(axis=1)
        nonempty_indices = np.flatnonzero(blocks.inverse_norms(space.idf) > 0)
        scaled = (
            vectors[nonempty_indices]
            / np.where(squared_norms > 0, squared_norms, 1)[nonempty_indices, None]
        )
        is_long = item_lengths >= criteria.min_words
        item_indices = blocks.text[nonempty_indices]
        self.probes = _BenchmarkPassages(
            scaled,
            item_indices,
            blocks.first_word[nonempty_indices],
            is_long[item_indices],
        )
        self.first_probes = np.searchsorted(item_indices, np.arange(len(item_lengths)))

        ngram_sizes = np.minimum(item_lengths, criteria.run_words)
        self.runs = NgramIndex(
            texts,
            ngram_sizes,
            np.searchsorted(nonempty_indices, blocks.passages_of(texts)),
        )
        weights_by_item = {
            i: self.items[i].weights for i in np.flatnonzero(is_long).tolist()
        }
        self.stretches = WeightedWordIndex(
            weights_by_item,
            _REGION_EXPANSION_FACTOR * item_lengths,
            criteria.weight_share,
        )

    def __call__(self, texts: pa.Array) -> list[list[list[tuple]]]:
        words = hash_alphanumeric_tokens(texts)
        words_by_text = words.runs()
        best_matches = [{} for _ in range(len(texts))]
        for (text_idx, item_idx, start), cosine in self._candidates(words).items():
            # A paraphrase may be longer than the original and offset within the passage.
            length = len(self.items[item_idx].words)
            margin = 2 * BLOCK_WORDS + length // 2
            region = words_by_text[text_idx][
                max(start - margin, 0) : start + length + margin
            ].tolist()
            if result := self._verdict(self.items[item_idx], region, cosine):
                best_matches[text_idx][item_idx] = max(
                    best_matches[text_idx].get(item_idx, ()), (*result, cosine)
                )
        return [[self._matches(matches_by_item) for matches_by_item in best_matches]]

    def _matches(self, matches_by_item: dict[int, tuple]) -> list[tuple]:
        return [
            (self.items[item_idx].item_id, kind, cosine, lcs_share)
            for item_idx, (lcs_share, kind, cosine) in matches_by_item.items()
        ]

    def _item(
        self, item_id: int | None, words: np.ndarray, answer: np.ndarray
    ) -> _BenchmarkItem:
        def normalize_idf_weights(words: np.ndarray) -> dict[int, float]:
            unique_words = np.unique(words)
            weights = self.space.idf[to_term_ids(unique_words)]
            return dict(zip(unique_words.tolist(), (weights / weights.sum()).tolist()))

        effective_answer = (
            answer if len(answer) else words[-self.criteria.answer_words :]
        )
        return _BenchmarkItem(
            item_id,
            words.tolist(),
            normalize_idf_weights(words),
            normalize_idf_weights(effective_answer),
            answer.tolist(),
        )

    def _candidates(self, words: RaggedArray) -> dict[tuple[int, int, int], float]:
        """Map each candidate (text index, item index, start offset) to its highest cosine."""
        blocks = Blocks.of(words)
        probes = self.probes
        max_cosines = {}
        hits_by_batch = defaultdict(list)
        for passage_idx, probe_indices in self._look_up(
            words.values, blocks.passages_of(words)
        ):
            batch_idx, row = divmod(int(passage_idx), _PASSAGE_BATCH_SIZE)
            hits_by_batch[batch_idx].append((row, probe_indices))

        for offset in range(0, len(blocks.text) - 1, _PASSAGE_BATCH_SIZE):
            batch = Blocks(
                *[
                    column[offset : offset + _PASSAGE_BATCH_SIZE + 1]
                    for column in blocks
                ]
            )
            cosines = self.space.project(batch) @ probes.vectors.T
            is_candidate = (cosines >= self.criteria.cosine) & probes.is_long
            for row, probe_indices in hits_by_batch[offset // _PASSAGE_BATCH_SIZE]:
                is_candidate[row, list(probe_indices)] = True
            candidate_indices = np.flatnonzero(is_candidate)
            passage_idx, probe_idx = np.divmod(
                candidate_indices, max(len(probes.item), 1)
            )
            starts = batch.first_word[passage_idx] - probes.first_word[probe_idx]
            keys = zip(
                batch.text[passage_idx].tolist(),
                probes.item[probe_idx].tolist(),
                starts.tolist(),
            )
            for key, cosine in zip(keys, cosines.ravel()[candidate_indices].tolist()):
                max_cosines[key] = max(max_cosines.get(key, cosine), cosine)
        return max_cosines

    def _look_up(
        self, words: np.ndarray, passages: np.ndarray
    ) -> Iterator[tuple[int, set[int]]]:
        """Yield (passage, probe indices) for index hits, which bypass the cosine threshold."""
        for position, probe_indices in self.runs.find(words):
            yield passages[position], probe_indices
        passage_ranges = set()
        for position, item_idx in self.stretches.find(words):
            span = self.stretches.spans[item_idx]
            nearby_passages = passages[max(position - span, 0) : position + span]
            passage_ranges.add((nearby_passages[0], nearby_passages[-1], item_idx))
        pairs = {
            (i, item_idx)
            for first, last, item_idx in passage_ranges
            for i in range(first, last + 1)
        }
        for passage_idx, item_idx in pairs:
            yield passage_idx, {self.first_probes[item_idx]}

    def _verdict(
        self, item: _BenchmarkItem, region: list[int], cosine: float
    ) -> tuple[float, str] | None:
        """Return the fraction of item words matched in order and the match kind, or None."""
        if len(item.words) < self.criteria.min_words:
            return (1.0, COPY) if self._is_quoted(item, region) else None
        criteria = self.criteria
        region_words = set(region)
        has_min_weight = (
            alignment.matched_word_weight(item.weights, region_words)
            >= criteria.weight_share
        )
        lcs_length = alignment.lcs_length(item.words, region)
        lcs_share = lcs_length / len(item.words)
        if has_min_weight and lcs_share >= criteria.copy_share:
            return lcs_share, COPY
        ngram_size = criteria.run_words
        if lcs_length >= ngram_size and alignment.has_common_ngram(
            item.words, region, ngram_size
        ):
            return lcs_share, COPY
        if not has_min_weight or lcs_share < criteria.paraphrase_share:
            return None
        has_answer = (
            alignment.matched_word_weight(item.answer, region_words)
            >= criteria.weight_share
        )
        if has_answer and cosine >= criteria.cosine:
            return lcs_share, PARAPHRASE
        if (has_answer or not item.named_answer) and self._is_compact(item, region):
            return lcs_share, PARAPHRASE
        return None

    def _is_quoted(self, item: _BenchmarkItem, region: list[int]) -> bool:
        """Return whether a short item appears verbatim and is unlikely to be a chance match."""
        criteria, words = self.criteria, item.words
        if (
            remaining_words := alignment.remove_first_occurrence(words, region)
        ) is None:
            return False
        if item.named_answer:
            words_with_answer = words + item.named_answer
            if alignment.has_common_ngram(
                words_with_answer, region, len(words_with_answer)
            ):
                return True
            if (
                alignment.matched_word_weight(item.answer, set(remaining_words))
                >= criteria.weight_share
            ):
                words = words_with_answer
        weight = self.space.idf[
            to_term_ids(np.unique(np.array(words, np.uint64)))
        ].sum()
        return len(words) >= criteria.min_words or weight > self.chance_weight

    def _is_compact(self, item: _BenchmarkItem, region: list[int]) -> bool:
        """Return whether the paraphrase fits one window; common words inflate whole-region scores."""
        criteria, length = self.criteria, len(item.words)
        window_size = _REGION_EXPANSION_FACTOR * length
        windows = (
            region[i : i + window_size]
            for i in range(max(len(region) - window_size, 0) + 1)
        )
        return any(
            alignment.matched_word_weight(item.weights, set(window))
            >= criteria.weight_share
            and alignment.lcs_length(item.words, window) / length
            >= criteria.paraphrase_share
            for window in windows
        )
