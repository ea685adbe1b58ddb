"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are hashed into *buckets*,
one per signature band, and every edge is verified on the full shingle sets. A skewed bucket may
hold a third of the corpus, so its candidate pairs are never materialised:

1. Compare each document with a few *pivots* from its buckets. This takes linear time and connects
   nearly all of a duplicate group. Repeat while large components are still merging.
2. Compare documents outside a bucket's largest component with the whole bucket, so no edge is
   missed. Pairs within a component are skipped because they cannot change the result.

Comparisons run in *tiles* with a bounded number of documents. A text is shuffled once to each tile
that needs it, regardless of how many of that tile's pairs include it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from askmart.llm.batches import Batches, freeing_shuffles, map_texts, split_batches
from askmart.llm.signatures import slot_count, super_minhash
from askmart.llm.union_find import UnionFind, find_connected_components
from askmart.llm.words import (
    sizes_to_offsets,
    build_shingle_sets,
    hash_whitespace_tokens,
)
from askmart.operators.joins import join_dimension, union_all
from askmart.sources.files import Store, materialize, scratch_tables

_PIVOTS_PER_DOCUMENT = 3
_COMPARISON_BATCH_SIZE = 16

# Resample pivots while the remaining comparisons exceed both the tile-count and per-document
# thresholds, and each round reduces them to at most this fraction of the previous count.
_TILE_COUNT_THRESHOLD = 256
_PER_DOCUMENT_THRESHOLD = 64
_PROGRESS_RATIO_THRESHOLD = 0.75


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: the number of words per shingle.
        percent: the minimum Jaccard similarity for two shingle sets to match, as a percentage.
        bands, slots_per_band: LSH misses a pair with similarity s with a probability of about
            (1 - s ** slots_per_band) ** bands: 3 in a million at 0.8, and 1e-14 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    slots_per_band: int = 6


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    docs_per_chunk: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the connected component, and that document is marked as
    kept. Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size forms one shingle; a null or blank text has none and never matches. Texts are not
    truncated, and shingles are compared by their 64-bit hashes.

    Rows with a null ID are dropped. Rows sharing an ID must be exact duplicates, and each gets the
    same result. Empty input produces empty output, and other columns are ignored. A tile holds
    about two chunks of ``docs_per_chunk`` documents; this setting affects only performance.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    with freeing_shuffles(docs.sparkSession), scratch_tables() as store:
        signatures = store(_compute_signatures(docs, config))
        agg_exprs = [
            F.min("doc_id").alias("doc_id"),
            first("signature").alias("signature"),
        ]
        unique_docs = store(
            signatures.filter("n_shingles > 0").groupBy("fingerprint").agg(*agg_exprs)
        )

        members = _find_candidate_buckets(unique_docs, config, store)
        texts = store(
            docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        components = _find_connected_components(
            members, texts, config, docs_per_chunk, store
        )

        resolved_component = coalesce("component", "doc_id").alias("component")
        component_lookup = store(
            unique_docs.join(components, "doc_id", "left").select(
                "fingerprint", resolved_component
            )
        )
        component = coalesce("component", "doc_id")
        return materialize(
            join_dimension(
                signatures, component_lookup, "fingerprint", "doc_id"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the smallest ID per near-duplicate group."""
    groups = find_near_duplicate_groups(docs, config)
    rows_per_id = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(rows_per_id.filter(~col("kept") | (col("count") > 1)))
    valid_docs = docs.filter(col("doc_id").isNotNull())
    unique_docs = valid_docs.join(
        duplicate_ids, valid_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    ids_to_deduplicate = duplicate_ids.filter("kept")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(ids_to_deduplicate, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit fingerprint and signature (low byte of each slot)."""
    num_slots = slot_count(config.bands * config.slots_per_band)

    def compute_batch_signatures(texts: pa.Array) -> list[Sequence]:
        shingle_sets = build_shingle_sets(
            hash_whitespace_tokens(texts), config.shingle_words
        )
        fingerprints = [
            xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets.runs()
        ]
        signatures = super_minhash(shingle_sets, num_slots).astype(np.uint8)
        return [
            shingle_sets.sizes(),
            fingerprints,
            [signature.tobytes() for signature in signatures],
        ]

    schema = "n_shingles long, fingerprint string, signature binary"
    return map_texts(docs, compute_batch_signatures, schema, ["doc_id"])


def _find_connected_components(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    chunk_size: int,
    store: Store,
) -> DataFrame:
    """Return the ``component`` of every ``doc_id`` that has a verified edge."""
    edges, remaining_pairs = [], math.inf
    for iteration in count():
        edges.append(
            store(
                _verify_candidate_pairs(
                    _build_pivot_tiles(members, chunk_size, store), texts, config
                )
            )
        )
        components = find_connected_components(union_all(edges), store)
        members = _find_unresolved_buckets(members, components, iteration, store)
        group_members, group_stats = _build_bucket_groups(members, store)
        size = col("size").cast("double")
        previous_pairs = remaining_pairs
        remaining_pairs, num_docs = group_stats.agg(
            F.sum(size * col("outsiders")), F.sum(size)
        ).first()
        if remaining_pairs is None:
            return components
        pair_threshold = max(
            _TILE_COUNT_THRESHOLD * chunk_size**2, _PER_DOCUMENT_THRESHOLD * num_docs
        )
        if (
            not pair_threshold
            < remaining_pairs
            <= _PROGRESS_RATIO_THRESHOLD * previous_pairs
        ):
            break
    edges.append(
        store(
            _verify_candidate_pairs(
                _build_cross_component_tiles(group_members, group_stats, chunk_size),
                texts,
                config,
            )
        )
    )
    return find_connected_components(union_all(edges), store)


def _find_candidate_buckets(
    unique_docs: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, using the smallest ID as pivot."""
    band_width = config.slots_per_band
    band = explode(sequence(lit(0), lit(config.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_width + 1, band_width)
    )
    members = unique_docs.select("*", band).select(bucket.alias("bucket"), "doc_id")
    agg_exprs = [F.min("doc_id").alias("first"), F.count("*").alias("parts")]
    bucket_stats = members.groupBy("bucket").agg(*agg_exprs)
    candidates = join_dimension(
        members,
        store(bucket_stats.filter("parts > 1")),
        "bucket",
        "doc_id",
        how="inner",
    )
    pivot = _make_pivot(col("first"), col("first"), col("first"))
    return store(candidates).withColumns({"component": col("doc_id"), "pivot": pivot})


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, iteration: int, store: Store
) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    Each bucket gets a new pivot and a group key, ``family``, which is its largest component's ID.
    """
    members = members.select("bucket", "doc_id").join(components, "doc_id", "left")
    members = store(members.withColumn("component", coalesce("component", "doc_id")))
    pivot = _make_pivot(
        xxhash64(lit(iteration), "doc_id"), col("doc_id"), col("component")
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.min(pivot).alias("pivot")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.min("pivot").alias("pivot"),
        F.min(struct(-col("size"), "component"))["component"].alias("family"),
    )
    return join_dimension(
        members,
        store(bucket_stats.filter("parts > 1")),
        "bucket",
        "doc_id",
        how="inner",
    )


def _make_pivot(priority: Column, doc_id: Column, component: Column) -> Column:
    fields = {"priority": priority, "doc_id": doc_id, "component": component}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _build_pivot_tiles(members: DataFrame, chunk_size: int, store: Store) -> DataFrame:
    """Build tiles that pair documents with their top-ranked pivots, grouped by first pivot."""
    candidates = members.filter(
        (col("parts") > 2) & (col("component") != col("pivot.component"))
    )
    top_pivots = F.slice(sort_array(collect_set("pivot")), 1, _PIVOTS_PER_DOCUMENT)
    probe_docs = candidates.groupBy("doc_id", "component").agg(
        top_pivots.alias("pivots")
    )
    probe_docs = store(probe_docs.withColumn("family", col("pivots")[0]["doc_id"]))
    chunk_counts = store(
        probe_docs.groupBy("family").agg(
            ceil(F.count("*") / chunk_size).alias("chunks")
        )
    )
    tile_id = _tile_id(_chunk_id(col("chunks")))
    probe_docs = join_dimension(
        probe_docs, chunk_counts, "family", "doc_id"
    ).withColumn("tile", tile_id)

    pivot_rows = probe_docs.select("tile", inline("pivots")).drop("priority").distinct()
    probe_rows = probe_docs.select(
        "tile", "doc_id", "component", col("pivots.doc_id").alias("asks")
    )
    return union_all([probe_rows, pivot_rows.withColumn("answers", array("doc_id"))])


def _build_bucket_groups(
    members: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each bucket group's documents with their buckets, and per-group document counts."""
    buckets = collect_list("bucket").alias("buckets")
    group_members = store(members.groupBy("family", "doc_id", "component").agg(buckets))
    group_stats = group_members.groupBy("family").agg(
        F.count("*").alias("size"),
        count_if(col("component") != col("family")).alias("outsiders"),
    )
    return group_members, store(group_stats)


def _build_cross_component_tiles(
    group_members: DataFrame, group_stats: DataFrame, chunk_size: int
) -> DataFrame:
    """Build tiles that pair each bucket group's leading chunks with all of its chunks.

    The leading chunks hold the documents not yet merged into the group's largest component.
    """
    is_unmerged = col("component") != col("family")
    own_chunk = col("own")
    other_chunk = col("other")
    num_chunks, num_leading_chunks = (
        ceil(col(name) / chunk_size) for name in ("size", "outsiders")
    )
    num_paired_chunks = when(is_unmerged, num_chunks).otherwise(num_leading_chunks)
    chunk_assignments = (
        join_dimension(group_members, group_stats, "family", "doc_id")
        .withColumn(
            "own",
            _chunk_id(when(is_unmerged, num_leading_chunks).otherwise(num_chunks)),
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_chunks - 1)))
    )

    def salt_bucket_keys(chunk_id: Column) -> Column:
        return transform("buckets", lambda bucket: bucket.bitwiseXOR(chunk_id))

    return chunk_assignments.select(
        _tile_id(
            least(own_chunk, other_chunk) * num_chunks
            + greatest(own_chunk, other_chunk)
        ).alias("tile"),
        "doc_id",
        "component",
        when(is_unmerged, salt_bucket_keys(other_chunk)).alias("asks"),
        salt_bucket_keys(own_chunk).alias("answers"),
    )


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_chunks)


def _tile_id(tile_index: Column) -> Column:
    """Assign consecutive IDs to a group's tiles so they are partitioned round-robin."""
    return shiftrightunsigned(xxhash64("family"), 2) + tile_index


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between components for the similar document pairs in each tile.

    Two documents are compared if a probe key (``asks``) of one matches an index key (``answers``)
    of the other.
    """

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                hash_whitespace_tokens(batch["text"]), config.shingle_words
            )
            columns = [
                batch[name].to_pylist()
                for name in ("tile", "component", "asks", "answers")
            ]
            yield from zip(*columns, shingle_sets.runs())

    def verify_partition(batches: Batches) -> Batches:
        tiles = groupby(iter_rows(batches), itemgetter(0))
        edges = [
            edge for _, tile in tiles for edge in _find_tile_edges(tile, config.percent)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles_with_text = tiles.join(texts, "doc_id").repartitionById(
        num_partitions, (col("tile") % num_partitions).cast("int")
    )
    sorted_tiles = tiles_with_text.sortWithinPartitions(
        "tile", col("asks").isNotNull(), "doc_id"
    )
    return sorted_tiles.mapInArrow(verify_partition, "a long, b long")


def _find_tile_edges(
    tile: Iterable[tuple], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the tile's edges by comparing each document with earlier ones."""
    union_find = UnionFind()
    inverted_index = defaultdict(list)
    components, shingle_sets = [], []
    for _, component, probe_keys, index_keys, shingles in tile:
        size = len(shingles)
        # Evaluate lazily so that once a component matches, its remaining documents are skipped.
        candidates = (
            i
            for i in set(
                chain.from_iterable(
                    inverted_index.get(key, ()) for key in probe_keys or ()
                )
            )
            if threshold_percent * max(size, len(shingle_sets[i]))
            <= 100 * min(size, len(shingle_sets[i]))
            and union_find.find(components[i]) != union_find.find(component)
        )
        while candidate_batch := list(islice(candidates, _COMPARISON_BATCH_SIZE)):
            for match_index in _find_similar_sets(
                shingles, [shingle_sets[i] for i in candidate_batch], threshold_percent
            ):
                if union_find.union(
                    other_component := components[candidate_batch[match_index]],
                    component,
                ):
                    yield other_component, component
        for key in index_keys or ():
            inverted_index[key].append(len(shingle_sets))
        components.append(component)
        shingle_sets.append(shingles)


def _find_similar_sets(
    shingles: np.ndarray, candidates: list[np.ndarray], threshold_percent: int
) -> list[int]:
    """Return the indices of candidates that meet the Jaccard threshold. Sets must be sorted."""
    sizes = np.array([len(candidate) for candidate in candidates])
    candidate_shingles = np.concatenate(candidates)
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    intersection_sizes = np.add.reduceat(
        is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return np.flatnonzero(
        100 * intersection_sizes
        >= threshold_percent * (len(shingles) + sizes - intersection_sizes)
    ).tolist()
