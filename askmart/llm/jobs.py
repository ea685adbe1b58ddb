"""Corpus job entry points that read tables from a source directory and use production settings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from askmart.llm import search
from askmart.llm.decontamination import find_contamination
from askmart.llm.domains import predict_domain_posteriors, fit_domain_model
from askmart.llm.extraction import extract_main_text
from askmart.llm.language import fit_language_model, identify_languages
from askmart.llm.mixing import fit_sampling_rates
from askmart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from askmart.llm.shards import write_training_shards
from askmart.llm.tokenizer import load_tokenizer
from askmart.sources.files import create_scratch_folder

# Target fraction of training tokens for each domain.
DOMAIN_WEIGHTS = {"prose": 0.90, "low_quality": 0.06, "toxic": 0.04}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def find_nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` matches for each embedding whose id is a multiple of ``query_stride``."""
    vectors = search.quantise(read_table(spark, source_dir, "embeddings"))
    return search.top_k(
        search.build_index(vectors),
        vectors.filter(col("vec_id") % query_stride == 0),
        k,
    )


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def identify_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model, carry=["doc_id", "held_out"])


def find_duplicate_groups(
    spark: SparkSession, source_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    docs = read_table(spark, source_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words))


def compute_mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's posteriors, in ``DOMAIN_WEIGHTS`` order, and its sampling rate."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return fit_rates_from_labels(docs, labels, carry=["doc_id", "source"])


def fit_rates_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fit sampling rates to target ``weights``, deriving domains from quality and toxicity labels."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "prose")
    )
    model = fit_domain_model(docs, labels.withColumn("domain", domain), list(weights))
    return fit_sampling_rates(
        predict_domain_posteriors(docs, model, carry), list(weights.values())
    )


def find_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def build_training_shards(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as training shards and return the sequence index."""
    return shard_corpus(read_table(spark, source_dir, "documents"), output_dir)


def shard_corpus(
    docs: DataFrame,
    output_dir: str | None = None,
    vocabulary: str | None = None,
    shuffle_key: str = "epoch-0",
) -> DataFrame:
    """Write shards to ``output_dir``, or to a scratch directory deleted on application exit."""
    shard_dir = output_dir or create_scratch_folder(docs.sparkSession)
    return write_training_shards(
        docs, shard_dir, load_tokenizer(vocabulary), shuffle_key
    )
