"""Build training shards from raw documents: language filter, deduplication, decontamination, mixing.

Every stage takes the session, the previous stage's output, and the source table directory. All but
the last return their input columns, whatever their names. Each processes texts in full, accepts
empty input, and passes through nulls in other columns. Deduplication removes duplicate rows, and
only the mixing stage can reintroduce them.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from askmart.llm.decontamination import find_contamination
from askmart.llm.jobs import fit_rates_from_labels, read_table, shard_corpus
from askmart.llm.language import fit_language_model, identify_languages
from askmart.llm.mixing import resample
from askmart.llm.near_duplicates import drop_near_duplicates
from askmart.session import start_session
from askmart.sources.files import files_mark, materialized
from askmart.sources.tables import StoredTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PASSTHROUGH_COLUMNS = ["text", "others"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from model
    training. If ``lang`` is null in every row, all texts that contain a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    classified_df = identify_languages(
        _pack_extra_columns(docs), model, carry=_PASSTHROUGH_COLUMNS
    )
    return _unpack_extra_columns(classified_df.filter(~col("rejected")), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Texts without words never match and are kept; rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_extra_columns(docs), benchmark, carry=_PASSTHROUGH_COLUMNS
    )
    return _unpack_extra_columns(flagged_df.filter(~col("contaminated")), docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample low-quality and toxic text, upsample some prose, and drop texts without tokens."""
    return resample(
        docs, fit_rates_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row's text in training order, and return the sequence index."""
    return shard_corpus(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_shards", write_token_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's output from Parquet.

    A stage's output is deleted once the next is written. With a ``work_dir`` it is kept there under
    the stage's name, and a later run skips the stage unless its input files, or those of ``labels``
    or ``benchmark``, have changed in name or size. Empty input produces an empty index.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in transform_stages:
            if work_dir:
                docs = _load_or_run_stage(
                    StoredTable(spark, f"{work_dir}/{name}"), stage, docs, sf_dir
                )
            else:
                with cleanup_stack.pop_all():
                    docs = cleanup_stack.enter_context(
                        materialized(stage(spark, docs, sf_dir))
                    )
        return write_stage(spark, docs, sf_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and print the size of the training set."""
    parser = ArgumentParser(description="From raw documents to training shards.")
    parser.add_argument(
        "--source", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--work", help="keeps each stage's result, so that a rerun goes on from it"
    )
    args = parser.parse_args(argv)
    index = run(start_session("askmart-corpus"), args.source, args.output, args.work)
    sequence_count, token_count = index.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{sequence_count} sequences with {token_count} tokens")


def _load_or_run_stage(
    output_table: StoredTable, stage: Stage, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return a stage's stored output, running the stage only if none exists for these inputs."""
    spark = docs.sparkSession
    inputs = [
        docs,
        *[read_table(spark, sf_dir, name) for name in ("labels", "benchmark")],
    ]
    input_fingerprint = "; ".join(map(files_mark, inputs))
    output_table.finish_publishing()
    if output_table.state().label != input_fingerprint:
        output_table.replace(stage(spark, docs, sf_dir), input_fingerprint)
    return spark.read.parquet(output_table.path)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct to avoid name collisions with operator output."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_extra_columns(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = [
        col("text") if name == "text" else col("others")[name]
        for name in original_df.columns
    ]
    return rows.select(columns).toDF(*original_df.columns)


if __name__ == "__main__":
    main()
