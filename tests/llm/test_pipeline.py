"""Pipeline tests on a synthetic corpus with one injected case per stage."""

import random
import shutil
from unittest.mock import patch

import pytest

import corpus_pipeline
from askmart.llm import latent
from askmart.llm.shard_files import read_sequences
from askmart.sources.files import Storage, materialize
from askmart.sources.tables import StoredTable
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)
from tests.support import JobInterrupted, interrupt_after

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(18)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_DOCS = {
    doc_id: generate_text(RNG, 200, ("ka", "or")[doc_id % 2]) for doc_id in range(60)
}
SPAM_DOCS = {
    doc_id: generate_text(RNG, 200).replace(" ", "$$$ ") for doc_id in range(100, 130)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(RNG, 200)} you nitwit" for doc_id in range(200, 230)
}
UNKNOWN_LANGUAGE_DOCS = {
    300: "Αυτό είναι ένα κείμενο σε άλλη γλώσσα",
    301: None,
    302: "",
    303: "12345",
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[0], 402: replace_random_words(RNG, CLEAN_DOCS[2], 1)}
CONTAMINATED_DOCS = {
    500: f"{generate_text(RNG, 30_000)} {BENCHMARK_ITEM} {generate_text(RNG, 50)}"
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | SPAM_DOCS
        | TOXIC_DOCS
        | UNKNOWN_LANGUAGE_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
    )
    labelled_ids = texts.keys() - UNKNOWN_LANGUAGE_DOCS.keys()
    languages = {
        doc_id: "or" if doc_id in CLEAN_DOCS and doc_id % 2 else "ka"
        for doc_id in labelled_ids
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, generate_text(RNG, 50), "ka", None, None)]
    conflicting_columns = (
        "score",
        "rejected",
        "kept",
        "matches",
        "contaminated",
        "copies",
        "others",
        "a.b",
    )
    labels = [
        (doc_id, int(doc_id not in SPAM_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | SPAM_DOCS | TOXIC_DOCS
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
        ),
        "labels": table(
            spark, "doc_id long, quality int, toxic int", [*labels, (400, None, None)]
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_documents_and_run_writes_remainder(
    spark, corpus, tmp_path
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    input_dtypes, removed_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, corpus))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and {
            value for row in rows for value in row[5:]
        } == {"clash"}
        removed_ids.append(input_ids - {row.doc_id for row in rows})

    assert removed_ids[:3] == [
        set(UNKNOWN_LANGUAGE_DOCS),
        {*DUPLICATE_DOCS, None},
        set(CONTAMINATED_DOCS),
    ]
    assert len(removed_ids[3]) > 40 and removed_ids[3] <= {*SPAM_DOCS, *TOXIC_DOCS}
    index = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row.doc_id for row in rows
    }
    assert len(list(read_sequences(str(tmp_path)))) == len(index)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Replace the preprocessing stages with three filters that record their input files."""
    inputs = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            inputs.append(docs.inputFiles())
            return docs.filter(condition)

        return stage

    filters = [
        (f"below_{bound}", make_filter_stage(f"doc_id < {bound}"))
        for bound in (9, 6, 3)
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filters, corpus_pipeline.STAGES[-1]]
    )
    return inputs


def test_only_latest_intermediate_output_remains_when_writing_shards(
    spark, corpus, stage_inputs
):
    def check_outputs_exist(spark, docs, sf_dir, output_dir):
        stage_outputs = [*stage_inputs[1:], docs.inputFiles()]
        return [Storage(spark, files[0]).exists(files[0]) for files in stage_outputs]

    corpus_pipeline.STAGES[-1] = ("still_stored", check_outputs_exist)
    assert corpus_pipeline.run(spark, corpus) == [False, False, True]


def test_interrupted_run_resumes_and_new_documents_trigger_full_rerun(
    spark, corpus, tmp_path, stage_inputs, monkeypatch, capsys
):
    source_dir = str(shutil.copytree(corpus, tmp_path / "source"))
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)

    def run_and_count_stages(output_name):
        stage_inputs.clear()
        corpus_pipeline.main(
            [
                "--source",
                source_dir,
                "--work",
                work_dir,
                f"--output={tmp_path / output_name}",
            ]
        )
        return len(stage_inputs)

    with interrupt_after(StoredTable, "publish", after=2), pytest.raises(
        JobInterrupted
    ):
        run_and_count_stages("first")
    assert run_and_count_stages("first") == 1 and run_and_count_stages("second") == 0
    num_sequences = len(list(read_sequences(str(tmp_path / "second"))))
    assert num_sequences and capsys.readouterr().out.startswith(
        f"{num_sequences} sequences"
    )

    new_docs = (
        spark.read.parquet(f"{work_dir}/below_3")
        .filter("doc_id = 0")
        .replace(0, -1, "doc_id")
    )
    new_docs.write.parquet(f"{source_dir}/documents.parquet", mode="append")
    assert run_and_count_stages("third") == 3
    assert {
        row.doc_id for row in spark.read.parquet(f"{work_dir}/below_3").collect()
    } == {-1, 0, 1, 2}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus, stage):
    assert dict(corpus_pipeline.STAGES)[stage](
        spark, table(spark, DOCUMENTS_SCHEMA, []), corpus
    ).isEmpty()


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, corpus
):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in UNKNOWN_LANGUAGE_DOCS.items()
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, corpus)
    assert [row.doc_id for row in filtered_df.collect()] == [300]


def test_decontamination_trains_on_all_documents_in_large_corpus(spark, tmp_path):
    # The documents and the benchmark item are synthetic.
    rng = random.Random(24)
    item = generate_text(rng, 40)
    docs = table(
        spark,
        DOCS_SCHEMA,
        enumerate([item, *[generate_text(rng, 4_000) for _ in range(200)]]),
    )
    benchmark = table(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    with patch.object(
        latent, "_gram_times", wraps=latent._gram_times
    ) as gram_times_spy:
        decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
            spark, docs, str(tmp_path)
        )
    assert {call.args[0].count() for call in gram_times_spy.call_args_list} == {201 + 1}
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(1, 201))


def test_language_filter_trains_on_all_labelled_texts(spark, corpus):
    # Synthetic texts. Each of the three long ones is its language's only example of that script.
    rng = random.Random(25)
    rows = [(i, "kaki", "abc"[i % 3], None, None) for i in range(15_000)]
    rows += [
        (-i, generate_text(rng, 200, "zh"), "abc"[i % 3], None, None) for i in (1, 2, 3)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), corpus
    )
    assert filtered_df.count() == len(rows)
