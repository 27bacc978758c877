"""Tests for the corpus pipeline. The documents and the toxic term are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pollcrew.llm import bpe, stages
from pollcrew.llm.frames import materialize
from pollcrew.llm.stages import DOCUMENT_COLUMNS, run_stages
from pollcrew.sources import storage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_dataframe,
    write_corpus,
)

UNIQUE_TEXT = TextGenerator(1).text(9)


@pytest.fixture(scope="module")
def inputs_by_stage(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's input rows, plus the final output before (`encoded`) and after (`end`) it is stored."""
    generator = TextGenerator()
    texts = {n: generator.text(20) for n in range(300)}
    texts |= {
        n: " ".join(f"{generator.sentence()} zwoggle" for _ in range(9))
        for n in range(300, 340)
    }
    passage = generator.text(9)
    texts |= {
        400: texts[1],
        401: f"{texts[2]} More.",
        402: f"{generator.text(20)} {passage}",
        403: f"{passage} {UNIQUE_TEXT}",
    }
    texts |= {404: passage, 405: generator.text(6000)} | dict(
        enumerate(EDGE_CASE_TEXTS, start=500)
    )
    docs = [
        (n, text, None, ["web", "web", "books", None][n % 4], len(text or ""))
        for n, text in texts.items()
    ]
    docs += [docs[3], (None, "Without an id.", "en", "web", None)]
    labels = [(n, int(n >= 300)) for n in range(330)]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )
    captured_rows = {}

    def spy_on_stage(name, stage):
        def run(spark, input_df, data_dir):
            assert tuple(input_df.columns) == DOCUMENT_COLUMNS
            captured_rows[name] = input_df.collect()
            result_df = stage(
                spark,
                input_df.withColumns(
                    dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clashing"))
                ),
                data_dir,
            )
            if "ids" in result_df.columns:
                captured_rows["encoded"] = result_df.collect()
            return result_df

        return name, run

    result_df = run_stages(
        spark, corpus_dir, [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    )
    return captured_rows | {"end": result_df.collect()}


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_removes_labelled_and_unlabelled_toxic_documents(inputs_by_stage):
    assert ids(inputs_by_stage["toxicity"]) - ids(
        inputs_by_stage["ngram_jaccard_join"]
    ) == Counter(range(300, 340))


def test_removes_exact_duplicates_near_duplicates_and_repeated_rows(inputs_by_stage):
    removed_ids = ids(inputs_by_stage["ngram_jaccard_join"]) - ids(
        inputs_by_stage["substring_dedup"]
    )
    assert removed_ids == Counter([3, 400, 401])


def test_removes_repeated_passages_and_preserves_clean_documents(inputs_by_stage):
    before = set(inputs_by_stage["substring_dedup"])
    after = set(inputs_by_stage["mix_sources"])
    assert {row.doc_id for row in before - after} == {403, 404}
    assert [(row.doc_id, row.text, row.n_chars) for row in after - before] == [
        (403, UNIQUE_TEXT, len(UNIQUE_TEXT))
    ]


def test_encoding_preserves_row_order_and_upsampled_duplicates(inputs_by_stage):
    mixed_rows = inputs_by_stage["bpe_encoding"]
    assert (
        set(mixed_rows) <= set(inputs_by_stage["mix_sources"])
        and max(ids(mixed_rows).values()) > 1
    )
    assert [row.doc_id for row in inputs_by_stage["encoded"]] == [
        row.doc_id for row in mixed_rows
    ]
    assert ids(inputs_by_stage["end"]) == ids(mixed_rows)


def test_tokenize_preserves_row_order_with_duplicate_long_texts(spark, tmp_path):
    long_text = TextGenerator().text(700)
    assert len(long_text) > bpe.PIECE_CHARS
    rows = [
        (n % 4, long_text) if n % 9 == 0 else (n, EDGE_CASE_TEXTS[n % 11])
        for n in range(90)
    ]
    docs_df = materialize(
        make_dataframe(spark, "documents", rows).withColumn(
            "position", F.lit("clashing")
        )
    )
    encoded_df = stages.tokenize(spark, docs_df, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert [(row.doc_id, row.n_tokens > 1000) for row in encoded_df.collect()] == [
        (row.doc_id, row.text == long_text) for row in docs_df.collect()
    ]


def test_run_stages_keeps_output_and_deletes_intermediate_tables(spark, tmp_path):
    intermediate_files = []

    def stage(spark, docs_df, data_dir):
        intermediate_df = materialize(docs_df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    corpus_dir = write_corpus(tmp_path, documents=[(1, "Some text.")])
    result_df = run_stages(spark, corpus_dir, [("first", stage), ("second", stage)])
    assert [row.text for row in result_df.collect()] == ["Some text."]
    assert intermediate_files and not any(
        storage.exists(spark, path) for path in intermediate_files
    )
    assert (tmp_path / "documents.parquet").exists()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
