"""Test the pipeline stages on a corpus with known cases. The texts and toxic term are synthetic."""

import pytest

import corpus_pipeline
from tapetone.llm.runtime import materialize
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    labels,
    edge_case_texts,
    random_prose,
    split_words,
)

PASSAGE = random_prose(500, 51)
SENTENCE = random_prose(501, 40)
CLEAN_DOCS = [(i, random_prose(i, 80), f"source{i % 3}") for i in range(60)]
TOXIC_DOCS = [(i, f"{random_prose(i, 80)} snargle", "source0") for i in range(100, 120)]
FILTER_TARGET_DOCS = [
    (200, random_prose(1, 80)),
    (201, replace_words(random_prose(2, 80), 79)),
    (202, f"{random_prose(202, 70)}[{PASSAGE}]"),
    (203, f"({PASSAGE}){random_prose(203, 70)}"),
    (204, f"{random_prose(204, 70)} {SENTENCE}"),
    (205, f"{SENTENCE} {random_prose(205, 70)}<{PASSAGE}>"),
]


def write_tables(output_dir, docs_df, labels_df):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Collect each stage's output, re-adding the conflicting columns before the next stage."""
    docs_df = make_documents_df(
        spark, CLEAN_DOCS + TOXIC_DOCS + FILTER_TARGET_DOCS + edge_case_texts()
    )
    labels_df = labels(spark, [(i, 1, int(i >= 100)) for i in range(115)])
    corpus_dir = write_tables(tmp_path_factory.mktemp("corpus"), docs_df, labels_df)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        rows_by_stage[name] = result_df.collect()
        docs_df = result_df.unionByName(docs_df.limit(0), allowMissingColumns=True)
    return rows_by_stage


def test_intermediate_stages_return_document_columns(outputs):
    for rows in list(outputs.values())[:-1]:
        assert list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    assert len(outputs["toxicity"]) == len(
        CLEAN_DOCS + FILTER_TARGET_DOCS + edge_case_texts()
    )
    assert not any("snargle" in (row.text or "") for row in outputs["toxicity"])


def test_deduplication_removes_only_later_duplicates(outputs):
    before, after = (
        {row[:2] for row in outputs[name]} for name in ("toxicity", "near_duplicates")
    )
    assert before - after == set(FILTER_TARGET_DOCS[:2])
    assert len(outputs["near_duplicates"]) == len(after)


def test_passage_deduplication_removes_only_the_repeated_passage(outputs):
    before = {row[:2] for row in outputs["near_duplicates"]}
    after = {row[:2] for row in outputs["repeated_passages"]}
    assert after == {
        (doc_id, text and text.replace(PASSAGE, "")) for doc_id, text in before
    }
    assert all(
        row.n_chars == len(row.text) for row in outputs["repeated_passages"] if row.text
    )


def test_mixing_upsamples_by_50_percent_and_packing_preserves_token_count(
    outputs, encode
):
    word_counts = {
        name: sum(len(split_words(r.text)) for r in outputs[name])
        for name in list(outputs)[2:4]
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["repeated_passages"], abs=2
    )
    token_count = sum(len(encode(row.text)) + 1 for row in outputs["source_mixing"])
    assert sum(piece.length for piece in outputs["packing"]) == token_count


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_tables(tmp_path, make_documents_df(spark, []), labels(spark, []))
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
