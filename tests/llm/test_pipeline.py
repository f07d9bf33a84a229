"""Test the corpus pipeline end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from runsheet.llm import bpe
from runsheet.llm.documents import DOCUMENT_COLUMNS, read_corpus_table
from tests.llm.corpus import documents, edge_case_documents, random_text, write_tables
from tests.support import collect_dict, create_df, collect_tuples

LEAKED_TEXT = random_text("leak", 15)


def write_pipeline_inputs(spark, folder: Path, docs) -> str:
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, LEAKED_TEXT)])
    return write_tables(folder, documents=docs, benchmark=benchmark_df)


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, output, monkeypatch
):
    header = random_text("header", 8)
    body = random_text("body", 200)
    unique_body = random_text("own", 50)
    docs = documents(
        spark,
        f"{header}\n{body}",
        "12345 67890 !!!",
        {"text": "これは 日本語 の 文章 です", "lang": None},
        f"{header}\n{body}",
        f"{body} and a little more",
        f"{random_text('before', 30)} {LEAKED_TEXT} {random_text('after', 30)}",
        f"{header}\n{unique_body}",
    )
    tables_dir = write_pipeline_inputs(spark, tmp_path, docs)
    encoded_df = corpus_pipeline.run(spark, tables_dir, output)

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [
        read_corpus_table(spark, f"{output}/{name}", "documents")
        for name in stage_names[:-1]
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_dfs)
    assert [list(collect_dict(df, "doc_id", "text")) for df in stage_dfs] == [
        [1, 4, 5, 6, 7],
        [1, 5, 6, 7],
        [1, 6, 7],
        [1, 7],
    ]
    assert collect_dict(stage_dfs[-1], "doc_id", "n_chars") == {
        1: None,
        7: len(unique_body),
    }
    decoded = collect_dict(
        bpe.decode(encoded_df, bpe.Vocabulary(spark)), "doc_id", "decoded"
    )
    assert decoded == {1: f"{header}\n{body}".encode(), 7: unique_body.encode()}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in stage_names]
    )
    assert collect_tuples(
        corpus_pipeline.run(spark, tables_dir, output)
    ) == collect_tuples(encoded_df)


def test_edge_case_documents(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, edge_case_documents(spark))
    )
    assert collect_tuples(encoded_df, "doc_id", "lossless") == [
        (doc_id, True) for doc_id in (None, 4, 5, 7, 7)
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, documents(spark))
    ).isEmpty()
