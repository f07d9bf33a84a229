"""Tests for line deduplication within a corpus and across batches."""

import pytest

from runsheet.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.corpus import documents, edge_case_documents
from tests.support import collect_tuples


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_line_in_lowest_doc_id_regardless_of_batching(spark, batches):
    docs = documents(
        spark,
        "ten chars!\nninechars\nten chars!\nÉcole normale",
        " \tTEN Chars!\r\nninechars\nécole normale\n",
        "ten  chars!\néééééééé9\nonly here twice\nonly here twice",
        "éééééééé9\nÉCOLE NORMALE",
        "ten chars!",
    )
    assert collect_tuples(
        deduplicate_lines(docs, batches=batches),
        "doc_id",
        "n_lines",
        "n_dropped",
        "kept_text",
    ) == [
        (1, 4, 0, "ten chars!\nninechars\nten chars!\nÉcole normale"),
        (2, 4, 1, "ninechars\nécole normale\n"),
        (3, 4, 0, "ten  chars!\néééééééé9\nonly here twice\nonly here twice"),
        (4, 2, 1, "éééééééé9"),
        (5, 1, 1, ""),
    ]


def test_index_persists_lines_across_compactions_and_reopening(spark, output):
    def ingest_batch(batch_no: int) -> list[tuple]:
        text = "\n".join(
            f"first seen in batch {batch}" for batch in range(1, batch_no + 1)
        )
        docs = documents(spark, {"doc_id": 100 - batch_no, "text": text})
        return collect_tuples(
            LineIndex(spark, output, fanout=2).deduplicate(docs), "kept_text"
        )

    level_history = []
    for batch_no in range(1, 6):
        assert ingest_batch(batch_no) == [(f"first seen in batch {batch_no}",)]
        level_history.append(LineIndex(spark, output).levels())
    assert level_history == [{1: 0}, {2: 1}, {3: 0, 2: 1}, {4: 2}, {5: 0, 4: 2}]
    assert ingest_batch(3) == [("first seen in batch 3",)]
    assert spark.catalog.listTables(pattern="line_run*") == []


def test_handles_edge_case_rows(spark):
    result = deduplicate_lines(edge_case_documents(spark))
    assert collect_tuples(result, "doc_id", "n_lines", "n_dropped", "key") == [
        (doc_id, n_lines, 0, "mine")
        for doc_id, n_lines in zip(
            [None, 1, 2, 3, 4, 5, 7, 7, 7], [1, 1, 1, 3, 6000, 1, 1, 1, 1]
        )
    ]


def test_drops_lines_per_row_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark,
        {"doc_id": None, "text": "the shared line\na"},
        {"doc_id": 5, "text": "b\nthe shared line"},
        {"doc_id": 5, "text": "the shared line\nc"},
        {"doc_id": -1, "text": "the shared line"},
    )
    assert collect_tuples(deduplicate_lines(docs), "doc_id", "kept_text") == [
        (None, "a"),
        (-1, "the shared line"),
        (5, "b"),
        (5, "c"),
    ]
