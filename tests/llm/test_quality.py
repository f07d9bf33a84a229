"""Test quality metrics and boilerplate removal."""

from runsheet.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    with_text_metrics,
)
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import collect_dict, collect_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_metrics(spark):
    expected = {
        "é😀\u00a0x\v<b>#": (2, 8, 3, 0, 0),
        "a\n\n \n \na\na \na": (4, 4, 0, 2, 0),
        "a b c d e x a b c d e": (11, 11, 0, 0, 10),
        "a b c d e x A b c d e": (11, 11, 0, 0, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "x a a a a a a y": (8, 8, 0, 0, 6),
        "go " * 100_000: (100_000, 200_000, 0, 0, 100_000),
    }
    actual = collect_tuples(
        with_text_metrics(documents(spark, *expected)), "text", *METRIC_COLUMNS
    )
    assert {text: tuple(counts) for text, *counts in actual} == expected


def test_base_rules_at_threshold_boundaries(spark):
    wrap_in_repeated_ngram = "a b c d e {} a b c d e".format
    docs = documents(
        spark,
        random_text(1, 9),
        random_text(2, 10),
        wrap_in_repeated_ngram(random_text(3, 39)),
        wrap_in_repeated_ngram(random_text(4, 40)),
    )
    assert collect_dict(apply_quality_rules(docs), "doc_id", "kept") == {
        1: False,
        2: True,
        3: False,
        4: True,
    }


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    menu_line = "Home and  news of {} for all our dear readers".format
    body = random_text("body", 40)
    docs = documents(
        spark,
        f"{menu_line(2020)}\n{body}\n",
        f"{body}\n\t{menu_line(7).upper()}",
        f"{menu_line(1)}\nshort rest",
        {
            "text": f"{menu_line(1)}\n{random_text(4, 200)}\n{menu_line(1)}\n{menu_line(1)}",
            "source": "other",
        },
    )
    result_df = apply_quality_rules(
        docs.union(docs.filter("doc_id = 1")), QualityThresholds(few_documents=2)
    )
    assert collect_tuples(
        result_df.filter("doc_id < 4"), "doc_id", "clean_text", "base_failed", "kept"
    ) == [
        *[(1, f"{body}\n", False, True)] * 2,
        (2, body, False, True),
        (3, "short rest", False, False),
    ]
    assert collect_tuples(
        result_df.filter("doc_id = 4"), "n_boilerplate_lines", "kept"
    ) == [(0, True)]


def test_boilerplate_threshold_scales_with_host_document_count(spark):
    rows = [{"text": "rare" if n < 5 else "usual", "source": None} for n in range(20)]
    thresholds = QualityThresholds(line_share=0.25, few_documents=1)
    result_df = apply_quality_rules(documents(spark, *rows), thresholds)
    assert set(collect_tuples(result_df, "text", "clean_text")) == {
        ("rare", "rare"),
        ("usual", ""),
    }


def test_edge_case_documents(spark):
    result_df = apply_quality_rules(edge_case_documents(spark))
    assert collect_tuples(result_df, "doc_id", "n_words", "kept", "host") == [
        (doc_id, word_count, word_count > 0, "mine")
        for doc_id, word_count in zip(
            [None, 1, 2, 3, 4, 5, 7, 7, 7], [30, 0, 0, 0, 60_000, *[30] * 4]
        )
    ]
