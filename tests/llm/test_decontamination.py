"""Tests for benchmark decontamination."""

import random

from runsheet.llm import decontamination
from runsheet.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import collect_dict, create_df, collect_tuples

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, *items: tuple):
    return create_df(spark, "item_id bigint, text string", list(items))


def test_reports_spans_for_matching_windows_and_short_items(spark):
    items = benchmark(
        spark,
        (10, BENCHMARK_TEXT),
        (9, "Who, me?"),
        (9, "who me"),
        (3, None),
        (4, "?!"),
        (None, "é"),
    )
    words = BENCHMARK_TEXT.split()
    docs = documents(
        spark,
        "so " + "-".join(words[:11]).upper() + ", who\nme",
        " ".join(words[:9]),
        " ".join([*words[2:], "and", *words[:10]]),
        " ".join([*words[:6], "and", *words[2:10]]),
        "É é",
    )
    result = find_contamination(docs, items)
    assert collect_tuples(
        result, "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "item_ids"
    ) == [
        (1, 14, 13, [1], [14], [9, 10]),
        (2, 9, 0, [], [], []),
        (3, 21, 20, [0, 11], [10, 21], [10]),
        (4, 15, 0, [], [], []),
        (5, 2, 1, [1], [2], []),
    ]
    assert collect_tuples(drop_contaminated(docs, items), "doc_id") == [(2,), (4,)]


def test_no_false_negatives_with_dense_overlaps_and_bitmap_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BITMAP_WORDS", 1)
    rng = random.Random(7)
    items = [rng.choices("ab", k=length) for length in (4, 7, 9, 10, 11, 16, 25, 25)]
    texts = [rng.choices("ab", k=rng.randint(0, 70)) for _ in range(150)]
    expected = []
    for doc_id, words in enumerate(texts, 1):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            window_size = min(len(item), 10)
            windows = [
                item[i : i + window_size] for i in range(len(item) - window_size + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + window_size] in windows
            ):
                hit_positions.update(range(start, start + window_size))
                matched_item_ids.add(item_id)
        expected.append(
            (doc_id, len(hit_positions), sorted(matched_item_ids), bool(hit_positions))
        )
    result = find_contamination(
        documents(spark, *map(" ".join, texts)),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    assert (
        collect_tuples(result, "doc_id", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_lower_containment_threshold_tolerates_any_single_word_substitution(spark):
    words = BENCHMARK_TEXT.split()[:10]
    texts = [" ".join(words).replace(word, "other") for word in [*words, "two three"]]
    config = MatchConfig(shingle=1, percent=90)
    result = find_contamination(
        documents(spark, *texts), benchmark(spark, (1, BENCHMARK_TEXT)), config
    )
    assert list(collect_dict(result, "doc_id", "n_hit").values()) == [10] * 10 + [0]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    items = benchmark(
        spark,
        (1, random_text("repeated", 12)),
        (2, random_text("anonymous", 3)),
        (3, random_text(5999, 10)),
    )
    assert collect_tuples(find_contamination(docs, items), "doc_id", "n_hit") == list(
        zip([None, 1, 2, 3, 4, 5, 7, 7, 7], [3, 0, 0, 0, 10, 0, 0, 12, 12])
    )
    assert collect_tuples(drop_contaminated(docs, benchmark(spark))) == collect_tuples(
        docs
    )
