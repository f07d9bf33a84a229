"""Tests for language identification."""

import re
from collections import Counter

import pytest

from runsheet.llm import languages, queries
from runsheet.llm.documents import read_documents
from runsheet.llm.languages import identify_languages, learn_profiles
from tests.llm.corpus import documents, edge_case_documents, write_tables
from tests.support import collect_dict, collect_tuples

SAMPLES = {
    "en": "The weather is fine, and the children are playing with their friends in the garden.",
    "de": "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden draußen im Garten.",
    "el": "Ο καιρός είναι καλός και τα παιδιά παίζουν με τους φίλους τους στον κήπο.",
}


def rank_ngrams(text: str, size: int) -> dict[str, int]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def labelled_documents(spark, samples: dict[str, str]):
    return documents(
        spark, *({"text": text, "lang": lang} for lang, text in samples.items())
    )


def test_scores_are_out_of_place_distances(spark, monkeypatch):
    monkeypatch.setattr(languages, "WINDOW_CHARS", 7)
    texts = ["THEIR garden", "die Kinder, 42 Freunde", "τα παιδιά", "a"]
    profiles = learn_profiles(labelled_documents(spark, SAMPLES), size=80)
    predictions = identify_languages(documents(spark, *texts), profiles, size=25)
    for text, predicted, score in collect_tuples(
        predictions, "text", "lang_pred", "score"
    ):
        ranks, distances = rank_ngrams(text, 25), {}
        for lang, sample in SAMPLES.items():
            profile = rank_ngrams(sample, 80)
            distances[lang] = sum(
                abs(profile[g] - ranks[g]) if g in profile else 80 for g in ranks
            )
        assert predicted == min(sorted(distances), key=distances.get)
        assert score == pytest.approx(1 - distances[predicted] / (80 * len(ranks)))


def test_ties_unknown_scripts_and_texts_without_letters(spark):
    profiles = learn_profiles(
        labelled_documents(spark, {"b": "same text", "a": "same text"})
    )
    predictions = identify_languages(
        documents(spark, "same text", "日本語", "12 ½ !?"), profiles
    )
    assert collect_tuples(predictions, "doc_id", "lang_pred", "score", "accepted") == [
        (1, "a", 1.0, True),
        (2, "a", 0.0, False),
        (3, "und", 0.0, False),
    ]


def test_accepts_any_text_with_letters_when_no_labels_exist(spark):
    predictions = identify_languages(
        documents(spark, "word", "1"), learn_profiles(documents(spark))
    )
    assert collect_tuples(predictions, "doc_id", "lang_pred", "accepted") == [
        (1, "und", True),
        (2, "und", False),
    ]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    assert collect_tuples(
        identify_languages(docs, learn_profiles(docs)), "doc_id", "lang_pred", "unit"
    ) == [
        (doc_id, "und" if doc_id in (1, 2, 3) else "en", "mine")
        for doc_id in (None, 1, 2, 3, 4, 5, 7, 7, 7)
    ]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    # Only IDs 5 and 7 are held out, because their CRC-32 modulo 4 equals 2.
    rows = [
        {"text": SAMPLES[lang], "lang": lang} for lang in "en en en en el en el".split()
    ]
    tables_dir = write_tables(tmp_path, documents=documents(spark, *rows))
    assert collect_tuples(
        queries.language_predictions(spark, tables_dir),
        "doc_id",
        "held_out",
        "lang_pred",
    ) == [(doc_id, doc_id in (5, 7), "en") for doc_id in range(1, 8)]


def test_held_out_accuracy(spark, data_folder):
    tables_dir = data_folder / "sf0.01"
    labels = collect_dict(read_documents(spark, str(tables_dir)), "doc_id", "lang")
    held_out = queries.language_predictions(spark, str(tables_dir)).filter("held_out")
    correct = [
        labels[doc_id] == lang
        for doc_id, lang in collect_tuples(held_out, "doc_id", "lang_pred")
    ]
    assert sum(correct) > 0.98 * len(correct) > 0
