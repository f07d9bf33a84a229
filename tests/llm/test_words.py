"""Test word hashing and counting against pure Python implementations."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from runsheet.llm import counting
from runsheet.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    split_words,
    word_hashes,
)
from tests.llm.corpus import words_of


@settings(database=None, deadline=None)
@given(st.lists(st.text("aaaaaaAÉé\0 \n\x1c\u00a0", max_size=60), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = list(
        word_hashes([text.encode() for text in texts], WHITESPACE_TRANSLATION)
    )
    pairs = {
        pair
        for text, text_hashes in zip(texts, hashes, strict=True)
        for pair in zip(words_of(text), text_hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_only_ascii_punctuation_separates_words():
    assert split_words("Don't_STOP—É 4.5".encode(), PUNCTUATION_TRANSLATION) == [
        word.encode() for word in ["don", "t", "stop—É", "4", "5"]
    ]


def test_key_counter_is_exact_across_merges(monkeypatch):
    monkeypatch.setattr(counting, "SORTED_AT_ONCE", 10)
    keys = np.random.default_rng(1).integers(-50, 50, (200, 7))
    counter = counting.KeyCounter()
    for batch in keys:
        counter.add(batch)
    assert list(zip(*counter.totals())) == sorted(Counter(keys.ravel()).items())
