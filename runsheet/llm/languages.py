"""Language identification using rank-order n-gram profiles.

A profile lists the top letter n-grams of a language or document in descending order of frequency.
Each document is assigned the language with the smallest out-of-place distance to its profile. See
Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.batches import make_batch_udf, encode_utf8
from runsheet.llm.counting import KeyCounter, count_units
from runsheet.llm.documents import with_struct_fields
from runsheet.llm.words import SPACE, concat_ranges

UNDETERMINED = "und"
CODE_POINT_BITS = 21
WINDOW_CHARS = 2**17
MOST_PROFILE_ENTRIES = 2_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles for all languages, with one entry per (language, n-gram), sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def scores(self, ranked_ngrams: np.ndarray) -> np.ndarray:
        """Return one minus the normalised out-of-place distance for each language.

        Each n-gram adds its absolute rank difference to the distance, or `size` if it is missing.
        """
        starts = np.searchsorted(self.grams, ranked_ngrams, "left")
        match_counts = np.searchsorted(self.grams, ranked_ngrams, "right") - starts
        indices = concat_ranges(starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[indices] - np.repeat(np.arange(len(ranked_ngrams)), match_counts)
        )
        similarities = np.maximum(self.size - rank_diffs, 0)
        totals = np.bincount(self.owners[indices], similarities, len(self.languages))
        return totals / (self.size * len(ranked_ngrams))


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each `lang` over the full `text` of all documents.

    Documents with a null `lang` or no letters are ignored. Frequency ties are broken by n-gram
    length (shortest first), then by code point.
    """
    letter_table = docs.sparkSession.sparkContext.broadcast(_letter_table())
    counts = count_units(
        docs.filter(F.col("lang").isNotNull()),
        lambda texts: (_letter_ngrams(text, letter_table.value) for text in texts),
        by="lang",
    )
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("count"), "unit")
    entries = (
        counts.select("unit", "lang", F.row_number().over(by_frequency).alias("place"))
        .filter(F.col("place") <= size)
        .limit(MOST_PROFILE_ENTRIES + 1)
        .toArrow()
        .sort_by("unit")
    )
    if len(entries) > MOST_PROFILE_ENTRIES:
        raise ValueError(
            f"lang has too many values for profiles of {size} n-grams each"
        )
    languages, lang_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), size, entries["unit"].to_numpy(), lang_indices, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    size: int = 300,
    min_score: float = 0.2,
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `accepted` based only on `text`, without a shuffle.

    The `size` most frequent n-grams of the full text are compared with each profile. Ties go to the
    language that sorts first. A text is accepted if it scores at least `min_score`; unknown scripts
    score 0. Text that is null or has no letters is labelled `und`, scores 0 and is rejected.
    If `profiles` is empty, every text is labelled `und`, and those containing letters are accepted.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast((_letter_table(), vars(profiles)))

    def predict_batch(texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        letter_table, fields = broadcast_model.value
        model = LanguageProfiles(**fields)
        for text in encode_utf8(texts):
            ngrams = _build_profile(text, letter_table, size)
            if len(ngrams) and model.languages:
                scores = model.scores(ngrams)
                best = scores.argmax()
                yield model.languages[best], scores[best], bool(
                    scores[best] >= min_score
                )
            else:
                yield UNDETERMINED, 0.0, len(ngrams) > 0

    predict_udf = make_batch_udf(
        spark, "lang_pred string, score double, accepted boolean", predict_batch
    )
    return with_struct_fields(docs, predict_udf("text"))


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lower case and all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else SPACE for c in characters), np.int32
    )


def _letter_ngrams(text: bytes, letter_table: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the 1-, 2- and 3-grams of each space-padded word, packed into integers."""
    padded = f" {text.decode(errors='replace')}  "
    for start in range(0, len(padded) - 2, WINDOW_CHARS):
        window = padded[start : start + WINDOW_CHARS + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(window, "<i4")).astype(np.int64)
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        bigrams = first << CODE_POINT_BITS | second
        in_word = second != SPACE
        yield second[in_word]
        yield bigrams[in_word | (first != SPACE)]
        yield (bigrams << CODE_POINT_BITS | third)[in_word]


def _build_profile(text: bytes, letter_table: np.ndarray, size: int) -> np.ndarray:
    counter = KeyCounter()
    for ngrams in _letter_ngrams(text, letter_table):
        counter.add(ngrams)
    ngrams, counts = counter.totals()
    return ngrams[np.argsort(-counts, kind="stable")[:size]]
