"""Benchmark contamination detection using a prefix-filtered set similarity join.

Benchmark items are split into sliding word windows, each represented as a set of shingles. A
document span that contains `k` of a window's `n` shingles must contain at least one of any
`n - k + 1`. Shingles are therefore ranked by corpus frequency, and only the `n - k + 1` rarest, the
window's *prefix*, are joined with the documents. See Chaudhuri et al., "A Primitive Operator for
Similarity Joins" (2006). The position of a shared shingle aligns the window with a candidate span,
which is verified word by word if it lies within the document.

Neither side has to fit on one machine. Only a fixed-size bitmap is broadcast, to filter out
non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.arrays import let, index_range
from runsheet.llm.batches import make_batch_udf, encode_utf8
from runsheet.llm.counting import count_units
from runsheet.llm.documents import document_key, unused_column_name
from runsheet.llm.words import (
    PUNCTUATION_TRANSLATION,
    shingle_hashes,
    split_words,
    word_hashes,
)
from runsheet.operators.joins import join_lookup, broadcast_if_small
from runsheet.session import materialise_parquet

BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class MatchConfig:
    """Window and shingle sizes in words, and the percentage of shingles required for a match.

    At 100 percent, only exact occurrences of a window match.
    """

    window: int = 10
    shingle: int = 5
    percent: int = 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` per input row.

    Words are split on non-alphanumeric ASCII characters, with A-Z lower-cased. An item shorter than
    the window size forms a single window. `spans` holds the matched word ranges as zero-based,
    half-open [`start`, `end`) intervals, and `n_hit` is their total length.

    Null text in either table is treated as empty. Duplicate items count once, and an item with a
    null `item_id` can match but is omitted from `item_ids`. Document ids may be null or duplicated.
    """
    windows, doc_probes, matches = _find_matches(docs, benchmark, config)
    positions = F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    matched_words = matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit")
    )
    window_items = windows.select("window", "item_id").distinct()
    matched_items = (
        join_lookup(
            matches.select("key", "window").distinct(),
            window_items,
            ["window"],
            "inner",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    matched_positions = F.coalesce("hit", F.array())
    return doc_probes.join(
        matched_words.join(matched_items, "key"), "key", "left"
    ).select(
        "doc_id",
        "n_words",
        F.size(matched_positions).cast("long").alias("n_hit"),
        let(matched_positions, _consecutive_ranges).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag as contaminated."""
    *_, matches = _find_matches(docs, benchmark, config)
    key_col = unused_column_name(docs)
    contaminated_keys = broadcast_if_small(
        materialise_parquet(
            matches.select(F.col("key").alias(key_col)).distinct(), "leaks"
        )
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


class _ShinglePrefilter:
    """Bitmap membership filter for shingles. Allows false positives but no false negatives."""

    def __init__(self, shingles: DataFrame, widths: list[int]):
        word_index = F.pmod(F.shiftright("shingle", 6), F.lit(BITMAP_WORDS)).alias(
            "place"
        )
        bits = F.bit_or(F.expr("shiftleft(1L, int(shingle & 63))"))
        bitmap_words = shingles.groupBy(word_index).agg(bits).toArrow()
        sc = shingles.sparkSession.sparkContext
        self._words = sc.broadcast(
            [column.to_numpy() for column in bitmap_words.columns]
        )
        self._widths = widths

    @cached_property
    def _bitmap(self) -> np.ndarray:
        word_indices, bits = self._words.value
        bitmap = np.zeros(BITMAP_WORDS, np.int64)
        bitmap[word_indices] = bits
        return bitmap

    def passing(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hashes of the shingles that pass the filter, grouped by width."""
        for width in self._widths:
            shingles = shingle_hashes(words, width)
            bits = self._bitmap[(shingles >> 6) & (BITMAP_WORDS - 1)] >> (shingles & 63)
            if len(positions := np.flatnonzero(bits & 1)):
                yield positions, shingles[positions]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, the documents with their probes, and the verified matches."""
    windows = materialise_parquet(
        _benchmark_windows(benchmark, config), "benchmark-windows"
    )
    widths = windows.agg(F.collect_set("width")).first()[0]
    prefixes = materialise_parquet(
        _prefix_shingles(windows, docs, widths, config), "prefixes"
    )
    doc_probes = materialise_parquet(
        _with_probes(docs, _ShinglePrefilter(prefixes, widths), config), "probes"
    )
    return (
        windows,
        doc_probes,
        materialise_parquet(_verify_candidates(doc_probes, prefixes), "hits"),
    )


def _benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    max_width = min(config.shingle, config.window)

    def shingle_batch(batch: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
        texts = encode_utf8(batch)
        for text, hashes in zip(texts, word_hashes(texts, PUNCTUATION_TRANSLATION)):
            width = min(max_width, len(hashes) or 1)
            yield split_words(text, PUNCTUATION_TRANSLATION), shingle_hashes(
                hashes, width
            )

    schema = "words array<binary>, shingles array<long>"
    item = make_batch_udf(benchmark.sparkSession, schema, shingle_batch)("text")
    n_words = F.size("item.words")
    start = F.col("col") + 1
    length, width = (
        F.least(n_words, F.lit(limit)) for limit in (config.window, max_width)
    )
    words = F.slice("item.words", start, length)
    return (
        benchmark.select("item_id", item.alias("item"))
        .select("*", F.explode(index_range(F.when(n_words > 0, n_words - length + 1))))
        .select(
            "item_id",
            F.xxhash64(words).alias("window"),
            words.alias("words"),
            width.alias("width"),
            F.slice("item.shingles", start, length - width + 1).alias("shingles"),
        )
    )


def _prefix_shingles(
    windows: DataFrame, docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain one."""
    min_overlap = F.ceil(F.size("shingles") * config.percent / 100)
    shingles = (
        windows.drop("item_id")
        .distinct()
        .select(
            "*",
            min_overlap.alias("needed"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
    )
    prefilter = _ShinglePrefilter(
        windows.select(F.explode("shingles").alias("shingle")), widths
    )

    def extract_candidate_shingles(texts: list[bytes]) -> Iterator[list[np.ndarray]]:
        for words in word_hashes(texts, PUNCTUATION_TRANSLATION):
            yield [hashes for _, hashes in prefilter.passing(words)]

    frequencies = count_units(docs, extract_candidate_shingles).toDF(
        "shingle", "frequency"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.zeroifnull("frequency"), "shingle", "offset"
    )
    return (
        join_lookup(shingles, frequencies, ["shingle"])
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter(F.col("rank") <= F.size("shingles") - F.col("needed") + 1)
        .select("shingle", "offset", "window", "words", "width", "needed")
    )


def _with_probes(
    docs: DataFrame, prefilter: _ShinglePrefilter, config: MatchConfig
) -> DataFrame:
    """Extract each document's candidate prefix shingles with the context needed to verify them."""
    lookback = max(config.window - config.shingle, 0)
    window = config.window

    def extract_probes(batch: pa.Array) -> Iterator[tuple[int, list[tuple]]]:
        texts = encode_utf8(batch)
        for text, hashes in zip(texts, word_hashes(texts, PUNCTUATION_TRANSLATION)):
            candidates = [
                pair for arrays in prefilter.passing(hashes) for pair in zip(*arrays)
            ]
            words = split_words(text, PUNCTUATION_TRANSLATION) if candidates else []
            yield len(hashes), [
                (
                    shingle,
                    pos,
                    min(pos, lookback),
                    words[max(pos - lookback, 0) : pos + window],
                )
                for pos, shingle in candidates
            ]

    probes_type = (
        "array<struct<shingle long, at int, before int, around array<binary>>>"
    )
    result = make_batch_udf(
        docs.sparkSession, f"n_words long, probes {probes_type}", extract_probes
    )("text")
    keyed = docs.select("doc_id", document_key().alias("key"), result.alias("result"))
    return keyed.select("doc_id", "key", "result.*")


def _verify_candidates(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    length = F.size("words")
    start = F.col("at") - F.col("offset")
    context_offset = F.col("before") - F.col("offset")

    def matches_at(pos: Column) -> Column:
        return F.slice("around", context_offset + pos + 1, "width") == F.slice(
            "words", pos + 1, "width"
        )

    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    n_matching = F.size(F.filter(index_range(length - F.col("width") + 1), matches_at))
    probes = doc_probes.select("key", "n_words", F.inline("probes"))
    return (
        join_lookup(probes, prefixes, ["shingle"], "inner")
        .filter(F.when(in_bounds, n_matching >= F.col("needed")))
        .select("key", "window", start.alias("start"), length.alias("length"))
    )


def _consecutive_ranges(places: Column) -> Column:
    """Collapse consecutive integers in an ascending array into half-open ranges."""
    starts = F.filter(places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
