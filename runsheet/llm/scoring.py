"""Score documents with models that may be far too large for one machine.

A model assigns a probability to each unit of a text, such as a word or a byte in its context. The
most frequent units (the head) are broadcast, up to a fixed limit, and scored map-side. This covers
most of every text, including all hot keys that would skew a join. The remaining units (the tail)
are joined with the full model. The head/tail split does not affect the scores.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.llm.batches import make_batch_udf, encode_utf8
from runsheet.llm.counting import Units, count_units
from runsheet.llm.words import WHITESPACE_TRANSLATION, word_hashes
from runsheet.operators.joins import join_lookup
from runsheet.session import materialise_parquet

END_TOKEN = np.zeros(1, np.uint64)


class UnitModel(Protocol):
    """Model interface required by `score_documents`."""

    units: Units
    seen: DataFrame
    """The units seen in training, as (`unit`, `count`, `log10p`)."""

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Return (`unit`, `log10p`) for distinct units not seen in training."""


class UnigramModel:
    """Unigram model with additive smoothing, used as the baseline for other models.

    A text is tokenised into its words, with A-Z lower-cased, followed by one end token.
    """

    def __init__(self, docs: DataFrame, smoothing: float = 0.1):
        counts = materialise_parquet(count_units(docs, _tokenize), "word-counts")
        self.tokens, vocab_size = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        smoothed_total = self.tokens + smoothing * (vocab_size + 1)
        self.units = _tokenize
        self.seen = counts.withColumn(
            "log10p", F.log10((F.col("count") + smoothing) / smoothed_total)
        )
        self._unseen = F.log10(F.lit(smoothing / smoothed_total))

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Assign every out-of-vocabulary word the smoothed log probability of a zero count."""
        return units.select("unit", self._unseen.alias("log10p"))


def score_documents(
    docs: DataFrame, *, head_units: int = 1_000_000, **models: UnitModel
) -> DataFrame:
    """Return each row's `doc_id` and one struct (`n_units`, `n_seen`, `log10p`) per named model.

    A null text is treated as empty. Ids are only passed through, so they may be null or duplicated.
    At most `head_units` units per model are broadcast, at 16 bytes each.
    """
    head_cols = [
        _score_frequent_units(model, head_units).alias(name)
        for name, model in models.items()
    ]
    row_id = F.monotonically_increasing_id().alias("row")
    partial_scores = materialise_parquet(
        docs.select("doc_id", *head_cols).select("*", row_id), "partial-scores"
    )
    scores = partial_scores
    for name, model in models.items():
        head = F.col(name)
        tail_scores = _score_remaining_units(
            partial_scores.select("row", F.explode(head["rest"]).alias("unit")), model
        )
        total = F.struct(
            (head["n_priced"] + F.zeroifnull("n_units")).alias("n_units"),
            (head["n_priced"] + F.zeroifnull("n_seen")).alias("n_seen"),
            (head["log10p"] + F.zeroifnull("log10p")).alias("log10p"),
        )
        scores = (
            scores.join(tail_scores, "row", "left")
            .withColumn(name, total)
            .select(partial_scores.columns)
        )
    return scores.drop("row")


def _tokenize(texts: list[bytes]) -> Iterator[list[np.ndarray]]:
    for hashes in word_hashes(texts, WHITESPACE_TRANSLATION):
        yield [np.concatenate([hashes, END_TOKEN]).view(np.int64)]


def _select_most_frequent(unit_counts: DataFrame, max_units: int) -> DataFrame:
    """Select up to `max_units` most frequent units, using a histogram of counts to avoid a sort."""
    bucket = F.floor(4 * F.log2("count"))
    running_total = 0
    for bucket_id, n_units in sorted(
        unit_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += n_units
        if running_total > max_units:
            return unit_counts.where(bucket > bucket_id)
    return unit_counts


def _score_frequent_units(model: UnitModel, max_units: int) -> Column:
    spark = model.seen.sparkSession
    extract_units = model.units
    head = (
        _select_most_frequent(model.seen, max_units).select("unit", "log10p").toArrow()
    )
    lookup = (
        pd.Index(head["unit"].to_numpy()),
        np.append(head["log10p"].to_numpy(), 0),
    )
    broadcast_lookup = spark.sparkContext.broadcast(lookup)

    def score_batch(texts: pa.Array) -> Iterator[tuple[int, float, np.ndarray]]:
        index, log10p = broadcast_lookup.value
        for chunks in extract_units(encode_utf8(texts)):
            n_scored, total, unmatched = 0, 0.0, []
            for keys in chunks:
                # Missing keys get position -1, where the appended log probability is 0.
                positions = index.get_indexer(keys)
                unmatched.append(keys[positions < 0])
                n_scored += len(keys) - len(unmatched[-1])
                total += log10p[positions].sum()
            yield n_scored, total, np.concatenate(unmatched)

    return make_batch_udf(
        spark, "n_priced long, log10p double, rest array<long>", score_batch
    )("text")


def _score_remaining_units(tail_units: DataFrame, model: UnitModel) -> DataFrame:
    joined = (
        tail_units.select("unit")
        .distinct()
        .join(model.seen, "unit", "left")
        .drop("count")
    )
    is_seen = F.col("log10p").isNotNull()
    unseen_scores = model.price_unseen(joined.where(~is_seen)).withColumn(
        "seen", F.lit(False)
    )
    unit_scores = (
        joined.where(is_seen).withColumn("seen", F.lit(True)).unionByName(unseen_scores)
    )
    return (
        join_lookup(tail_units, unit_scores, ["unit"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_units"),
            F.count_if("seen").alias("n_seen"),
            F.sum("log10p").alias("log10p"),
        )
    )
