"""Byte-level prediction by partial matching (PPM), pretrained on a corpus.

Each byte is coded in the longest context seen in training. If the byte never followed that context,
the model codes an escape and backs off to the next shorter one, excluding the bytes that the longer
context predicts. Escape probabilities use method C of Moffat, "Implementing the PPM Data
Compression Scheme" (1990). Bytes that no context predicts fall back to a uniform distribution.

The context trie is stored as two tables, so it scales with the corpus and is never pruned. A string
of up to seven bytes is encoded as an integer key: a leading 1 bit, then the bytes. An *edge* is a
context followed by a byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.counting import count_units
from runsheet.operators.joins import join_lookup
from runsheet.session import materialise_parquet

ALPHABET = 256
MAX_ORDER = 6
# Words never contain a line feed, so it can mark both the start and the end of a text.
BOUNDARY = b"\n"
WINDOW_BYTES = 2**18


class PpmModel:
    """PPM model built from the byte counts after every training context of up to `order` bytes.

    Each text is normalised to its words, with A-Z lower-cased, joined by single spaces and followed
    by an end marker. The code length of a document in bits is its `log10p` times -log2(10). With no
    training data, the distribution over bytes is uniform.
    """

    def __init__(self, docs: DataFrame, order: int = 4):
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
        self.order = order
        self.units = partial(_byte_ngrams, order=order)
        self.edges = materialise_parquet(
            self._count_edges(count_units(docs, self.units)), "ppm-edges"
        )
        self.nodes = materialise_parquet(self._summarise_nodes(), "ppm-nodes")
        full_order_edges = self.edges.filter(F.col("depth") == order).withColumn(
            "context", _context_key()
        )
        self.seen = materialise_parquet(
            full_order_edges.join(self.nodes, "context").select(
                F.col("edge").bitwiseAND(_key_space_size(order) - 1).alias("unit"),
                "count",
                F.log10(F.col("count") / (F.col("total") + F.col("symbols"))).alias(
                    "log10p"
                ),
            ),
            "ppm-prices",
        )

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Score unseen units by backoff, accumulating escapes until a context predicts the byte."""
        edge_keys = F.array(*(_edge_key(depth) for depth in range(self.order + 1)))
        steps = self._looked_up(
            units.select("unit", F.posexplode(edge_keys).alias("depth", "edge"))
        )
        backoff_window = Window.partitionBy("unit").orderBy(F.desc("depth"))

        def lag_or_zero(col_name: str) -> Column:
            return F.zeroifnull(F.lag(col_name).over(backoff_window))

        # A context predicts every byte a longer one does, so the previous row has all exclusions.
        total = F.zeroifnull("total") - lag_or_zero("excludes")
        symbols = F.zeroifnull("symbols") - lag_or_zero("symbols")
        escape_prob = F.when(symbols > 0, symbols / (total + symbols)).otherwise(1.0)
        n_unpredicted = F.when(
            F.col("depth") == 0, ALPHABET - F.zeroifnull("symbols")
        ).otherwise(1)
        probability = (
            F.when(lag_or_zero("count") > 0, 1.0)
            .when(F.col("count") > 0, F.col("count") / (total + symbols))
            .otherwise(escape_prob / n_unpredicted)
        )
        step_scores = steps.select("unit", F.log10(probability).alias("log10p"))
        return step_scores.groupBy("unit").agg(F.sum("log10p").alias("log10p"))

    def _count_edges(self, counts: DataFrame) -> DataFrame:
        """Return each `edge` with its `count` and `shorter`, the edge without its first byte."""
        suffixes = [
            F.struct(
                F.lit(depth).alias("depth"),
                _edge_key(depth).alias("edge"),
                _edge_key(depth - 1).alias("shorter"),
            )
            for depth in range(self.order + 1)
        ]
        exploded = counts.select(F.inline(F.array(*suffixes)), "count")
        return exploded.groupBy("depth", "edge", "shorter").agg(
            F.sum("count").alias("count")
        )

    def _summarise_nodes(self) -> DataFrame:
        """Aggregate edges by `context` into a `total` count and a number of distinct `symbols`.

        `excludes` is the count to subtract from the next shorter context's total after an escape.
        """
        suffix_counts = self.edges.select(
            F.col("edge").alias("shorter"), F.col("count").alias("below")
        )
        return (
            self.edges.join(suffix_counts, "shorter", "left")
            .groupBy("depth", _context_key().alias("context"))
            .agg(
                F.sum("count").alias("total"),
                F.count("*").alias("symbols"),
                F.sum("below").alias("excludes"),
            )
        )

    def _looked_up(self, steps: DataFrame) -> DataFrame:
        """Join edge and context statistics to each backoff step; null if not in the trie."""

        def join_stats(depth_filter: Column, hint: str) -> DataFrame:
            edges = self.edges.filter(depth_filter).select("edge", "count").hint(hint)
            nodes = self.nodes.filter(depth_filter).drop("depth").hint(hint)
            with_edges = join_lookup(steps.filter(depth_filter), edges, ["edge"])
            return join_lookup(
                with_edges.withColumn("context", _context_key()), nodes, ["context"]
            )

        # Broadcast the top two levels (at most 257 nodes of 256 edges): any backoff may reach them.
        is_shallow = F.col("depth") <= 1
        return join_stats(is_shallow, "broadcast").union(
            join_stats(~is_shallow, "merge")
        )


def _key_space_size(depth: int) -> int:
    """Return the number of possible strings of `depth` context bytes plus one more byte."""
    return ALPHABET ** (depth + 1)


def _edge_key(depth: int) -> Column:
    return F.col("unit").bitwiseAND(_key_space_size(depth) - 1) + _key_space_size(depth)


def _context_key() -> Column:
    return F.shiftright("edge", 8)


def _byte_ngrams(texts: list[bytes], order: int) -> Iterator[Iterator[np.ndarray]]:
    def iter_ngram_chunks(text: bytes) -> Iterator[np.ndarray]:
        padded = BOUNDARY * 7 + b" ".join(text.lower().split()) + BOUNDARY
        windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
        for start in range(0, len(windows), WINDOW_BYTES):
            yield windows[start : start + WINDOW_BYTES] & (_key_space_size(order) - 1)

    return map(iter_ngram_chunks, texts)
