"""Exact corpus-wide counts of text units, such as words or n-grams, identified by 64-bit keys.

Each task pre-aggregates its counts before the shuffle, so frequent units do not cause
data skew.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.batches import limit_arrow_batch_size, encode_utf8
from runsheet.llm.words import run_starts

# Extracts the unit keys of each text. A long text yields its keys in multiple arrays.
Units = Callable[[list[bytes]], Iterable[Iterable[np.ndarray]]]

SORTED_AT_ONCE = 2**19
MERGED_AT_ONCE = 8
HELD_PER_TASK = 2**21


class KeyCounter:
    """Counts keys by sorting them in batches and merging the partial counts."""

    def __init__(self):
        self._loose: list[np.ndarray] = []
        self._loose_size = 0
        self._counted: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return self._loose_size + sum(len(keys) for keys, _ in self._counted)

    def add(self, keys: np.ndarray) -> None:
        """Increment the count for each occurrence of a key in `keys`."""
        self._loose.append(keys)
        self._loose_size += len(keys)
        if self._loose_size >= SORTED_AT_ONCE:
            self._sort()
            if len(self._counted) > MERGED_AT_ONCE:
                self._merge()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order, and their counts."""
        self._sort()
        if len(self._counted) > 1:
            self._merge()
        return self._counted[0]

    def _sort(self) -> None:
        keys = np.concatenate([np.empty(0, np.int64), *self._loose])
        keys.sort()
        starts = run_starts(keys)
        self._counted.append((keys[starts], np.diff(starts, append=len(keys))))
        self._loose, self._loose_size = [], 0

    def _merge(self) -> None:
        keys, counts = map(np.concatenate, zip(*self._counted))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = run_starts(keys)
        self._counted = [(keys[starts], np.add.reduceat(counts[order], starts))]


def count_units(docs: DataFrame, units: Units, by: str | None = None) -> DataFrame:
    """Count the occurrences of each unit in the `text` column, returning (`unit`, `count`).

    If `by` names a string column, counts are also grouped by it and it is included in the result.
    """
    group_cols = [by] if by else []

    def to_record_batches(
        counters: dict[str | None, KeyCounter],
    ) -> Iterator[pa.RecordBatch]:
        for group, counter in counters.items():
            keys, counts = counter.totals()
            group_arrays = {
                name: pa.repeat(pa.scalar(group, pa.string()), len(keys))
                for name in group_cols
            }
            yield from pa.table(
                {"unit": keys, "count": counts, **group_arrays}
            ).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(KeyCounter)
        for batch in batches:
            groups = batch[by].to_pylist() if by else [None] * len(batch)
            for group, key_arrays in zip(groups, units(encode_utf8(batch["text"]))):
                for keys in key_arrays:
                    counters[group].add(keys)
            if sum(map(len, counters.values())) > HELD_PER_TASK:
                yield from to_record_batches(counters)
                counters.clear()
        yield from to_record_batches(counters)

    limit_arrow_batch_size(docs.sparkSession)
    schema = ", ".join(
        ["unit long", "count long", *(f"{name} string" for name in group_cols)]
    )
    partial_counts = docs.select("text", *group_cols).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy("unit", *group_cols).agg(
        F.sum("count").alias("count")
    )
