"""Versioned Parquet tables, with each batch committed atomically as a new version.

A store supports one writer at a time. Readers never see a partially written batch.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from runsheet.operators.joins import join_lookup
from runsheet.session import run_concurrently
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import load_schema, write_plain

# Reduces rows to one per key. It must preserve the input columns, and its result must not depend
# on row order or on earlier partial merges.
Merge = Callable[[DataFrame], DataFrame]

# Default number of batches in a backfill. An interruption loses at most one batch of work.
BACKFILL_BATCHES = 3
# Number of table parts that are compacted into one.
FAN_IN = 4


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. Use as the `Merge` of an append-only table to enable compaction."""
    return rows


class Store:
    """A set of tables committed atomically. Tables with a `Merge` are upserted, others appended to.

    Upserts are merge-on-read: each batch writes only its own merged rows, and readers merge the
    parts. Every 4th batch is compacted with the previous 3, every 16th with the previous 15, and
    so on, so both the number of parts and the write amplification grow logarithmically with the
    number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, **merges: Merge):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.merges = merges

    @property
    def version(self) -> int:
        """The number of committed batches, found by binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.edition(version).exists()

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def commit(
        self, premerged: Mapping[str, DataFrame] | None = None, /, **tables: DataFrame
    ) -> None:
        """Atomically commit a batch to every table in the store.

        A caller with a cheaper way to merge a table's batch can pass the result in `premerged`.
        It is ignored on compaction, which merges the batch with the earlier parts in one step.
        """
        version = self.version
        versions_to_compact = sorted(
            set(_editions_for_version(version))
            - set(_editions_for_version(version + 1))
        )
        for name, merge in self.merges.items():
            df = tables[name]
            if versions_to_compact:
                tables[name] = merge(
                    df.unionByName(self._read(name, versions_to_compact))
                )
            else:
                tables[name] = (
                    premerged[name] if premerged and name in premerged else merge(df)
                )
        with self.folder.publishing_edition(version + 1) as staging_dir:
            writes = [
                partial(write_plain, df, staging_dir / name)
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)

    def table(
        self, name: str, *columns: Column | str, version: int | None = None
    ) -> DataFrame:
        """Read a table as of `version`, which defaults to the latest.

        Pass `columns` to prune the rest. They must include every column that the merge needs.
        """
        version = self.version if version is None else version
        part_versions = (
            _editions_for_version(version)
            if name in self.merges
            else range(1, version + 1)
        )
        df = self._read(name, part_versions).select(*columns or "*")
        return (
            self.merges[name](df)
            if name in self.merges and len(part_versions) > 1
            else df
        )

    def unseen(
        self, rows: DataFrame, join_keys: Sequence[str], *table_names: str
    ) -> DataFrame:
        """Anti-join `rows` against each of the named tables on `join_keys`.

        Stored rows are first filtered to the batch's min/max range of the first join key. If that
        key increases over time, usually none remain, which skips the join and its shuffle.
        """
        if self.version:
            range_filter = min_max_filter(rows, join_keys[0])
            for name in table_names:
                existing_keys = self.table(name, *join_keys).filter(range_filter)
                if not existing_keys.isEmpty():
                    rows = join_lookup(rows, existing_keys, join_keys, "left_anti")
        return rows

    def _read(self, name: str, part_versions: Sequence[int]) -> DataFrame:
        if not part_versions:
            raise FileNotFoundError(
                f"No batch has been committed to {self.folder.path}"
            )
        parts = [self.folder.edition(version) / name for version in part_versions]
        return self.spark.read.schema(load_schema(parts[-1])).parquet(
            *(p.path for p in parts)
        )


def _editions_for_version(version: int) -> list[int]:
    """Return the versions whose parts together cover all batches up to `version`, oldest first."""
    part_versions, batches_per_part = [], 1
    while version:
        while version % (batches_per_part * FAN_IN) == 0:
            batches_per_part *= FAN_IN
        part_versions.append(version)
        version -= batches_per_part
    return part_versions[::-1]


def min_max_filter(rows: DataFrame, name: str) -> Column:
    """Build a predicate on a column's min/max range in `rows`, for Parquet data skipping."""
    is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
    value = F.unix_micros(name) if is_timestamp else F.col(name)
    bounds = [F.lit(bound) for bound in rows.agg(F.min(value), F.max(value)).first()]
    return F.col(name).between(
        *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
    )


def split_by_arrival_time(
    rows: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `rows` into `num_batches` equal intervals of `timestamp_col`, oldest first."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [rows]
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + index * interval))
        for index in range(num_batches + 1)
    ]
    timestamp = F.col(timestamp_col)
    return [
        rows.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(bounds)
    ]
