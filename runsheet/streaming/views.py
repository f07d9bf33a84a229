"""Streaming materialized views that stay exact regardless of how late records arrive.

Records can be days late and none may be dropped, so there is no watermark and state cannot be
evicted. Where the state is stored therefore depends on key cardinality:

* `StatefulView` is a streaming aggregation. It suits low-cardinality keys, e.g. (function, hour).
* `MergedView` holds no executor state. Each micro-batch is partially aggregated and merged into
  the stored table. It suits keys whose cardinality grows with the runs, e.g. containers.

Batch n is committed as table version n + 1, so a batch replayed after a restart is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runsheet.operators.rows import last_per
from runsheet.sinks.stores import Merge, Store

Transform = Callable[[DataFrame], DataFrame]


def start(
    writer: DataStreamWriter, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query checkpointed under `path`. It triggers every `interval`, such as
    '1 minute'. If no interval is given, it processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def is_next_batch(store: Store, batch_id: int) -> bool:
    """Return True for the store's next batch, or False for a replay of the last committed one."""
    version = store.version
    if version not in (batch_id, batch_id + 1):
        raise ValueError(
            f"{store.folder.path} was not written by the stream at its checkpoint"
        )
    return version == batch_id


@dataclass(frozen=True)
class MergedView:
    """A view where `prepare` maps records to table rows and `merge` reduces them to one per key."""

    prepare: Transform
    merge: Merge
    present: Transform = lambda df: df

    def start(
        self, stream: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id, path)

        return start(stream.writeStream.foreachBatch(merge_batch), path, interval)

    def apply(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        """Merge a micro-batch into the table, skipping it if already committed."""
        store = self._store(batch_df.sparkSession, path)
        if is_next_batch(store, batch_id):
            store.commit(rows=self.prepare(batch_df))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the view as of the last committed batch."""
        return self.present(self._store(spark, path).table("rows"))

    def _store(self, spark: SparkSession, path: str) -> Store:
        return Store(spark, f"{path}/store", rows=self.merge)


@dataclass(frozen=True)
class StatefulView:
    """A view where `aggregate` groups the stream by `keys` and updated rows are upserted."""

    aggregate: Transform
    keys: list[str]
    present: Transform = lambda df: df

    def start(
        self, stream: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            store = self._store(batch_df.sparkSession, path)
            if is_next_batch(store, batch_id):
                store.commit(
                    rows=batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                )
            else:
                # State only advances if the batch is evaluated, so write replays to a no-op sink.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            self.aggregate(stream).writeStream.outputMode("update").foreachBatch(upsert)
        )
        return start(writer, path, interval)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the view as of the last committed batch."""
        return self.present(self._store(spark, path).table("rows").drop("batch_id"))

    def _store(self, spark: SparkSession, path: str) -> Store:
        keep_latest = partial(last_per, keys=self.keys, order=["batch_id"])
        return Store(spark, f"{path}/store", rows=keep_latest)
