"""Container-level views over a stream of runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    SHEET_KEYS,
    all_not_null,
    container_key,
    is_cold,
    succeeded,
)
from runsheet.functions.times import MINUTE_MS, period_start
from runsheet.operators.rows import first_per_group
from runsheet.streaming.views import MergedView

SESSION_GAP_MS = 5 * MINUTE_MS


def first_container_use() -> MergedView:
    """Build a view of the first run per container and sheet, with a count of dropped duplicates."""
    keys = [*SHEET_KEYS, "uuid"]

    def prepare(runs: DataFrame) -> DataFrame:
        return runs.filter(succeeded() & all_not_null("uuid")).select(
            *keys,
            "run_id",
            "received_at",
            "newcontainer",
            "runtime",
            F.lit(0).cast("bigint").alias("dropped"),
        )

    def merge(first_runs: DataFrame) -> DataFrame:
        return first_per_group(
            first_runs, keys, ARRIVAL_ORDER, dropped=F.sum(F.col("dropped") + 1) - 1
        )

    return MergedView(prepare, merge)


def container_registry() -> MergedView:
    """Build a view of each container's usage, first and last run, and reuse across experiments."""

    def prepare(runs: DataFrame) -> DataFrame:
        return runs.filter(succeeded() & container_key().isNotNull()).select(
            container_key().alias("container"),
            F.lit(1).cast("bigint").alias("uses"),
            is_cold().cast("bigint").alias("cold_starts"),
            F.col("received_at").alias("first_seen"),
            F.col("received_at").alias("last_seen"),
            F.col("experiment_id").alias("first_experiment"),
            F.col("experiment_id").alias("least_experiment"),
            F.col("experiment_id").alias("greatest_experiment"),
            "run_id",
            "vm_id",
            "cpu_type",
        )

    def merge(entries: DataFrame) -> DataFrame:
        return first_per_group(
            entries,
            ["container"],
            ["first_seen", "run_id"],
            uses=F.sum("uses"),
            cold_starts=F.sum("cold_starts"),
            last_seen=F.max("last_seen"),
            least_experiment=F.min("least_experiment"),
            greatest_experiment=F.max("greatest_experiment"),
        )

    def finalise(entries: DataFrame) -> DataFrame:
        return entries.select(
            "container",
            "uses",
            "cold_starts",
            "first_seen",
            "last_seen",
            "first_experiment",
            "vm_id",
            "cpu_type",
            (F.col("least_experiment") != F.col("greatest_experiment")).alias(
                "recycled"
            ),
        )

    return MergedView(prepare, merge, finalise)


def container_sessions(gap_ms: int = SESSION_GAP_MS) -> MergedView:
    """Build a view of container sessions, split where calls are at least `gap_ms` apart.

    Each run starts as its own session, and sessions within the gap are merged, so a
    late-arriving run can bridge two stored sessions.
    """

    def prepare(runs: DataFrame) -> DataFrame:
        return runs.filter(
            succeeded() & (F.col("uuid") != "") & all_not_null("start_time")
        ).select(
            "uuid",
            F.col("start_time").alias("first_start"),
            F.col("start_time").alias("last_start"),
            F.lit(1).cast("bigint").alias("runs"),
            is_cold().cast("bigint").alias("cold_starts"),
            F.zeroifnull("runtime").alias("busy_ms"),
        )

    def merge(sessions: DataFrame) -> DataFrame:
        # Sessions that start in the same `gap_ms` time bucket always merge. Pre-aggregating them
        # limits the window input to one row per bucket, however many runs the container had.
        bucket_start = period_start(F.col("first_start"), gap_ms)
        buckets = _merge_sessions(sessions.withColumn("spell", bucket_start))
        window = Window.partitionBy("uuid").orderBy("first_start")
        prev_max_start = F.max("last_start").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return _merge_sessions(
            buckets.withColumn(
                "thaws", F.col("first_start") - prev_max_start >= gap_ms
            ).withColumn("spell", F.count_if("thaws").over(window))
        )

    return MergedView(prepare, merge)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("uuid", "spell")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *(F.sum(name).alias(name) for name in ("runs", "cold_starts", "busy_ms")),
        )
        .drop("spell")
    )
