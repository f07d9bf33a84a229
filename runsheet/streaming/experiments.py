"""Experiment-level and function-level views over a stream of runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import divide_rounded, total
from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    CHAIN_KEYS,
    SHEET_KEYS,
    SLOT_KEYS,
    all_not_null,
    is_cold,
    latency,
    succeeded,
)
from runsheet.functions.times import HOUR_MS, MINUTE_MS, period_start
from runsheet.operators.rows import last_per
from runsheet.plans.settings import with_defaults, with_experiment_settings
from runsheet.reports.categories import GROUP, averaged, by_category, category_columns
from runsheet.reports.screening import is_invalidated
from runsheet.streaming.views import MergedView, StatefulView
from runsheet.workflows.executions import filter_stage_runs

LATE_AFTER_MS = 10 * MINUTE_MS
LIVE_CATEGORIES = ["cpuType", "newcontainer", "functionMemory", "zAll"]


def category_report(experiments: DataFrame) -> MergedView:
    """Build a view of each experiment's category report, stored as exact sums and averaged on read."""
    keys = ["experiment_id", *GROUP]
    measures = {
        "uses": F.lit(1).cast("bigint"),
        "sum_newcontainer": F.col("newcontainer").cast("bigint"),
        "total_runtime": F.col("runtime"),
        "total_latency": latency().cast("decimal(38,2)"),
    }

    def prepare(runs: DataFrame) -> DataFrame:
        successful_runs = with_experiment_settings(
            runs.filter(succeeded()), experiments, "invalidators"
        )
        valid_runs = successful_runs.filter(~is_invalidated())
        return by_category(valid_runs, category_columns(*LIVE_CATEGORIES)).select(
            *keys, *(measure.alias(name) for name, measure in measures.items())
        )

    def merge(groups: DataFrame) -> DataFrame:
        return groups.groupBy(*keys).agg(
            *(total(name).alias(name) for name in measures)
        )

    return MergedView(prepare, merge, averaged)


def experiment_progress(experiments: DataFrame) -> MergedView:
    """Build a view of the finished, failed and expected run counts for each sheet."""

    def prepare(runs: DataFrame) -> DataFrame:
        return runs.select(
            *SHEET_KEYS,
            succeeded().cast("bigint").alias("finished"),
            (~succeeded()).cast("bigint").alias("failed"),
            F.col("received_at").alias("last_received"),
        )

    def merge(sheets: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("finished", "failed"))
        return sheets.groupBy(*SHEET_KEYS).agg(
            *counts, F.max("last_received").alias("last_received")
        )

    def finalise(sheets: DataFrame) -> DataFrame:
        total_calls = F.col("total_runs").cast("bigint") * F.size("function_names")
        expected = F.col("expected")
        percent = F.when(
            expected > 0, divide_rounded(F.col("finished") * 100, expected, 0)
        )
        return with_experiment_settings(
            sheets, with_defaults(experiments), total_calls.alias("expected")
        ).select(
            *SHEET_KEYS,
            "finished",
            "failed",
            "expected",
            percent.cast("bigint").alias("percent"),
            "last_received",
        )

    return MergedView(prepare, merge, finalise)


def hourly_function_health() -> StatefulView:
    """Build a view of calls, cold starts and latency per function and UTC hour of execution."""

    def aggregate(runs: DataFrame) -> DataFrame:
        event_time = F.coalesce("start_time", F.unix_millis("received_at"))
        is_late = F.col("received_at") > F.timestamp_millis(event_time + LATE_AFTER_MS)
        mean_latency = F.try_divide(F.sum(latency()).cast("double"), F.count(latency()))
        return (
            runs.filter(succeeded() & all_not_null("function_name"))
            .groupBy(
                "function_name",
                F.timestamp_millis(period_start(event_time, HOUR_MS)).alias("hour"),
            )
            .agg(
                F.count("*").alias("runs"),
                F.count_if(is_cold()).alias("cold_starts"),
                F.count_if(is_late).alias("late_runs"),
                F.max("runtime").alias("max_runtime"),
                mean_latency.alias("avg_latency"),
            )
        )

    return StatefulView(aggregate, ["function_name", "hour"])


def workflow_completion(experiments: DataFrame) -> MergedView:
    """Build a view of each workflow execution's missing stages and completion time."""
    num_stages = F.size("function_names").alias("length")

    def prepare(runs: DataFrame) -> DataFrame:
        first_received = F.col("received_at").alias("first_received")
        return filter_stage_runs(runs).select(
            *SLOT_KEYS, *ARRIVAL_ORDER, "runtime", first_received
        )

    def merge(stages: DataFrame) -> DataFrame:
        return last_per(
            stages, SLOT_KEYS, ARRIVAL_ORDER, first_received=F.min("first_received")
        )

    def finalise(stages: DataFrame) -> DataFrame:
        last_stage = F.col("length") - 1
        is_complete = F.count("*") == F.col("length")
        missing_stages = F.array_except(
            F.sequence(F.lit(0), last_stage), F.collect_list("stage")
        )
        return (
            with_experiment_settings(stages, experiments, num_stages, how="inner")
            .filter(F.col("stage").between(0, last_stage))
            .groupBy(*CHAIN_KEYS, "length")
            .agg(
                F.count("*").cast("int").alias("stages_seen"),
                missing_stages.alias("missing_stages"),
                is_complete.alias("complete"),
                total("runtime").alias("total_runtime"),
                F.when(is_complete, F.max("first_received")).alias("completed_at"),
            )
            .drop("length")
        )

    return MergedView(prepare, merge, finalise)
