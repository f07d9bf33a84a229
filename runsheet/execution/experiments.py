"""Run full experiments across all memory settings, iterations, threads and runs.

Sheets run in batches called *waves*, ordered by iteration, with all warm-up waves first. Each wave
commits its `calls` and `sheets` tables to the store at `<output>/results`, so a restart runs only
the sheets that have not been committed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet import __version__
from runsheet.execution.calls import (
    CALLS_PER_TASK,
    profile_calls,
    run_chains,
    get_task_count,
)
from runsheet.execution.chains import Chain, Workflow
from runsheet.execution.worker import UserFunction
from runsheet.functions.numbers import integer, total, integer_divide
from runsheet.functions.records import string_literal
from runsheet.functions.runs import CHAIN_KEYS, SHEET_KEYS, all_not_null, cpu_unit_ms
from runsheet.ingest.run_table import record_columns
from runsheet.operators.ordered import ordered_scan
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.plans import settings
from runsheet.plans.dealing import build_sheet_plan, build_workflow_plan
from runsheet.session import (
    run_concurrently,
    materialise,
    materialise_parquet,
    task_count,
)
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain, write_plain
from runsheet.sinks.stores import Store
from runsheet.sources.tables import conform_to_schema

# An interruption loses only the current wave. Limit each wave to a quarter of the work, or to
# TASKS_PER_CORE_AND_WAVE tasks per core if that is smaller.
MIN_WAVES = 4
TASKS_PER_CORE_AND_WAVE = 4


def run_experiments(
    experiments: DataFrame,
    entries: DataFrame,
    function: UserFunction | Chain,
    output: str,
    *,
    shuffle: bool = True,
    calls_per_wave: int | None = None,
) -> DataFrame:
    """Call a function or chain for every planned run and return a summary per sheet.

    `entries` is a payload list, assigned to runs by `build_sheet_plan`. Invalid experiments are
    written to `<output>/rejected` with the rejection reason.
    """

    def build_plan(sheets_df: DataFrame) -> DataFrame:
        return build_sheet_plan(sheets_df, experiments, entries, shuffle=shuffle)

    return _run_sheets(
        experiments, build_plan, function, output, SHEET_KEYS, calls_per_wave
    ).drop("avg_round_trip")


def run_workflows(
    experiments: DataFrame,
    stages: DataFrame,
    stage_payloads: DataFrame,
    workflow: Workflow,
    output: str,
    *,
    shuffle: bool = True,
    calls_per_wave: int | None = None,
) -> DataFrame:
    """Run the experiments that have `stages`, like `run_experiments` but summarised per stage."""

    def build_plan(sheets_df: DataFrame) -> DataFrame:
        return build_workflow_plan(
            sheets_df, experiments, stages, stage_payloads, shuffle=shuffle
        )

    workflows_df = experiments.join(stages, "experiment_id", "left_semi")
    return _run_sheets(
        workflows_df,
        build_plan,
        workflow,
        output,
        [*SHEET_KEYS, "stage"],
        calls_per_wave,
    )


def result_store(spark: SparkSession, output: str) -> Store:
    """Return the store of executed calls (with payloads and profiles) and completed sheets."""
    return Store(spark, f"{output}/results")


def load_recorded_runs(spark: SparkSession, output: str) -> DataFrame:
    """Load the recorded calls as a runs table for reporting and analysis.

    Values reported by the function, such as `uuid` or `runtime`, take precedence, with worker
    metrics as the fallback. The elapsed time measured by the worker becomes `round_trip_time`.
    """
    calls_df = result_store(spark, output).table("calls")
    has_error = all_not_null("error")
    reported_columns = record_columns()
    lang = F.coalesce(reported_columns["lang"], F.lit("python"))
    measured_columns = {name: F.col(name) for name in calls_df.columns} | {
        "version": F.when(~has_error, __version__),
        "lang": lang,
        "user_runtime": F.coalesce(reported_columns["runtime"], "runtime"),
        "cpu_user_delta": F.round(F.col("cpu_user_delta") / cpu_unit_ms(lang)),
        "cpu_kernel_delta": F.round(F.col("cpu_kernel_delta") / cpu_unit_ms(lang)),
    }
    columns = {
        name: F.coalesce(value, measured_columns.get(name, F.lit(None)))
        for name, value in reported_columns.items()
        if name not in (*CHAIN_KEYS, "stage")
    }
    error_map = F.create_map(F.lit("errorMessage"), "error")
    columns |= {
        "run_id": F.xxhash64(*CHAIN_KEYS, "uuid", "invocations"),
        "received_at": F.timestamp_millis("end_time"),
        "round_trip_time": F.col("elapsed_ms"),
        "payload": measured_columns.get("request", measured_columns.get("payload")),
        "extras": F.when(has_error, error_map).otherwise(reported_columns["extras"]),
    }
    record = F.transform_values("attributes", lambda _, text: string_literal(text))
    return conform_to_schema(
        with_columns_evaluated_once(calls_df, record=record).withColumns(columns),
        "runs",
    )


def _run_sheets(
    experiments: DataFrame,
    build_plan: Callable[[DataFrame], DataFrame],
    function: UserFunction | Chain | Workflow,
    output: str,
    report_keys: Sequence[str],
    calls_per_wave: int | None,
) -> DataFrame:
    spark = experiments.sparkSession
    store = result_store(spark, output)

    def write_rejected() -> None:
        with Folder(spark, f"{output}/rejected").next_edition() as staging_dir:
            write_plain(settings.get_invalid_experiments(experiments), staging_dir)

    def run_pending_sheets() -> None:
        pending_df = materialise(
            store.unseen(settings.planned_sheets(experiments), SHEET_KEYS, "sheets")
        )
        sheets_df = materialise(_assign_waves(pending_df, calls_per_wave))
        waves = sorted(
            sheets_df.groupBy("measured", "wave").agg(F.sum("size")).collect()
        )
        if waves or not store.version:
            plan_df = materialise_parquet(
                build_plan(sheets_df.drop("size")),
                "planned-calls",
                ["measured", "wave"],
            )
            for measured, wave, call_count in waves or [(1, 0, 0)]:
                calls_df = plan_df.filter(
                    (F.col("measured") == measured) & (F.col("wave") == wave)
                )
                _run_wave(
                    calls_df.drop("measured", "wave"),
                    call_count,
                    function,
                    store,
                    report_keys,
                )

    run_concurrently(spark, write_rejected, run_pending_sheets)
    return store.table("sheets")


def _assign_waves(sheets_df: DataFrame, calls_per_wave: int | None) -> DataFrame:
    """Add a `wave` column, numbered separately for warm-up and `measured` sheets."""
    if calls_per_wave is None:
        max_calls = (
            task_count(sheets_df.sparkSession)
            * TASKS_PER_CORE_AND_WAVE
            * CALLS_PER_TASK
        )
        target_calls = math.ceil(sheets_df.agg(total("size")).first()[0] / MIN_WAVES)
        calls_per_wave = max(min(target_calls, max_calls), 1)
    sort_keys = ["iteration", "experiment_id", "memory_setting"]
    cumulative_df = ordered_scan(
        sheets_df, ["measured"], sort_keys, totals={"wave": F.col("size")}
    )
    return cumulative_df.withColumn(
        "wave", integer_divide(F.col("wave") - F.col("size"), calls_per_wave)
    )


def _run_wave(
    plan_df: DataFrame,
    call_count: int,
    function: UserFunction | Chain | Workflow,
    store: Store,
    report_keys: Sequence[str],
) -> None:
    run_calls = run_chains if isinstance(function, Chain | Workflow) else profile_calls
    input_column = "stages" if isinstance(function, Workflow) else "payload"
    calls_df = run_calls(
        plan_df,
        function,
        input_column,
        get_task_count(plan_df.sparkSession, call_count),
        CHAIN_KEYS,
    )
    with store.folder.next_edition() as staging_dir:
        write_plain(calls_df.drop("stages"), staging_dir / "calls")
        write_plain(
            _aggregate_calls(read_plain(staging_dir / "calls"), report_keys),
            staging_dir / "sheets",
        )


def _aggregate_calls(calls_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_successful = ~all_not_null("error")
    return calls_df.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        F.count_if(is_successful).alias("successful"),
        F.try_sum(F.zeroifnull(integer(F.col("attributes")["result"]))).alias(
            "result_sum"
        ),
        F.avg(F.when(is_successful, F.col("elapsed_ms"))).alias("avg_runtime"),
        F.avg("elapsed_ms").alias("avg_round_trip"),
    )
