"""Assign payloads to the threads and runs of an iteration.

All plans take a payload list (see `payloads.payload_list`) and return one row per call with its
`thread_id`, `run_no`, `payload_id`, and the `payload` merged over the parent payload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.maps import merge_maps
from runsheet.functions.numbers import integer_divide
from runsheet.operators.joins import join_lookup
from runsheet.operators.ordered import with_row_number
from runsheet.operators.rows import repeat_rows
from runsheet.plans.payloads import inherited_payloads
from runsheet.plans.settings import (
    calls_per_sheet,
    has_valid_thread_count,
    runs_per_thread,
    with_defaults,
)
from runsheet.session import materialise


def build_ordered_plan(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assign payloads by cycling through the list in order, filling one thread at a time."""
    calls = repeat_rows(
        _with_payload_counts(experiments, payloads), calls_per_sheet(), "call"
    )
    return _assign_to_threads(
        calls.withColumn("card", F.col("call")), payloads, "experiment_id"
    )


def build_shuffled_plan(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Sample without replacement from the payload list, doubled until it covers `total_runs`.

    Candidates are sorted by a hash of the seed, experiment id and candidate index, so the result is
    deterministic and independent of partitioning. Experiments with an empty list produce no rows.
    """
    return _assign_to_threads(
        _sample_without_replacement(_with_payload_counts(experiments, payloads)),
        payloads,
        "experiment_id",
    )


def build_sheet_plan(
    sheets: DataFrame,
    experiments: DataFrame,
    payloads: DataFrame,
    *,
    shuffle: bool = True,
) -> DataFrame:
    """Return the calls for the given sheets, preserving the sheet columns.

    All sheets of an experiment get the same payload assignment. With `shuffle`, experiments that
    enable `shuffle_payloads` get the same assignment as in `build_shuffled_plan`.
    """
    settings = _with_payload_counts(experiments, payloads)
    calls = repeat_rows(
        join_lookup(sheets, settings, ["experiment_id"], "inner"),
        calls_per_sheet(),
        "call",
    )
    if not shuffle:
        return _assign_to_threads(
            calls.withColumn("card", F.col("call")), payloads, *sheets.columns
        )
    # Force a sort-merge join: Spark estimates the size of the samples from the unexpanded settings.
    samples = _sample_without_replacement(settings.filter("shuffle_payloads")).select(
        "experiment_id", "call", "card"
    )
    assignments = join_lookup(calls, samples.hint("merge"), ["experiment_id", "call"])
    return _assign_to_threads(
        assignments.withColumn("card", F.coalesce("card", "call")),
        payloads,
        *sheets.columns,
    )


def build_workflow_plan(
    sheets: DataFrame,
    experiments: DataFrame,
    stages: DataFrame,
    stage_payloads: DataFrame,
    *,
    shuffle: bool = True,
) -> DataFrame:
    """Return the executions for the given sheets, with per-stage payloads and settings in `stages`.

    Each stage is planned as a separate experiment, with the same inheritance and assignment rules.
    """
    column_mapping = {"experiment_id": "workflow_id", "stage_id": "experiment_id"}
    shared_settings = experiments.drop("parent_payload", "pass_payloads", "transitions")
    stage_experiments = materialise(
        stages.join(shared_settings, "experiment_id").withColumnsRenamed(column_mapping)
    )
    payloads = stage_payloads.withColumnsRenamed(
        column_mapping | {"stage_payload_id": "payload_id"}
    )
    stage_sheets = sheets.join(stages.drop("parent_payload"), "experiment_id")
    calls = build_sheet_plan(
        stage_sheets.withColumnsRenamed(column_mapping),
        stage_experiments,
        materialise(inherited_payloads(stage_experiments, payloads)),
        shuffle=shuffle,
    )
    settings = F.struct("function_name", "payload", "pass_payloads", "transitions")
    collected_stages = F.collect_list(F.struct("stage_id", settings.alias("settings")))
    sorted_stages = F.array_sort(
        collected_stages, lambda a, b: F.when(a.stage_id < b.stage_id, -1).otherwise(1)
    )
    return (
        calls.withColumnsRenamed(
            {"experiment_id": "stage_id", "workflow_id": "experiment_id"}
        )
        .groupBy(*sheets.columns, "thread_id", "run_no")
        .agg(sorted_stages["settings"].alias("stages"))
    )


def _with_payload_counts(experiments: DataFrame, payloads: DataFrame) -> DataFrame:
    payload_counts = payloads.groupBy("experiment_id").agg(F.count("*").alias("length"))
    setting_columns = [
        "total_runs",
        "threads",
        "shuffle_payloads",
        "random_state",
        "parent_payload",
    ]
    return (
        with_defaults(experiments)
        .filter(has_valid_thread_count())
        .select("experiment_id", *setting_columns)
        .join(payload_counts, "experiment_id", "left")
    )


def _sample_without_replacement(settings: DataFrame) -> DataFrame:
    """Sample a distinct index (`card`) into the repeated payload list for each `call` of a sheet."""
    min_copies = F.ceil(F.col("total_runs") / F.col("length"))
    doublings = F.when(min_copies > 1, F.length(F.bin(min_copies - 1))).otherwise(0)
    candidate_count = F.call_function("shiftleft", F.col("length"), doublings)
    candidates = repeat_rows(settings, candidate_count, "card").withColumn(
        "draw", F.xxhash64("random_state", "experiment_id", "card")
    )
    ranked = with_row_number(
        materialise(candidates), ["experiment_id"], ["draw", "card"], "call", start=0
    )
    return ranked.filter(F.col("call") < calls_per_sheet())


def _assign_to_threads(calls: DataFrame, payloads: DataFrame, *keys: str) -> DataFrame:
    call_index = F.col("call")
    calls_with_position = calls.withColumn("position", F.col("card") % F.col("length"))
    return join_lookup(
        calls_with_position, payloads, ["experiment_id", "position"]
    ).select(
        *keys,
        integer_divide(call_index, runs_per_thread()).cast("int").alias("thread_id"),
        (call_index % runs_per_thread()).cast("int").alias("run_no"),
        "payload_id",
        merge_maps("parent_payload", "body").alias("payload"),
    )
