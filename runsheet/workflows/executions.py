"""End-to-end metrics for workflow executions and payload handoffs between their stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.maps import merge_entries_with_origin, without_nulls
from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    CHAIN_KEYS,
    SLOT_KEYS,
    all_not_null,
    is_cold,
    succeeded,
)
from runsheet.operators.ordered import ordered_scan
from runsheet.operators.rows import first_per_group
from runsheet.plans.settings import with_experiment_settings


def filter_stage_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs that belong to a workflow stage."""
    return runs.filter(succeeded() & all_not_null("stage"))


def workflow_end_to_end(runs: DataFrame) -> DataFrame:
    """Compute the path, total durations and slowest stage of each execution.

    Redelivered records are deduplicated, whereas a retried stage counts as a separate call.
    """
    call_keys = [*SLOT_KEYS, "uuid", "start_time"]
    stage_runs = filter_stage_runs(runs).select(
        *call_keys, "run_id", "newcontainer", "runtime", "round_trip_time", "end_time"
    )
    stage_metrics = (
        first_per_group(stage_runs, call_keys, ["run_id"])
        .groupBy(*SLOT_KEYS)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_cold()).alias("cold_calls"),
            F.sum("runtime").alias("runtime"),
            F.max("runtime").alias("longest"),
            F.sum("round_trip_time").alias("round_trip"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
        )
    )
    path_segments = F.transform(
        F.sort_array(F.collect_list(F.struct("stage", "calls"))),
        lambda entry: F.repeat(
            F.concat(F.lit(">"), entry["stage"]), entry["calls"].cast("int")
        ),
    )
    sort_key = F.when(
        all_not_null("longest"), F.struct("longest", -F.col("stage").cast("bigint"))
    )
    return stage_metrics.groupBy(*CHAIN_KEYS).agg(
        F.sum("calls").alias("calls"),
        F.sum("cold_calls").alias("cold_calls"),
        F.substr(F.array_join(path_segments, ""), F.lit(2)).alias("path"),
        F.sum("runtime").alias("total_runtime"),
        F.sum("round_trip").cast("decimal(22,2)").alias("total_round_trip"),
        (F.max("end_time") - F.min("start_time")).alias("elapsed"),
        F.max_by("stage", sort_key).alias("slowest_stage"),
    )


def stage_handoff_inputs(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Reconstruct each stage's input, one row per key, for experiments that forward payloads.

    In increasing order of precedence, the input merges the previous call's output, the stage's
    own payload, and the outputs renamed by the experiment's `transitions`. If multiple outputs
    map to the same new name, the one with the greatest key takes precedence.
    """
    sources = _invert_key_renames(F.col("transitions")).alias("sources")
    stages = filter_stage_runs(runs).select(
        *SLOT_KEYS, *ARRIVAL_ORDER, "payload", "extras"
    )
    with_previous = ordered_scan(
        with_experiment_settings(
            stages, experiments.filter("pass_payloads"), sources, how="inner"
        ),
        CHAIN_KEYS,
        ["stage", *ARRIVAL_ORDER],
        previous={"previous": F.col("extras")},
        like=stages,
    )
    previous = F.col("previous")
    source_keys = F.transform_values(
        "sources",
        lambda _, keys: F.array_max(F.array_intersect(keys, F.map_keys(previous))),
    )
    renamed = F.transform_values(
        without_nulls(source_keys), lambda _, old_key: previous[old_key]
    )
    inputs = merge_entries_with_origin(
        previous=previous, payload="payload", renamed="renamed"
    )
    return with_previous.withColumn("renamed", renamed).select(
        "run_id", F.inline(inputs)
    )


def _invert_key_renames(transitions: Column) -> Column:
    """Invert an old-to-new key mapping into a map from each new key to its old keys."""
    new_keys = F.array_distinct(F.array_compact(F.map_values(transitions)))
    return F.map_from_arrays(
        new_keys,
        F.transform(
            new_keys,
            lambda key: F.map_keys(
                F.map_filter(transitions, lambda _, new_key: new_key == key)
            ),
        ),
    )
