"""Reconcile planned calls with the run records received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide
from runsheet.functions.runs import ARRIVAL_ORDER, SHEET_KEYS, SLOT_KEYS, succeeded
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import repeat_rows
from runsheet.plans.settings import planned_sheets, runs_per_thread


def planned_slots(experiments: DataFrame) -> DataFrame:
    """Return one row per planned call. `stage` is null for non-workflow experiments."""
    stage_count = F.greatest(F.size("function_names"), F.lit(1)).alias("stages")
    sheets = planned_sheets(experiments, stage_count, runs_per_thread().alias("runs"))
    slot = F.col("slot")
    stage_count = F.col("stages")
    run_count = F.col("runs")
    execution_index = integer_divide(slot, stage_count)
    return repeat_rows(sheets, F.col("size") * stage_count, "slot").select(
        *SHEET_KEYS,
        integer_divide(execution_index, run_count).cast("int").alias("thread_id"),
        (execution_index % run_count).cast("int").alias("run_no"),
        F.when(stage_count > 1, slot % stage_count).cast("int").alias("stage"),
    )


def missing_calls(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Return planned calls without a successful run, with their `failures` count and last `error`.

    `status` is 'failed' if the call has records and 'no_record' otherwise. Runs are aggregated to
    one row per slot first, so neither side of the join has a hot key.
    """
    failed_at = F.when(~succeeded(), F.struct(*ARRIVAL_ORDER))
    outcomes = runs.groupBy(*SLOT_KEYS).agg(
        F.bool_or(succeeded()).alias("answered"),
        F.count("*").alias("failures"),
        F.max_by(F.col("extras")["errorMessage"], failed_at).alias("error"),
    )
    # Force a sort-merge join: Spark estimates the size of the slots from the unexpanded settings.
    slot_outcomes = join_lookup(
        planned_slots(experiments), outcomes.hint("merge"), SLOT_KEYS
    )
    return slot_outcomes.filter(~F.col("answered").eqNullSafe(True)).select(
        *SLOT_KEYS,
        F.nvl2("failures", F.lit("failed"), F.lit("no_record")).alias("status"),
        F.zeroifnull("failures").alias("failures"),
        "error",
    )
