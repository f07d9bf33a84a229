"""Experiment settings: defaults, validation and size calculations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide
from runsheet.functions.runs import SHEET_KEYS
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import repeat_rows

# Default values for settings omitted from an experiment file.
DEFAULTS = {
    "total_runs": 10,
    "threads": 10,
    "iterations": 1,
    "warmup_buffer": 0,
    "random_state": 42,
    "combine_sheets": False,
    "shuffle_payloads": False,
}


def with_defaults(experiments: DataFrame) -> DataFrame:
    """Fill null settings with `DEFAULTS`. Apply this before using the module's column expressions."""
    return experiments.fillna(DEFAULTS)


def with_experiment_settings(
    df: DataFrame, experiments: DataFrame, *settings: Column | str, how: str = "left"
) -> DataFrame:
    """Join the given experiment settings to each row. With how="inner", unmatched rows are dropped.

    Request all settings in one call: Spark cannot split a skewed experiment across two such joins.
    """
    return join_lookup(
        df, experiments.select("experiment_id", *settings), ["experiment_id"], how
    )


def has_valid_thread_count() -> Column:
    """Return whether there is at least one thread and at least one run per thread."""
    return F.col("threads").between(1, F.col("total_runs"))


def status() -> Column:
    """Return 'ok', or the reason the experiment is invalid."""
    return (
        F.when(F.col("threads") < 1, "no_threads")
        .when(~has_valid_thread_count(), "threads_exceed_runs")
        .when(F.col("iterations") < 1, "no_iterations")
        .otherwise("ok")
    )


def runs_per_thread() -> Column:
    """Divide `total_runs` evenly across threads. Any remainder is never run."""
    return integer_divide(F.col("total_runs"), F.nullifzero("threads"))


def calls_per_sheet() -> Column:
    """Return the number of executions in one iteration at one memory setting."""
    return runs_per_thread() * F.col("threads")


def sheet_count() -> Column:
    """Return iterations times memory settings, counting no settings as one (memory unchanged)."""
    return F.col("iterations").cast("bigint") * F.greatest(
        F.size("memory_settings"), F.lit(1)
    )


def should_combine_sheets() -> Column:
    """Return whether a combined report is requested and there are enough sheets, given warm-up."""
    num_sheets = sheet_count()
    return (
        F.col("combine_sheets")
        & (num_sheets != 1)
        & (F.col("warmup_buffer") <= num_sheets)
    )


def validate_experiments(experiments: DataFrame) -> DataFrame:
    """Return each experiment's `status` and, if it is valid, its size metrics."""
    metrics = {
        "runs_per_thread": runs_per_thread(),
        "unused_runs": F.col("total_runs") - calls_per_sheet(),
        "sheets": sheet_count(),
        "planned_calls": sheet_count() * calls_per_sheet() * F.size("function_names"),
        "combine": should_combine_sheets(),
    }
    return with_defaults(experiments).select(
        "experiment_id",
        status().alias("status"),
        *(
            F.when(status() == "ok", metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def get_invalid_experiments(experiments: DataFrame) -> DataFrame:
    """Return the experiments that fail validation, with the reason in `status`."""
    statuses = with_defaults(experiments).select(
        "experiment_id", status().alias("status")
    )
    return statuses.filter(F.col("status") != "ok")


def planned_sheets(experiments: DataFrame, *settings: Column) -> DataFrame:
    """Return the sheets of each valid experiment, with their `size`. Memory 0 means unchanged.

    `measured` is 0 for warm-up sheets and 1 otherwise.
    """
    memory_sizes = F.array_distinct(F.array_compact("memory_settings"))
    memory_configs = (
        with_defaults(experiments)
        .filter(status() == "ok")
        .withColumn("memory_setting", F.explode_outer(memory_sizes))
        .fillna({"memory_setting": 0})
    )
    measured = (
        (F.col("iteration") >= F.col("warmup_buffer")).cast("int").alias("measured")
    )
    return (
        repeat_rows(memory_configs, F.col("iterations"), "iteration")
        .withColumn("iteration", F.col("iteration").cast("int"))
        .select(*SHEET_KEYS, calls_per_sheet().alias("size"), measured, *settings)
    )
