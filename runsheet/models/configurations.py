"""Runtime and cost prediction for unmeasured configurations.

Memory, CPU, language and work size have multiplicative effects on runtime, so the models are
additive in log runtime. They are trained on *cells*: the mean over all runs of a configuration.
Each public function returns the held-out cells with their `actual` and `predicted` values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.analysis.cost import Pricing
from runsheet.analysis.memory import MB_PER_CPU
from runsheet.functions.runs import all_not_null, succeeded, work_size
from runsheet.models.accuracy import is_held_out
from runsheet.models.effects import (
    fit_group_effects,
    predict_trend,
    fit_two_way_effects,
    fit_within_slopes,
)
from runsheet.operators.joins import join_lookup
from runsheet.session import materialise

FUNCTION_KEYS = ["function_name"]
WORKLOAD_KEYS = ["function_name", "lang", "calcs"]
# Run count at which a cell gets half the maximum weight. Weights saturate because a cell's runs
# are correlated: they share hosts and a time of day.
HALF_WEIGHT_RUNS = 2


def runtime_across_memory(runs: DataFrame) -> DataFrame:
    """Predict a workload's warm runtime at a memory size from its runtime at other sizes.

    Slopes on CPU share, below and above one CPU, are fitted per function, since an I/O-bound
    function gains nothing from more CPU and only a parallel one gains from a second CPU.
    """
    keys = [*WORKLOAD_KEYS, "function_memory"]
    train_df, test_df = _split_warm_cells(runs, keys)
    priors = {"throttling": 1.0, "spare_cpus": 0.0}
    slopes = fit_within_slopes(train_df, FUNCTION_KEYS, WORKLOAD_KEYS, priors)
    with_slopes = join_lookup(train_df, slopes, FUNCTION_KEYS)
    levels = fit_group_effects(
        with_slopes, WORKLOAD_KEYS, F.col("y") - predict_trend(priors), "level"
    )
    return join_lookup(
        join_lookup(test_df, levels, WORKLOAD_KEYS, "inner"), slopes, FUNCTION_KEYS
    ).select(
        *keys,
        F.col("mean").alias("actual"),
        F.exp(F.col("level") + predict_trend(priors)).alias("predicted"),
    )


def runtime_across_cpus(runs: DataFrame) -> DataFrame:
    """Predict a workload's warm runtime on a CPU from that CPU's performance on other workloads."""
    workload_keys = [*WORKLOAD_KEYS, "function_memory"]
    cpu_keys = ["cpu_type", "cpu_model"]
    train_df, test_df = _split_warm_cells(runs, [*workload_keys, *cpu_keys])
    levels, effects = fit_two_way_effects(train_df, workload_keys, cpu_keys)
    return join_lookup(
        join_lookup(test_df, levels, workload_keys, "inner"), effects, cpu_keys
    ).select(
        *workload_keys,
        *cpu_keys,
        F.col("mean").alias("actual"),
        F.exp(F.col("level") + F.zeroifnull("effect")).alias("predicted"),
    )


def workload_cost(runs: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Predict the cost per million calls for unseen experiments from their configuration."""
    keys = [
        "experiment_id",
        "platform",
        "function_name",
        "lang",
        "function_memory",
        "calcs",
    ]
    train_df, test_df = _split_train_test_cells(
        runs, keys, "runtime", F.col("experiment_id")
    )
    priors = {"throttling": 1.0, "work": 1.0}
    stack_keys = ["platform", "lang"]
    slopes = materialise(
        fit_within_slopes(
            train_df, FUNCTION_KEYS, [*FUNCTION_KEYS, *stack_keys], priors
        )
    )
    detrended = join_lookup(train_df, slopes, FUNCTION_KEYS).withColumn(
        "y", F.col("y") - predict_trend(priors)
    )
    levels, effects = fit_two_way_effects(
        materialise(detrended), FUNCTION_KEYS, stack_keys
    )
    predicted_runtime = F.exp(
        F.col("level") + F.zeroifnull("effect") + predict_trend(priors)
    )
    matched_df = join_lookup(
        test_df, levels.join(slopes, FUNCTION_KEYS), FUNCTION_KEYS, "inner"
    )
    return join_lookup(matched_df, effects, stack_keys).select(
        *keys,
        pricing.per_million_calls(F.col("mean"), F.col("function_memory")).alias(
            "actual"
        ),
        pricing.per_million_calls(predicted_runtime, F.col("function_memory")).alias(
            "predicted"
        ),
    )


def _split_warm_cells(
    runs: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return _split_train_test_cells(
        runs.filter(F.col("newcontainer") == 0), keys, "user_runtime", F.min("run_id")
    )


def _split_train_test_cells(
    runs: DataFrame, keys: Sequence[str], runtime_col: str, split_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Aggregate runs into cells and split them into training and test sets."""
    log_cpus = F.log(F.col("function_memory") / MB_PER_CPU)
    cells = materialise(
        runs.withColumn("calcs", work_size())
        .filter(succeeded() & all_not_null(*keys))
        .filter((F.col(runtime_col) > 0) & (F.col("function_memory") > 0))
        .groupBy(*keys)
        .agg(
            F.avg(runtime_col).alias("mean"),
            F.log(F.avg(runtime_col)).alias("y"),
            (F.count("*") / (F.count("*") + HALF_WEIGHT_RUNS)).alias("weight"),
            F.greatest(-log_cpus, F.lit(0.0)).alias("throttling"),
            F.greatest(log_cpus, F.lit(0.0)).alias("spare_cpus"),
            F.log1p("calcs").alias("work"),
            is_held_out(split_by).alias("held_out"),
        )
    )
    return cells.filter(~F.col("held_out")), cells.filter("held_out")
