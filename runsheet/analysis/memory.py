"""Analyse function performance by memory size, which also determines CPU share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.analysis.cost import Pricing
from runsheet.functions.numbers import divide_rounded
from runsheet.functions.runs import (
    POOL_KEYS,
    all_not_null,
    cpu_ms,
    succeeded,
    work_size,
)

# AWS Lambda limits, and the linear model of its CPU share as a function of memory size.
MB_PER_CPU = 1792
LEAST_MEMORY_MB, MOST_MEMORY_MB = 128, 10240
SHARE_SLOPE, SHARE_INTERCEPT = 0.000556, 0.012346
# A run with less than SPARE_CPUS unused was throttled; its target is its CPU share times HEADROOM.
SPARE_CPUS, HEADROOM = 0.1, 1.1

STRESS_ARRAY_SIZE = "1000000"


def memory_cpu_profile(runs: DataFrame) -> DataFrame:
    """Return mean user, kernel and idle CPU time and mean runtime per function and memory size."""
    keys = ["function_name", "function_memory"]
    return (
        runs.filter(succeeded() & all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("runs"),
            *(
                F.avg(cpu_ms(mode)).alias(f"avg_{mode}_ms")
                for mode in ("user", "kernel", "idle")
            ),
            F.avg("runtime").alias("avg_runtime"),
        )
    )


def memory_sweep_speedup(runs: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Return speedup and cost per memory setting for experiments with multiple memory sizes."""
    setting_stats = (
        runs.filter(
            succeeded() & (F.col("memory_setting") > 0) & (F.col("runtime") > 0)
        )
        .groupBy(*POOL_KEYS)
        .agg(F.count("*").alias("runs"), F.sum("runtime").alias("total_runtime"))
        .withColumn("avg_runtime", F.col("total_runtime") / F.col("runs"))
    )
    mean = F.col("avg_runtime")
    memory = F.col("memory_setting")
    # Divide last so that equal costs also compare equal as doubles and ties are detected.
    usage = F.col("total_runtime").cast("double") * memory / F.col("runs")
    experiment_window = Window.partitionBy("experiment_id")
    ordered_window = experiment_window.orderBy(memory)

    def is_minimum(metric: Column) -> Column:
        return memory == F.min_by(memory, F.struct(metric, memory)).over(
            experiment_window
        )

    return (
        setting_stats.withColumn("settings", F.count("*").over(experiment_window))
        .filter(F.col("settings") > 1)
        .select(
            *POOL_KEYS,
            "runs",
            "avg_runtime",
            (F.first(mean).over(ordered_window) / mean).alias("speedup"),
            (F.lag(mean).over(ordered_window) / mean).alias("step_speedup"),
            pricing.per_million_calls(mean, memory).alias("cost_per_million"),
            is_minimum(mean).alias("is_fastest"),
            is_minimum(usage).alias("is_cheapest"),
        )
    )


def recommend_memory(runs: DataFrame) -> DataFrame:
    """Return available CPU, utilized CPU and required memory for each Python run on AWS Lambda.

    `recommended_memory` applies the linear model directly to the target CPU share, matching what
    functions report in their own records; this almost always yields the minimum memory size.
    Use `needed_memory` for sizing decisions, as it inverts the model to solve for memory.
    """
    memory = F.col("function_memory")
    elapsed = F.col("user_runtime")
    cpu_time = F.col("cpu_user_delta") + F.col("cpu_kernel_delta")
    is_valid = F.coalesce(
        memory.isNotNull() & cpu_time.isNotNull() & (elapsed != 0), F.lit(False)
    )
    available = memory / MB_PER_CPU
    utilized = F.try_divide(cpu_time, elapsed)
    target = F.when(available - utilized < SPARE_CPUS, available * HEADROOM).otherwise(
        utilized
    )

    def clamp_memory(megabytes: Column) -> Column:
        lower_bounded = F.greatest(F.rint(megabytes), F.lit(LEAST_MEMORY_MB))
        return F.least(lower_bounded, F.lit(MOST_MEMORY_MB)).cast("int")

    metrics = {
        "available_cpus": divide_rounded(memory, MB_PER_CPU, 3).cast("decimal(18,3)"),
        "utilized_cpus": divide_rounded(cpu_time, elapsed, 3).cast("decimal(22,3)"),
        "recommended_memory": clamp_memory(SHARE_SLOPE * target + SHARE_INTERCEPT),
        "needed_memory": clamp_memory((target - SHARE_INTERCEPT) / SHARE_SLOPE),
    }
    return runs.filter(
        succeeded() & (F.col("platform") == "AWS Lambda") & (F.col("lang") == "python")
    ).select(
        "run_id",
        *(F.when(is_valid, metric).alias(name) for name, metric in metrics.items()),
        (~is_valid).alias("error"),
    )


def payload_scaling(runs: DataFrame) -> DataFrame:
    """Regress user runtime on the payload's work size, with and without memory stress."""
    keys = ["function_name", "function_memory"]
    has_memory_stress = F.col("payload")["arraySize"].eqNullSafe(STRESS_ARRAY_SIZE)
    size_count = F.count_distinct("calcs")
    slope = F.regr_slope("user_runtime", F.col("calcs") / 1000)
    return (
        runs.withColumn("calcs", work_size())
        .filter(succeeded() & all_not_null(*keys, "user_runtime", "calcs"))
        .groupBy(*keys, has_memory_stress.alias("memory_stress"))
        .agg(
            F.count("*").alias("runs"),
            size_count.alias("sizes"),
            F.avg("user_runtime").alias("avg_user_runtime"),
            F.avg("page_faults_delta").alias("avg_page_faults"),
            F.when(size_count > 1, slope).alias("ms_per_1000_calcs"),
        )
    )
