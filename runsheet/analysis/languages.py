"""Compare implementations of the same function in different languages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.runs import all_not_null, succeeded
from runsheet.operators.rows import first_per_group
from runsheet.plans.settings import with_experiment_settings


def language_comparison(runs: DataFrame) -> DataFrame:
    """Rank languages by mean runtime per function, memory size and start type.

    Groups with only one language are excluded.
    """
    keys = ["function_name", "function_memory", "newcontainer"]
    is_comparable = (F.col("runtime") > 0) & F.col("newcontainer").isin(0, 1)
    group_window = Window.partitionBy(*keys)
    rank_window = group_window.orderBy("avg_runtime", "lang")
    return (
        runs.filter(succeeded() & is_comparable & all_not_null(*keys, "lang"))
        .groupBy(*keys, "lang")
        .agg(F.count("*").alias("runs"), F.avg("runtime").alias("avg_runtime"))
        .select(
            "*",
            F.row_number().over(rank_window).alias("rank"),
            (F.col("avg_runtime") / F.min("avg_runtime").over(group_window)).alias(
                "slowdown"
            ),
            F.count("*").over(group_window).alias("languages"),
        )
        .filter(F.col("languages") > 1)
        .drop("languages")
    )


def fastest_language_mix(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compare the fastest language per stage with the best single language across all stages,
    for each workflow and memory size. Only warm runs are included."""
    keys = ["workflow", "function_memory"]
    means = _mean_runtime_per_stage(runs, experiments)
    stages = F.sort_array(F.collect_list(F.struct("stage", "mean", "lang")))
    fastest_mixes = (
        first_per_group(means, [*keys, "stage"], ["mean", "lang"])
        .groupBy(*keys)
        .agg(
            F.size(stages).alias("stages"),
            stages["lang"].alias("mix"),
            _sum_in_order(stages["mean"]).alias("mix_runtime"),
        )
    )
    lang_totals = means.groupBy(*keys, F.col("lang").alias("best_single")).agg(
        F.size(stages).alias("stages"),
        _sum_in_order(stages["mean"]).alias("single_runtime"),
    )
    best_langs = first_per_group(
        lang_totals, [*keys, "stages"], ["single_runtime", "best_single"]
    )
    return fastest_mixes.join(best_langs, [*keys, "stages"], "left")


def _mean_runtime_per_stage(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    keys = ["function_memory", "stage", "lang"]
    is_warm = (F.col("newcontainer") == 0) & (F.col("runtime") > 0)
    totals = (
        runs.filter(succeeded() & is_warm & all_not_null(*keys))
        .groupBy("experiment_id", *keys)
        .agg(F.count("*").alias("runs"), F.sum("runtime").alias("runtime"))
    )
    workflow = F.array_join("function_names", ">").alias("workflow")
    return (
        with_experiment_settings(totals, experiments, workflow, how="inner")
        .groupBy("workflow", *keys)
        .agg((F.sum("runtime") / F.sum("runs")).alias("mean"))
    )


def _sum_in_order(values: Column) -> Column:
    """Sum in stage order so floating-point error can't make a mix slower than a single language."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
