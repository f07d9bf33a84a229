"""Runtime and latency distributions, and significance tests for comparing functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide
from runsheet.functions.runs import POOL_KEYS, all_not_null, latency, succeeded
from runsheet.operators.joins import join_lookup, member_pairs
from runsheet.operators.ordered import ordered_scan
from runsheet.operators.percentiles import describe_groups
from runsheet.plans.settings import with_experiment_settings
from runsheet.session import materialise

NEGLIGIBLE_PROBABILITY = 1e-9
SIGNIFICANCE = 0.05


def runtime_statistics(runs: DataFrame) -> DataFrame:
    """Return runtime mean, spread and exact percentiles per experiment and memory setting."""
    return describe_groups(
        runs.filter(succeeded()), POOL_KEYS, "runtime", [25, 50, 75, 95, 99]
    )


def approx_latency_percentiles(
    runs: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate latency percentiles per platform, function and start type via mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        latency().cast("double"), list(quantiles.values()), round(1 / rank_error)
    )
    return (
        runs.filter(succeeded() & all_not_null("round_trip_time", "runtime"))
        .groupBy("platform", "function_name", "newcontainer")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(p) for i, p in enumerate(quantiles)),
        )
    )


def user_runtime_histogram(runs: DataFrame, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of each function's user runtime, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. A function with only
    one distinct value gets a 1 ms range centred on that value.
    """
    key = "function_name"
    value = F.col("user_runtime")
    counts = (
        runs.filter(succeeded() & all_not_null(key, "user_runtime"))
        .groupBy(key, value)
        .count()
    )
    # Represent edges in half-milliseconds so that binning uses exact integer arithmetic.
    padding = (F.min(value) == F.max(value)).cast("int")
    ranges = counts.groupBy(key).agg(
        (2 * F.min(value) - padding).alias("low"),
        (2 * (F.max(value) - F.min(value) + padding)).alias("span"),
    )
    low, span = F.col("low"), F.col("span")
    bin_index = F.least(integer_divide(bins * (2 * value - low), span), F.lit(bins - 1))
    bin_counts = (
        join_lookup(counts, ranges, [key])
        .groupBy(key, low, span, bin_index.cast("int").alias("bin"))
        .agg(F.sum("count").alias("runs"))
        .groupBy(key, low, span)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "runs"))).alias("counts")
        )
    )

    def bin_edge(index: Column) -> Column:
        return low / 2 + index * (span / 2) / bins

    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        key,
        "bin",
        bin_edge(F.col("bin")).alias("lower"),
        bin_edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("counts")[F.col("bin")], F.lit(0)).alias("runs"),
    )


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution."""
    # The incomplete beta function comes from Commons Math, which every Spark build includes.
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        degrees_of_freedom / (degrees_of_freedom + t * t),
        degrees_of_freedom / 2,
        F.lit(0.5),
    )
    return F.when(t.isNotNull() & degrees_of_freedom.isNotNull(), beta.cast("double"))


def function_t_test(runs: DataFrame) -> DataFrame:
    """Run Welch's t-test on the runtimes of every pair of functions at the same memory size.

    Runs are aggregated to sample size, mean and variance per function before pairing.
    """
    pairs = member_pairs(_function_sample_stats(runs), ["function_memory"], "function")
    columns = (
        F.col(side)[name].alias(f"{name}_{side}")
        for name in ("function", "n", "mean")
        for side in "ab"
    )
    return _with_welch_test(pairs, "a", "b").select(
        "function_memory", *columns, "t", "df", "p_value"
    )


def function_baseline_test(runs: DataFrame, baseline: str | None = None) -> DataFrame:
    """Run Welch's t-test for each function against a `baseline` function at the same memory size.

    The baseline defaults to the function with the most runs at that size, with ties broken by name.
    Unlike `function_t_test`, the output grows linearly with the number of functions.
    """
    stats = F.struct("function", "n", "mean", "noise").alias("own")
    samples = _function_sample_stats(runs).select("function_memory", "function", stats)
    candidates = (
        samples if baseline is None else samples.filter(F.col("function") == baseline)
    )
    baseline_stats = F.min_by("own", F.struct(-F.col("own.n"), "function")).alias(
        "baseline"
    )
    pairs = join_lookup(
        samples,
        candidates.groupBy("function_memory").agg(baseline_stats),
        ["function_memory"],
    )
    comparisons = pairs.filter(F.col("function") != F.col("baseline.function"))
    return _compare_to_baseline(
        comparisons, "function_memory", "function", named_by="function"
    )


def runtime_regressions(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's t-test on each workload's warm runtimes against its previous experiment.

    A workload is a combination of function, language, platform, memory size and work size.
    """
    workload_keys = ["function_name", "lang", "platform", "function_memory", "calcs"]
    warm_runs = runs.filter(
        succeeded() & (F.col("newcontainer") == 0) & all_not_null("function_name")
    )
    samples = _sample_stats(
        warm_runs.withColumn("calcs", F.col("payload")["calcs"]),
        "experiment_id",
        *workload_keys,
    )
    history = materialise(
        with_experiment_settings(
            samples, experiments, "started_at", how="inner"
        ).withColumn("own", F.struct("experiment_id", "n", "mean", "noise"))
    )
    pairs = ordered_scan(
        history,
        workload_keys,
        ["started_at", "experiment_id"],
        previous={"baseline": F.col("own")},
    )
    comparisons = pairs.filter(all_not_null("baseline"))
    return _compare_to_baseline(
        comparisons, "experiment_id", *workload_keys, named_by="experiment_id"
    )


def _sample_stats(runs: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `n`, `mean` and variance of the mean (`noise`) per group of at least two runtimes."""
    return (
        runs.filter(all_not_null("runtime"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("runtime").alias("mean"),
            (F.var_samp("runtime") / F.count("*")).alias("noise"),
        )
        .filter(F.col("n") > 1)
    )


def _function_sample_stats(runs: DataFrame) -> DataFrame:
    valid_runs = runs.filter(
        succeeded() & all_not_null("function_name", "function_memory")
    )
    return _sample_stats(
        valid_runs, "function_memory", F.col("function_name").alias("function")
    )


def _with_welch_test(
    pairs: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Add Welch's `t`, `df` and `p_value` for two samples; null if both have zero variance."""
    a = F.col(left_column)
    b = F.col(right_column)
    p_value = F.col("p_value")
    diff_variance = F.nullifzero(a["noise"] + b["noise"])
    dof = F.try_divide(
        diff_variance**2, sum(s["noise"] ** 2 / (s["n"] - 1) for s in (a, b))
    )
    t_stats = pairs.withColumns(
        {"t": (a["mean"] - b["mean"]) / F.sqrt(diff_variance), "df": dof}
    )
    return t_stats.withColumn(
        "p_value", two_sided_p_value(F.col("t"), F.col("df"))
    ).withColumn(
        "p_value", F.when(p_value < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(p_value)
    )


def _compare_to_baseline(pairs: DataFrame, *keys: str, named_by: str) -> DataFrame:
    direction = F.when(F.col("t") > 0, "slower").otherwise("faster")
    return _with_welch_test(pairs, "own", "baseline").select(
        *keys,
        F.col("baseline")[named_by].alias(f"baseline_{named_by}"),
        "own.n",
        F.col("baseline.n").alias("baseline_n"),
        "own.mean",
        F.col("baseline.mean").alias("baseline_mean"),
        "t",
        "p_value",
        F.when(F.col("p_value") < SIGNIFICANCE, direction)
        .otherwise("undecided")
        .alias("verdict"),
    )
