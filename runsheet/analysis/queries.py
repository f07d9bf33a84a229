"""Analysis queries that read from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.analysis import cold_starts, cost, languages, memory, statistics
from runsheet.sources.tables import read_table, read_tables


def cold_vs_warm(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean timings of cold and warm runs per CPU, with subtotals and a grand total.

    One row per aggregation level, CPU and start type. Grouping by CPU prevents faster hardware from
    being mistaken for a warm container.
    """
    return cold_starts.cold_vs_warm(read_table(spark, tables, "runs"))


def function_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Return GB-seconds and dollar cost per function and memory size.

    One row per function and memory size, including the cost per million calls for comparison.
    """
    return cost.function_cost(read_table(spark, tables, "runs"))


def memory_cpu_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean user, kernel and idle CPU time per function and memory size.

    One row per function and memory size. High idle time at a small memory size indicates that the
    function is being throttled.
    """
    return memory.memory_cpu_profile(read_table(spark, tables, "runs"))


def memory_sweep_speedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return speedup and cost across each memory sweep, flagging the fastest and cheapest setting.

    One row per experiment and memory setting. CPU share scales with memory, so a larger setting can
    be cheaper.
    """
    return memory.memory_sweep_speedup(read_table(spark, tables, "runs"))


def recommend_memory(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend a memory size for each run based on its CPU usage.

    One row per Python run on AWS Lambda, where the CPU share for each memory size is known.
    """
    return memory.recommend_memory(read_table(spark, tables, "runs"))


def payload_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate milliseconds per unit of work by function, memory size and memory stress.

    One row per group. The regression slope separates the cost of the work from the fixed per-call
    overhead.
    """
    return memory.payload_scaling(read_table(spark, tables, "runs"))


def runtime_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return runtime mean, spread and exact percentiles per experiment and memory setting.

    One row per group. The upper percentiles expose slow calls that the mean hides.
    """
    return statistics.runtime_statistics(read_table(spark, tables, "runs"))


def approx_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate median and tail latency per platform, function and start type.

    One row per group. Latency is the portion of the round-trip time spent outside the function.
    """
    return statistics.approx_latency_percentiles(read_table(spark, tables, "runs"))


def user_runtime_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Build a histogram of each function's user runtime with ten equal-width bins.

    Ten rows per function, including empty bins. Multiple peaks suggest differences in hardware or
    payloads.
    """
    return statistics.user_runtime_histogram(read_table(spark, tables, "runs"))


def function_t_test(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the runtimes of functions at the same memory size using Welch's t-test.

    One row per memory size and function pair. A small p-value indicates a statistically
    significant difference.
    """
    return statistics.function_t_test(read_table(spark, tables, "runs"))


def function_baseline_test(spark: SparkSession, tables: str) -> DataFrame:
    """Test each function's runtime against the function with the most runs at its memory size.

    One row per memory size and non-baseline function, avoiding the quadratic output of all pairs.
    """
    return statistics.function_baseline_test(read_table(spark, tables, "runs"))


def detect_runtime_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Test whether each workload is slower or faster than in the last experiment that measured it.

    One row per experiment and workload with an earlier sample, with Welch's t-test and a verdict.
    Only warm runs are included, so a change in cold start rate does not cause false positives.
    """
    return statistics.runtime_regressions(
        *read_tables(spark, tables, "runs", "experiments")
    )


def language_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each function's languages by mean runtime.

    One row per function, memory size, start type and language, with the slowdown relative to the
    fastest language.
    """
    return languages.language_comparison(read_table(spark, tables, "runs"))


def fastest_language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each workflow's runtime if every stage used its fastest language.

    One row per workflow and memory size, alongside the best single language measured at all stages.
    """
    return languages.fastest_language_mix(
        *read_tables(spark, tables, "runs", "experiments")
    )
