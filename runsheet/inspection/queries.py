"""Inspection jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import concat_parts
from runsheet.inspection import cpus, invocations, platforms
from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_repartitioned, read_table


def inspect_invocations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a JSON metrics record for each probe and return its key metrics.

    One row per probe. For invocations that only collected raw readings, this reconstructs the
    record that an instrumented function would have returned.
    """
    return _write_records(spark, tables, output).select(
        "probe_id",
        "runtime",
        F.col("cpuUserDelta").alias("cpu_user_delta"),
        F.col("cpuKernelDelta").alias("cpu_kernel_delta"),
        F.col("cpuIdleDelta").alias("cpu_idle_delta"),
        F.col("CPUDeltaError").isNotNull().alias("cpu_error"),
        F.col("bootTime").alias("boot_time"),
        F.col("totalMemory").alias("total_memory"),
        F.col("freeMemory").alias("free_memory"),
        F.col("cpuCores").alias("cpu_cores"),
        F.col("cpuType").alias("cpu_type"),
    )


def complete_invocation_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each probe as a report-compatible run record and return its supplementary fields.

    One row per probe, with the record version, architecture, CPU model, user-defined timestamps
    and, on AWS Lambda, the memory recommendation.
    """
    timestamps = F.transform(
        F.map_entries("marks"), lambda mark: concat_parts(mark.key, "=", mark.value)
    )
    return _write_records(spark, tables, output).select(
        "probe_id",
        "version",
        "architecture",
        F.col("cpuModel").alias("cpu_model"),
        F.col("userRuntime").alias("user_runtime"),
        F.sort_array(timestamps).alias("time_stamps"),
        F.col("availableCPUs").alias("available_cpus"),
        F.col("utilizedCPUs").alias("utilized_cpus"),
        F.col("recommendedMemory").alias("recommended_memory"),
    )


def invocation_time_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each probe's framework time, user code time and elapsed time to each user mark.

    One row per probe and span with both a start and an end timestamp. Use it to see how much of
    the runtime is instrumentation overhead.
    """
    return invocations.invocation_time_spans(_read_probes(spark, tables))


def page_fault_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of page faults during each probe.

    One row per probe, with a status explaining any missing values. A high fault count suggests
    that the function is under memory pressure.
    """
    return invocations.page_fault_deltas(
        _read_probes(spark, tables), _read_snapshots(spark, tables)
    )


def classify_platform(spark: SparkSession, tables: str) -> DataFrame:
    """Identify the platform, function, container and host of each probe.

    One row per probe. Platforms do not report their name, so they are detected from the
    environment variables they set.
    """
    return platforms.classify_platform(
        _read_probes(spark, tables), _read_snapshots(spark, tables)
    )


def cpu_core_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the CPU architecture, model and core count of each probe's host.

    One row per probe whose cpuinfo snapshot has a complete core record. The same function may run
    on different hardware from call to call.
    """
    return cpus.cpu_core_facts(_read_snapshots(spark, tables))


def cpu_core_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the clock speed, cache size, feature flags and bugs of each probe's cores.

    One row per probe and complete core record, for more detail than `cpu_core_facts` provides.
    """
    return cpus.cpu_core_records(_read_snapshots(spark, tables))


def cpu_flag_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Count the cores and probes that report each CPU feature flag.

    One row per CPU type, model and flag. Shows which instruction sets a function can rely on.
    """
    return cpus.cpu_flag_inventory(_read_snapshots(spark, tables))


def _read_probes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "probes")


def _read_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "proc_snapshots")


def _write_records(spark: SparkSession, tables: str, output: str | None) -> DataFrame:
    return invocations.write_invocation_records(
        _read_probes(spark, tables),
        _read_snapshots(spark, tables),
        resolve_output_folder(spark, output, "records"),
    )
