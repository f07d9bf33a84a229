"""Entry points that run the infrastructure reports on a folder of tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runsheet.infrastructure import call_log, concurrency, containers, hosts, sharing
from runsheet.session import materialise, resolve_output_folder
from runsheet.sources.tables import read_repartitioned, read_table

# Compute uptimes as of a fixed time rather than the current time, so reports are reproducible.
REPORT_TIME = int(datetime(2025, 3, 31, tzinfo=UTC).timestamp())


def infrastructure_summary(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    report_time: int = REPORT_TIME,
) -> DataFrame:
    """Write all call log reports and return the summary.

    One row per experiment, with its containers, hosts, mean timings, load variance and cost.
    Container and host keys are saved so that the next session can detect reuse.
    """
    return call_log.write_infrastructure_report(
        read_repartitioned(spark, tables, "call_log"),
        read_table(spark, tables, "saved_keys"),
        resolve_output_folder(spark, output, "infrastructure"),
        report_time=report_time,
    )


def container_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the load and mean timings of each container in the call log.

    One row per experiment and container. The deviation from the mean load shows how evenly the
    platform distributed the calls.
    """
    return call_log.container_report(materialise(_usage(spark, tables)))


def host_report(
    spark: SparkSession, tables: str, report_time: int = REPORT_TIME
) -> DataFrame:
    """Return the load, uptime and mean timings of each host in the call log.

    One row per experiment and host. A short uptime means that the platform started the host for
    this workload.
    """
    return call_log.host_report(materialise(_usage(spark, tables)), report_time)


def boot_time_host_report(
    spark: SparkSession, tables: str, report_time: int = REPORT_TIME
) -> DataFrame:
    """Return the host report keyed by boot time, for platforms that do not expose host names.

    One row per experiment and boot time. A host whose reported boot time varies by a second appears
    more than once.
    """
    return call_log.host_report(materialise(_usage(spark, tables, "boot")), report_time)


def cpu_type_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the call count and mean timings of each CPU type in the call log.

    One row per experiment and CPU type. Shows how much of the variation in runtime is due to
    hardware.
    """
    return call_log.cpu_type_report(_usage(spark, tables))


def tenancy_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean timings from the call log by CPU type and number of calls per host.

    One row per experiment, CPU type and tenancy. Timings that increase with tenancy indicate
    resource contention on the host.
    """
    return call_log.tenancy_profile(_usage(spark, tables))


def session_key_reuse(spark: SparkSession, tables: str) -> DataFrame:
    """List the call log's containers and hosts, flagging those seen in the previous session.

    One row per experiment and key. Identifies the infrastructure that `infrastructure_summary`
    counts as recycled.
    """
    return call_log.key_reuse(
        _usage(spark, tables), read_table(spark, tables, "saved_keys")
    )


def cold_start_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Number each container's invocations and validate the cold start flag.

    One row per invocation, with the preceding idle time. A mismatched flag indicates missing
    records or a reused container UUID.
    """
    return containers.cold_start_sequence(read_table(spark, tables, "runs"))


def container_idle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return container reuse counts and latency by preceding idle time.

    One row per platform and idle time in whole minutes. Shows how often a function must be called
    to stay warm.
    """
    return containers.container_idle_gaps(read_table(spark, tables, "runs"))


def host_steal_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the CPU steal time of each host.

    One row per host. Steal time is CPU time given to other tenants of the physical machine, which
    slows a function regardless of its code.
    """
    return hosts.host_steal_report(read_table(spark, tables, "runs"))


def host_contention_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean user runtime by the number of concurrent calls on the host.

    One row per function, memory size and number of other calls running on the host when a call
    started.
    """
    return hosts.host_contention_profile(read_table(spark, tables, "runs"))


def cpu_mix_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Return each CPU's daily share of runs per platform and region.

    One row per platform, region, day and CPU. A change in the CPU mix can explain runtime changes
    when the code is unchanged.
    """
    return hosts.cpu_mix_by_region(read_table(spark, tables, "runs"))


def approx_infrastructure_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct containers and hosts per platform, daily and overall.

    One row per platform and day, plus a platform total with a null day. Sketches avoid shuffling
    every key, which exact distinct counts would require.
    """
    return hosts.approx_infrastructure_counts(read_table(spark, tables, "runs"))


def concurrency_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return call starts, busy time and peak concurrency per function and minute.

    One row per function and UTC minute with activity. The peak is what counts against a platform's
    concurrency limit.
    """
    return concurrency.concurrency_timeline(read_table(spark, tables, "runs"))


def recycled_infrastructure(spark: SparkSession, tables: str) -> DataFrame:
    """Count the containers and hosts that each experiment reused from another experiment.

    One row per experiment. An experiment that reuses warm containers has fewer cold starts than it
    would in isolation.
    """
    return sharing.recycled_infrastructure(read_table(spark, tables, "runs"))


def shared_infrastructure_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs of experiments that share containers or hosts.

    One row per pair, with its shared container and host counts. These experiments may have
    interfered with each other.
    """
    return sharing.shared_infrastructure_pairs(read_table(spark, tables, "runs"))


def shared_host_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster experiments connected by shared containers or hosts.

    One row per experiment. Only experiments in different clusters are independent measurements.
    """
    return sharing.shared_host_clusters(read_table(spark, tables, "runs"))


def _usage(spark: SparkSession, tables: str, host_field: str = "host") -> DataFrame:
    return call_log.call_usage(
        read_repartitioned(spark, tables, "call_log"), host_field
    )
