"""Host hardware and resource contention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    CPU_STATES,
    all_not_null,
    cpu_label,
    cpu_ms,
    succeeded,
)
from runsheet.functions.text import null_if_empty
from runsheet.functions.times import utc_date
from runsheet.infrastructure.containers import invocations, filter_container_runs
from runsheet.operators.intervals import boundaries
from runsheet.operators.ordered import ordered_scan
from runsheet.session import materialise

# A theta sketch retains 2 ** 14 hashes: exact up to that many keys, 0.8% standard error beyond.
SKETCH_BITS = 14


def host_steal_report(runs: DataFrame) -> DataFrame:
    """Return each host's CPU steal time (time lost to other tenants of the physical machine)."""
    has_cpu_metrics = all_not_null(*(f"cpu_{state}_delta" for state in CPU_STATES))
    steal_ms = cpu_ms("steal")
    total_cpu_ms = sum(map(cpu_ms, CPU_STATES))
    return (
        runs.filter(succeeded() & (F.col("vm_id") != "") & has_cpu_metrics)
        .groupBy("vm_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("uuid").alias("containers"),
            F.min_by("cpu_type", F.struct(*ARRIVAL_ORDER)).alias("cpu_type"),
            F.avg(steal_ms).alias("avg_steal_ms"),
            F.try_divide(F.sum(steal_ms), F.sum(total_cpu_ms)).alias("steal_share"),
        )
    )


def host_contention_profile(runs: DataFrame) -> DataFrame:
    """Return mean user runtime by the number of other calls active on the host at call start.

    Start and end events are pre-aggregated per host, timestamp and workload. Their running total,
    which includes all events with the same timestamp, is the number of calls active at that time.
    """
    valid_runs = filter_container_runs(runs).filter(
        (F.col("vm_id") != "") & (F.col("start_time") < F.col("end_time"))
    )
    workload_keys = ["function_name", "function_memory"]
    passthrough_columns = ["vm_id", *workload_keys, "user_runtime"]
    is_start = F.col("step") > 0
    event_totals = (
        boundaries(
            invocations(valid_runs, "end_time", *passthrough_columns),
            *passthrough_columns,
        )
        .groupBy("vm_id", "time", *workload_keys)
        .agg(
            F.sum("step").alias("change"),
            F.count_if(is_start).alias("calls"),
            F.count_if(is_start & all_not_null("user_runtime")).alias("timed"),
            F.sum(F.when(is_start, F.col("user_runtime"))).alias("user_runtime"),
        )
    )
    concurrency = ordered_scan(
        materialise(event_totals),
        ["vm_id"],
        ["time"],
        totals={"active": F.col("change")},
    )
    return (
        concurrency.filter(F.col("calls") > 0)
        .groupBy(*workload_keys, (F.col("active") - 1).alias("neighbours"))
        .agg(
            F.sum("calls").alias("calls"),
            F.count_distinct("vm_id").alias("hosts"),
            F.try_divide(F.sum("user_runtime"), F.sum("timed")).alias(
                "avg_user_runtime"
            ),
        )
    )


def cpu_mix_by_region(runs: DataFrame) -> DataFrame:
    """Return each CPU's share of runs per platform, region and day."""
    partition_keys = ["platform", "function_region", "day"]
    share = F.col("runs") / F.sum("runs").over(Window.partitionBy(*partition_keys))
    return (
        runs.filter(succeeded())
        .withColumn("day", utc_date("received_at"))
        .groupBy(*partition_keys, cpu_label().alias("cpu_label"))
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("uuid").alias("containers"),
            F.avg("runtime").alias("avg_runtime"),
        )
        .select(
            *partition_keys,
            "cpu_label",
            "runs",
            "containers",
            share.alias("run_share"),
            "avg_runtime",
        )
    )


def approx_infrastructure_counts(runs: DataFrame) -> DataFrame:
    """Estimate distinct containers and hosts per platform and day. A null day means all days.

    Runs are scanned once to build daily theta sketches, which are merged for the platform totals.
    A sketch depends only on the set of keys, so duplicates and row order do not affect estimates.
    """
    id_columns = {"containers": "uuid", "hosts": "vm_id"}
    daily_sketches = (
        runs.filter(succeeded())
        .groupBy("platform", utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            *(
                F.theta_sketch_agg(null_if_empty(c), SKETCH_BITS).alias(n)
                for n, c in id_columns.items()
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["platform", "day"], ["platform"]], "platform", "day"
    ).agg(
        F.sum("runs").alias("runs"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(n, SKETCH_BITS)).alias(n)
            for n in id_columns
        ),
    )
