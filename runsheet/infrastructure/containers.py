"""Container lifecycle analysis: invocation order and idle time between invocations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer_divide
from runsheet.functions.runs import all_not_null, latency, succeeded
from runsheet.functions.times import MINUTE_MS
from runsheet.operators.ordered import ordered_scan
from runsheet.operators.rows import first_per_group

INVOCATION_KEYS = ["start_time", "uuid"]


def filter_container_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs that have a container UUID and a start time."""
    return runs.filter(succeeded() & (F.col("uuid") != "") & all_not_null("start_time"))


def invocations(runs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate runs to one row per invocation, keeping `columns` from its first record.

    Expects the output of `filter_container_runs`. A container starts one call at a time, so
    records with the same container and start time are duplicate deliveries of one invocation.
    """
    return first_per_group(
        runs.select(*INVOCATION_KEYS, "run_id", *columns), INVOCATION_KEYS, ["run_id"]
    )


def cold_start_sequence(runs: DataFrame) -> DataFrame:
    """Number each container's invocations and check that only the first reported a cold start."""
    numbered_calls = ordered_scan(
        invocations(filter_container_runs(runs), "end_time", "newcontainer"),
        ["uuid"],
        ["start_time"],
        totals={"use_no": F.lit(1)},
        least={"first_start": F.col("start_time")},
        previous={"previous_end": F.col("end_time")},
        like=filter_container_runs(runs),
    )
    is_first = F.col("use_no") == 1
    return numbered_calls.select(
        "run_id",
        "uuid",
        "use_no",
        "first_start",
        is_first.alias("is_first"),
        (F.col("start_time") - F.col("previous_end")).alias("idle_ms"),
        (F.col("newcontainer") == is_first.cast("int")).alias("flag_agrees"),
    )


def container_idle_gaps(runs: DataFrame) -> DataFrame:
    """Aggregate container reuses and latency by platform and preceding idle time in whole minutes.

    The longest gaps show how long a platform keeps an idle container alive.
    """
    valid_runs = filter_container_runs(runs).filter(
        F.col("start_time") <= F.col("end_time")
    )
    calls = ordered_scan(
        invocations(
            valid_runs.withColumn("latency", latency()),
            "end_time",
            "platform",
            "latency",
        ),
        ["uuid"],
        ["start_time"],
        previous={"previous_end": F.col("end_time")},
        like=valid_runs,
    )
    return (
        calls.filter(all_not_null("previous_end"))
        .withColumn(
            "gap", F.greatest(F.col("start_time") - F.col("previous_end"), F.lit(0))
        )
        .groupBy(
            "platform", integer_divide(F.col("gap"), MINUTE_MS).alias("idle_minutes")
        )
        .agg(
            F.count("*").alias("reuses"),
            F.count_distinct("uuid").alias("containers"),
            F.max("gap").alias("max_gap_ms"),
            F.try_divide(F.sum("latency").cast("double"), F.count("latency")).alias(
                "avg_latency"
            ),
        )
    )
