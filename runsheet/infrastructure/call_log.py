"""Container, host, CPU and cost reports from the shell client's call log.

The log is pre-aggregated once into a *usage* table with one row per experiment, container, host
and CPU. Every report is an aggregation of that table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from runsheet.analysis.cost import Pricing
from runsheet.functions.numbers import INTEGER_PATTERN, divide_rounded
from runsheet.functions.runs import all_not_null
from runsheet.functions.text import matches
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import first_per_group, with_columns_evaluated_once
from runsheet.session import run_concurrently, materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import write_plain

LINE_SCHEMA = StructType(
    [
        StructField("uuid", StringType()),
        StructField("elapsed", LongType()),
        StructField("server", LongType()),
        StructField("latency", LongType()),
        StructField("boot", LongType()),
        StructField("new", LongType()),
        StructField("cpu", StringType()),
        StructField("host", StringType()),
    ]
)
TIME_COLUMNS = ["elapsed", "server", "latency"]
# Maps each kind of saved key to the log field it is matched against.
KEY_FIELDS = {"container": "uuid", "host": "host"}


def parse_calls(log: DataFrame) -> DataFrame:
    """Parse each line into the `LINE_SCHEMA` columns and flag valid lines with `is_call`."""
    line_pattern = ",".join(
        INTEGER_PATTERN if field.dataType == LongType() else "[^,]*+"
        for field in LINE_SCHEMA
    )
    unquoted = F.replace("line", F.lit('"'))
    split = with_columns_evaluated_once(
        log, fields=F.when(matches(unquoted, line_pattern), F.split(unquoted, ","))
    )
    typed_columns = {
        f.name: F.get("fields", i).try_cast(f.dataType)
        for i, f in enumerate(LINE_SCHEMA)
    }
    parsed = with_columns_evaluated_once(split, **typed_columns).drop("fields")
    return parsed.withColumn("is_call", all_not_null(*LINE_SCHEMA.names))


def call_usage(log: DataFrame, host_field: str = "host") -> DataFrame:
    """Aggregate call counts and total times per experiment, container, host and CPU.

    Each group also keeps the line ID and boot time of its first call. For platforms that do not
    expose host names, `host_field="boot"` identifies hosts by boot time.
    """
    return (
        parse_calls(log)
        .filter("is_call")
        .groupBy(
            "experiment_id",
            "uuid",
            F.col(host_field).cast("string").alias("host"),
            "cpu",
        )
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("boot", "line_id").alias("boot"),
            F.count("*").alias("uses"),
            *(F.sum(name).alias(name) for name in [*TIME_COLUMNS, "new"]),
        )
    )


def container_report(usage: DataFrame) -> DataFrame:
    """Return each container's load and timings, with the host and CPU of its first call."""
    containers = _with_deviation(_aggregate_usage(usage, "uuid"))
    return containers.select(
        "experiment_id", "uuid", "host", "cpu", "uses", *_time_columns(), "deviation_sq"
    )


def host_report(usage: DataFrame, report_time: int) -> DataFrame:
    """Return each host's load and timings, and its uptime as of `report_time` (epoch seconds)."""
    keys = ["experiment_id", "host"]
    container_counts = (
        _aggregate_usage(usage, "uuid")
        .groupBy(*keys)
        .agg(F.count("*").alias("containers"))
    )
    hosts = _with_deviation(_aggregate_usage(usage, "host")).join(
        container_counts, keys, "left"
    )
    return hosts.select(
        *keys,
        "cpu",
        F.try_subtract(F.lit(report_time), "boot").alias("uptime"),
        "uses",
        F.coalesce("containers", F.lit(0)).alias("containers"),
        *_time_columns(),
        "deviation_sq",
    )


def cpu_type_report(usage: DataFrame) -> DataFrame:
    """Return call counts and timings per CPU type.

    Spaces in CPU names are normalised to underscores because some clients log them that way.
    """
    return (
        usage.groupBy("experiment_id", F.translate("cpu", " ", "_").alias("cpu"))
        .agg(*_usage_sums().values())
        .select("experiment_id", "cpu", "uses", *_time_columns())
    )


def tenancy_profile(usage: DataFrame) -> DataFrame:
    """Aggregate host timings by CPU type and tenancy (the number of calls a host served)."""
    keys = ["experiment_id", "cpu", "tenancy"]
    return (
        _aggregate_usage(usage, "host")
        .withColumn("tenancy", F.col("uses"))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"), *_usage_sums().values())
        .withColumn("label", F.concat_ws("-", "cpu", F.col("tenancy").cast("string")))
        .select(*keys, "label", "occurrences", *_time_columns())
    )


def key_reuse(usage: DataFrame, saved_keys: DataFrame) -> DataFrame:
    """Count calls per container and host key, flagging keys saved by the previous session."""
    join_keys = ["experiment_id", "kind", "key"]
    previous_keys = saved_keys.withColumn(
        "key", F.replace("saved_key", F.lit('"'))
    ).select(*join_keys)
    return (
        _unpivot_keys(usage)
        .groupBy(*join_keys)
        .agg(F.sum("uses").alias("uses"))
        .join(
            previous_keys.distinct().withColumn("recycled", F.lit(True)),
            join_keys,
            "left",
        )
        .fillna({"recycled": False})
    )


def infrastructure_summary(
    usage: DataFrame, saved_keys: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Summarise infrastructure usage and reuse, mean timings, load and cost per experiment.

    `container_spread` and `host_spread` are the variances of the calls per container and per host.
    """
    kind_aggs = []
    for kind in KEY_FIELDS:
        is_kind = F.col("kind") == kind
        variance = divide_rounded(
            F.sum(F.when(is_kind, F.col("deviation_sq"))), F.count_if(is_kind), 3
        )
        kind_aggs += [
            F.count_if(is_kind).alias(f"{kind}s"),
            F.count_if(is_kind & F.col("recycled")).alias(f"recycled_{kind}s"),
            F.max(F.when(is_kind, F.col("mean_uses"))).alias(f"runs_per_{kind}"),
            variance.cast("decimal(28,3)").alias(f"{kind}_spread"),
        ]
    key_stats = _with_deviation(key_reuse(usage, saved_keys), "kind")
    billed_mb_ms = F.col("server").cast("decimal(19,0)") * pricing.assumed_memory_mb
    return (
        usage.groupBy("experiment_id")
        .agg(*_usage_sums().values())
        .join(key_stats.groupBy("experiment_id").agg(*kind_aggs), "experiment_id")
        .select(
            "experiment_id",
            F.col("uses").alias("calls"),
            "containers",
            F.col("new").alias("new_containers"),
            "recycled_containers",
            "hosts",
            "recycled_hosts",
            *_mean_times(),
            "runs_per_container",
            "container_spread",
            "runs_per_host",
            "host_spread",
            pricing.cost(billed_mb_ms, 4).cast("decimal(20,4)").alias("total_cost"),
        )
    )


def write_infrastructure_report(
    log: DataFrame,
    saved_keys: DataFrame,
    output: str,
    *,
    report_time: int,
    pricing: Pricing = Pricing(),
    host_field: str = "host",
) -> DataFrame:
    """Write all report sections as CSV, replacing the previous version, and return the summary.

    Also writes the rejected log lines and `saved_keys.parquet`, which is the `saved_keys` input
    for the next session.
    """
    spark = log.sparkSession
    usage = materialise(call_usage(log, host_field))
    summary = materialise(infrastructure_summary(usage, saved_keys, pricing))
    sections = {
        "containers": container_report(usage),
        "hosts": host_report(usage, report_time),
        "cpus": cpu_type_report(usage),
        "tenancy": tenancy_profile(usage),
        "summary": summary,
        "rejected_lines": parse_calls(log)
        .filter(~F.col("is_call"))
        .select(*log.columns),
    }
    quoted_key = F.concat(F.lit('"'), "key", F.lit('"')).alias("saved_key")
    session_keys = (
        _unpivot_keys(usage).select("experiment_id", "kind", quoted_key).distinct()
    )
    with Folder(spark, output).next_edition() as staging_dir:
        run_concurrently(
            spark,
            partial(write_plain, session_keys, staging_dir / "saved_keys.parquet"),
            *(
                partial(write_plain, df, staging_dir / name, "csv")
                for name, df in sections.items()
            ),
        )
    return summary


def _usage_sums() -> dict[str, Column]:
    return {name: F.sum(name).alias(name) for name in ["uses", *TIME_COLUMNS, "new"]}


def _aggregate_usage(usage: DataFrame, group_key: str) -> DataFrame:
    return first_per_group(
        usage, ["experiment_id", group_key], ["line_id"], **_usage_sums()
    )


def _unpivot_keys(usage: DataFrame) -> DataFrame:
    key_columns = [F.col(field).alias(kind) for kind, field in KEY_FIELDS.items()]
    return usage.unpivot(["experiment_id", "uses"], key_columns, "kind", "key")


def _with_deviation(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Add `mean_uses` per experiment and `extra_keys`, and each row's squared deviation from it."""
    keys = ["experiment_id", *extra_keys]
    mean = divide_rounded(F.sum("uses"), F.count("*"), 3).cast("decimal(20,3)")
    deviation = (F.col("uses") - F.col("mean_uses")).cast("decimal(16,3)")
    return join_lookup(
        df, df.groupBy(*keys).agg(mean.alias("mean_uses")), keys
    ).withColumn("deviation_sq", (deviation * deviation).cast("decimal(32,6)"))


def _mean_times() -> list[Column]:
    return [
        divide_rounded(F.col(t), F.col("uses"), 0).cast("bigint").alias(f"avg_{t}")
        for t in TIME_COLUMNS
    ]


def _time_columns() -> list[Column]:
    return [F.col("elapsed").alias("total_time"), *_mean_times()]
