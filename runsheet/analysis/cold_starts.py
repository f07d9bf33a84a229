"""Cold start overhead analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.runs import cpu_label, is_cold, latency, succeeded
from runsheet.reports.categories import averaged, group_totals

# Aggregation level names, indexed by Spark's grouping id over (cpu_label, newcontainer).
LEVELS = ["cpu_and_start", "cpu", "start", "all"]


def cold_vs_warm(runs: DataFrame) -> DataFrame:
    """Return mean timings per CPU and start type, with subtotals for each and a grand total."""
    keys = ["cpu_label", "newcontainer"]
    totals = group_totals(
        runs.filter(succeeded()).withColumn("cpu_label", cpu_label()),
        keys,
        runtime=F.col("runtime"),
        user_runtime=F.col("user_runtime"),
        latency=latency(),
    ).withColumn("cold_starts", F.when(is_cold(), F.col("uses")).otherwise(0))
    sum_columns = [
        "uses",
        "cold_starts",
        "total_runtime",
        "total_user_runtime",
        "total_latency",
    ]
    # The cube quadruples its input rows, so apply it to pre-aggregated totals, not raw runs.
    cubed = totals.cube(*keys).agg(
        F.get(F.lit(LEVELS), F.grouping_id().cast("int")).alias("level"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return averaged(cubed.select("level", *keys, *sum_columns))
