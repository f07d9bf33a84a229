"""Function concurrency over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.runs import all_not_null, succeeded
from runsheet.functions.times import MINUTE_MS, period_start
from runsheet.operators.intervals import boundaries

# Platforms time out calls after 15 minutes, so a longer duration indicates a clock error.
MAX_CALL_DURATION_MS = 900_000


def concurrency_timeline(runs: DataFrame) -> DataFrame:
    """Return call starts, busy time and peak concurrency per function and UTC minute.

    Runs are split at minute boundaries and their start and end events are aggregated per
    millisecond, so a window partition never exceeds 60,001 rows, regardless of call volume.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    minute = F.col("minute")
    minute_buckets = F.sequence(
        period_start(start, MINUTE_MS), end - 1, F.lit(MINUTE_MS)
    )
    segments = (
        runs.filter(succeeded() & all_not_null("function_name"))
        .filter((end - start).between(1, MAX_CALL_DURATION_MS))
        .withColumn("minute", F.explode(minute_buckets))
        .withColumns(
            {
                "begins": start >= minute,
                "start_time": F.greatest(start - minute, F.lit(0)),
                "end_time": F.least(end - minute, F.lit(MINUTE_MS)),
            }
        )
    )
    keys = ["function_name", "minute"]
    start_count = F.count_if(F.col("begins") & (F.col("step") > 0))
    return (
        boundaries(segments, *keys, "begins")
        .groupBy(*keys, "time")
        .agg(start_count.alias("starts"), F.sum("step").alias("change"))
        .withColumn(
            "active", F.sum("change").over(Window.partitionBy(*keys).orderBy("time"))
        )
        .groupBy(*keys)
        .agg(
            F.sum("starts").alias("starts"),
            F.sum(-F.col("change") * F.col("time")).alias("busy_ms"),
            F.max("active").alias("peak"),
        )
        .withColumn("minute", F.timestamp_millis(minute))
    )
