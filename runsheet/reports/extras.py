"""Reports on the custom attributes that functions add to their run records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.numbers import parse_measurement, divide_rounded, total
from runsheet.functions.runs import all_not_null, succeeded
from runsheet.operators.joins import join_lookup


def custom_attribute_report(runs: DataFrame) -> DataFrame:
    """Profile each function's custom attributes: non-null count, cardinality and numeric stats."""
    successful_runs = runs.filter(succeeded())
    group_keys = ["function_name", "attribute"]
    numeric_value = F.col("number")
    frequency = F.col("count")
    attribute_stats = (
        successful_runs.select(
            "function_name", F.explode("extras").alias("attribute", "value")
        )
        .filter(all_not_null("value"))
        .groupBy(*group_keys, "value")
        .count()
        .withColumn(
            "number", parse_measurement(F.col("value"), 6).cast("decimal(26,6)")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("present"),
            F.count("*").alias("distinct_values"),
            total(F.when(numeric_value.isNotNull(), frequency)).alias("numbers"),
            F.sum(numeric_value * frequency).alias("total"),
            F.min(numeric_value).alias("minimum"),
            F.max(numeric_value).alias("maximum"),
        )
    )
    run_counts = successful_runs.groupBy("function_name").agg(
        F.count("*").alias("runs")
    )
    return (
        join_lookup(attribute_stats, run_counts, ["function_name"])
        .withColumn(
            "average",
            divide_rounded(F.col("total"), F.col("runs"), 2).cast("decimal(24,2)"),
        )
        .drop("runs")
    )


def error_attribute_report(runs: DataFrame) -> DataFrame:
    """Count error messages per experiment, with their share of runs and first and last seen times."""
    attribute_name = F.col("attribute")
    errors = (
        runs.select("*", F.explode("extras").alias("attribute", "message"))
        .filter((attribute_name == "errorMessage") | attribute_name.endswith("Error"))
        .groupBy("experiment_id", "attribute", "message")
        .agg(
            F.count("*").alias("runs"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return join_lookup(
        errors, runs.groupBy("experiment_id").count(), ["experiment_id"]
    ).select(
        "experiment_id",
        "attribute",
        "message",
        "runs",
        (F.col("runs") / F.col("count")).alias("share"),
        "first_seen",
        "last_seen",
    )
