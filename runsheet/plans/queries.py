"""Entry points that run experiment planning against a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.plans import coverage, dealing, settings
from runsheet.plans.payloads import payload_list, write_prepared_payloads
from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_table, read_tables


def validate_experiments(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each experiment and count its planned sheets and calls.

    Returns one row per experiment, with defaults applied. Run this first to avoid wasting calls on
    invalid settings, such as more threads than runs.
    """
    return settings.validate_experiments(read_table(spark, tables, "experiments"))


def find_missing_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Find planned calls that failed or have no run record.

    Returns one row per call without a successful run, with its last error. Reports only cover the
    records received, so use this to detect missing ones.
    """
    return coverage.missing_calls(*read_tables(spark, tables, "experiments", "runs"))


def prepare_payloads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return each experiment's payload attributes after resolving inheritance.

    Returns one row per experiment, position and key, with the source that took precedence. This
    shows what a function will receive when list, folder and parent payloads conflict.
    """
    experiments, payloads = read_tables(spark, tables, "experiments", "payloads")
    return write_prepared_payloads(
        experiments, payloads, resolve_output_folder(spark, output, "payloads")
    )


def plan_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Assign payloads to threads and runs in list order, with each workload size as `calcs`.

    Returns one row per experiment, thread and run. Every thread makes the same number of calls, so
    any remaining runs are not planned.
    """
    experiments, payloads = read_tables(spark, tables, "experiments", "payloads")
    plan = dealing.build_ordered_plan(experiments, payload_list(payloads))
    return plan.withColumn("calcs", F.col("payload")["calcs"]).drop("payload")


def shuffle_run_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Assign payloads to threads and runs for experiments that enable `shuffle_payloads`.

    Returns one row per experiment, thread and run. Shuffling prevents payload order from biasing
    the results, and the seed makes the assignment reproducible.
    """
    experiments, payloads = read_tables(spark, tables, "experiments", "payloads")
    plan = dealing.build_shuffled_plan(
        experiments.filter("shuffle_payloads"), payload_list(payloads)
    )
    return plan.drop("payload")
