"""Workflow report queries over a table directory."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_table, read_tables
from runsheet.workflows import executions


def workflow_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the path, total durations and slowest stage of each workflow execution.

    Returns one row per execution. The path shows skipped and repeated stages, and the slowest
    stage is the best candidate for tuning.
    """
    return executions.workflow_end_to_end(read_table(spark, tables_dir, "runs"))


def stage_handoff_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the inputs of each workflow stage and the origin of each value.

    Returns one row per run and input key. Use it to trace a value's lineage when outputs are
    forwarded and renamed between stages.
    """
    return executions.stage_handoff_inputs(
        *read_tables(spark, tables_dir, "runs", "experiments")
    )
