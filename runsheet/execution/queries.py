"""Queries that run the example workloads on payloads read from a table directory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.execution import calls, experiments, notebooks, workloads
from runsheet.execution.chains import Workflow
from runsheet.functions.runs import all_not_null, work_size
from runsheet.plans.payloads import payload_list
from runsheet.reports.iterations import write_combined_reports, write_iteration_reports
from runsheet.session import (
    run_concurrently,
    materialise,
    resolve_output_folder,
    materialise_parquet,
)
from runsheet.sources.tables import read_table, read_tables


def run_experiments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run every valid experiment against `modular_sum`, using payloads in list order.

    Returns one row per sheet with its call count, success count and mean runtime. Rerunning with
    the same `output` runs only the missing sheets.
    """
    experiments_df, payloads_df = read_tables(spark, tables, "experiments", "payloads")
    output = resolve_output_folder(spark, output, "experiments")
    return experiments.run_experiments(
        experiments_df,
        payload_list(payloads_df),
        workloads.modular_sum,
        output,
        shuffle=False,
    )


def run_notebook_experiments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Call a function that reports its own metrics and save its records with timings and tags.

    Returns one row per successful call of each single-function experiment. Latency is the measured
    round-trip time minus the runtime reported by the function.
    """
    records_df = notebooks.run_notebook_experiments(
        *read_tables(spark, tables, "experiments", "payloads"),
        workloads.echo_record,
        resolve_output_folder(spark, output, "notebook"),
    )
    attribute_aliases = {
        "lang": "lang",
        "uuid": "uuid",
        "name": "name",
        "inputKey": "input_key",
        "team": "team",
    }
    return records_df.select(
        *notebooks.CALL_KEYS,
        *(
            F.col("attributes")[attribute].alias(column)
            for attribute, column in attribute_aliases.items()
        ),
        "newcontainer",
        "runtime",
        "round_trip_time",
        "latency",
    )


def profile_function_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Count primes for every payload and profile each call.

    Returns one row per payload with wall time, CPU time and the worker that made the call. Payloads
    without a valid `calcs` are marked as failed.
    """
    profiles_df = calls.profile_calls(
        read_table(spark, tables, "payloads"), workloads.count_primes
    )
    return materialise(
        profiles_df.select(
            "payload_id",
            _attribute_as_long("attributes", "result").alias("result"),
            all_not_null("error").alias("failed"),
            "start_time",
            "end_time",
            "runtime",
            "cpu_user_delta",
            "cpu_kernel_delta",
            "uuid",
            "invocations",
            "newcontainer",
        )
    )


def run_function_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Run a chain that skips and repeats stages on every payload, returning one row per call.

    The result traces the stages selected by the transition rule. Payloads without a valid `calcs`
    are filtered out.
    """
    valid_payloads_df = read_table(spark, tables, "payloads").filter(
        work_size("body").isNotNull()
    )
    steps_df = calls.run_chains(valid_payloads_df, workloads.HALVING_CHAIN)
    return materialise(
        steps_df.select(
            "payload_id",
            "step",
            "stage",
            _attribute_as_long("request", "calcs").alias("input"),
            _attribute_as_long("attributes", "result").alias("output"),
            F.col("elapsed_ms").alias("runtime"),
        )
    )


def run_script_on_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Run an external script on every payload and capture its output.

    Returns one row per payload with a non-null body. This lets code in any language be run and
    profiled without instrumentation.
    """
    valid_payloads_df = read_table(spark, tables, "payloads").filter(
        all_not_null("body")
    )
    string_attributes = ["name", "standard_output", "error_output"]
    return materialise(
        calls.profile_calls(valid_payloads_df, workloads.DOUBLING_SCRIPT).select(
            "payload_id",
            _attribute_as_long("attributes", "doubled").alias("doubled"),
            *(F.col("attributes")[name].alias(name) for name in string_attributes),
        )
    )


def _attribute_as_long(map_column: str, name: str) -> Column:
    return F.col(map_column)[name].cast("bigint")
