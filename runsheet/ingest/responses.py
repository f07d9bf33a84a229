"""Parse client responses into run records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.records import all_attributes, as_text, as_whole, parse_record
from runsheet.functions.runs import cpu_label, latency
from runsheet.ingest.run_files import attribute, is_readable
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.plans.settings import with_experiment_settings
from runsheet.session import materialise
from runsheet.sinks.stores import Store

OUTCOME_COLUMNS = [
    "call_id",
    "status",
    "lang",
    "uuid",
    "runtime",
    "latency",
    "cpu_type",
    "endpoint",
]


def unwrap_response(client: Column, body: Column) -> Column:
    """Extract the function's output from a response, stripping any text added by the CLI client."""
    status_start = F.instr(body, "}{")
    return (
        F.when((client == "aws_cli") & (status_start > 0), F.left(body, status_start))
        .when(client == "google_cli", F.regexp_extract(body, "(?s)'(.*)'", 1))
        .otherwise(body)
    )


def parse_responses(responses: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each response with its call metadata, `status` and, if 'ok', its parsed fields.

    The experiment's endpoint is used as a fallback for records that have no platform.
    """
    calls = with_columns_evaluated_once(
        responses, record=parse_record(unwrap_response(F.col("client"), F.col("body")))
    )
    is_valid = attribute("version").isNotNull()
    status = (
        F.when(is_valid, "ok").when(is_readable(), "no_version").otherwise("unreadable")
    )
    fields = {
        "lang": as_text(attribute("lang")),
        "uuid": as_text(attribute("uuid")),
        "runtime": as_whole(attribute("runtime")),
        "cpu_type": cpu_label(
            as_text(attribute("cpuType")), as_text(attribute("cpuModel"))
        ),
        "endpoint": F.when(attribute("platform").isNull(), F.col("endpoint")),
        "attributes": all_attributes(F.col("record")),
    }
    return (
        with_experiment_settings(calls, experiments, "endpoint")
        .withColumns(
            {"status": status} | {k: F.when(is_valid, v) for k, v in fields.items()}
        )
        .withColumn("latency", latency())
        .drop("record")
    )


def collect_responses(
    responses: DataFrame, experiments: DataFrame, store_path: str
) -> DataFrame:
    """Append new calls to the store's `runs` and `quarantine` tables and return all outcomes.

    Calls already in the store are skipped, so the job is idempotent.
    """
    store = Store(responses.sparkSession, store_path)
    new_responses = store.unseen(responses, ["call_id"], "runs", "quarantine")
    is_valid = F.col("status") == "ok"
    calls = materialise(
        parse_responses(new_responses, experiments)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .dropDuplicates(["call_id"])
    )
    store.commit(
        runs=calls.filter(is_valid).drop("body"),
        quarantine=calls.filter(~is_valid).select(*responses.columns, "status"),
    )
    return load_outcomes(responses.sparkSession, store_path)


def load_outcomes(spark: SparkSession, store_path: str) -> DataFrame:
    """Load the outcome of each call from a store written by `collect_responses`."""
    store = Store(spark, store_path)
    calls = store.table("runs").unionByName(
        store.table("quarantine"), allowMissingColumns=True
    )
    return calls.select(*OUTCOME_COLUMNS)
