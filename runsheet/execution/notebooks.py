"""Ad hoc notebook experiments for functions that return their own run record.

These experiments have no memory settings, iterations or reports. They call the function, save the
records and return them as a DataFrame.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.execution.calls import profile_calls, get_task_count
from runsheet.execution.worker import UserFunction, as_attributes
from runsheet.functions.maps import map_of, merge_maps, without_nulls
from runsheet.functions.numbers import plain_decimal, total
from runsheet.functions.runs import all_not_null, latency
from runsheet.plans import settings
from runsheet.plans.dealing import build_ordered_plan
from runsheet.plans.payloads import inherited_payloads
from runsheet.session import run_concurrently, materialise_parquet
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import read_by_key, write_keyed
from runsheet.sinks.plain import write_plain
from runsheet.sinks.stores import Store
from runsheet.sources.files import read_payload_folder
from runsheet.sources.tables import SCHEMAS, conform_to_schema

NAME_COLUMNS = ["function_name", "experiment_name"]
CALL_KEYS = ["experiment_id", "thread_id", "run_no"]


def run_notebook_experiment(
    spark: SparkSession,
    function: UserFunction,
    output: str,
    name: str,
    *,
    threads: int = 1,
    runs: int = 1,
    payloads: Sequence[Mapping] = ({},),
    payload_folder: str | None = None,
    tags: Mapping[str, object] | None = None,
    function_name: str | None = None,
) -> DataFrame:
    """Make `runs` calls, split evenly across `threads`. See `run_notebook_experiments`."""
    resolved_name = function_name or getattr(
        function, "__name__", type(function).__name__
    )
    experiment_df = spark.createDataFrame(
        [(0, name, [resolved_name], threads, runs, as_attributes(tags or {}))],
        """experiment_id bigint, name string, function_names array<string>, threads int,
        total_runs int, tags map<string,string>""",
    )
    payload_rows = [
        (payload_id, 0, "list", as_attributes(body))
        for payload_id, body in enumerate(payloads)
    ]
    payloads_df = spark.createDataFrame(payload_rows, SCHEMAS["payloads"])
    if payload_folder:
        payloads_df = payloads_df.unionByName(
            read_payload_folder(spark, payload_folder)
        )
    return run_notebook_experiments(
        conform_to_schema(experiment_df, "experiments"), payloads_df, function, output
    )


def run_notebook_experiments(
    experiments: DataFrame, payloads: DataFrame, function: UserFunction, output: str
) -> DataFrame:
    """Run each single-function experiment once and return one row per successful call.

    `attributes` merges the caller's metrics, the function's output and the experiment's tags, in
    increasing order of precedence. `runtime` and `newcontainer` come from the function's output.

    Writes a new edition of `output` containing `records` (JSON, read by `load_saved_records`),
    `failed` calls with their errors, and `rejected` experiments.
    """
    spark = experiments.sparkSession
    single_function_df = experiments.filter(F.size("function_names") == 1).withColumn(
        "iterations", F.lit(1)
    )
    runnable_df = settings.with_defaults(single_function_df).filter(
        settings.has_valid_thread_count()
    )
    num_tasks = get_task_count(
        spark, runnable_df.agg(total(settings.calls_per_sheet())).first()[0]
    )
    plan_df = build_ordered_plan(
        single_function_df, inherited_payloads(single_function_df, payloads)
    )
    name_exprs = [
        F.col("function_names")[0].alias(NAME_COLUMNS[0]),
        F.col("name").alias(NAME_COLUMNS[1]),
    ]
    profiles_df = profile_calls(plan_df, function, "payload", num_tasks, CALL_KEYS)
    calls_df = materialise_parquet(
        profiles_df.select(*CALL_KEYS, "payload", "attributes", "error", "elapsed_ms"),
        "calls",
    )
    has_error = all_not_null("error")
    successful_df = settings.with_experiment_settings(
        calls_df.filter(~has_error), single_function_df, *name_exprs, "tags"
    )
    records_df = materialise_parquet(_calls_to_records(successful_df), "records")
    with Folder(spark, output).next_edition() as staging_dir:
        run_concurrently(
            spark,
            partial(
                write_keyed,
                records_df,
                staging_dir / "records",
                NAME_COLUMNS,
                order=CALL_KEYS,
                file_format="json",
            ),
            partial(
                write_plain,
                _index(records_df, Store(spark, output)),
                staging_dir / "index",
            ),
            partial(
                write_plain,
                calls_df.filter(has_error).drop("attributes"),
                staging_dir / "failed",
            ),
            partial(
                write_plain,
                settings.get_invalid_experiments(single_function_df),
                staging_dir / "rejected",
            ),
        )
    return records_df


def load_saved_records(
    spark: SparkSession, output: str, function_name: str, name: str
) -> DataFrame:
    """Load the records from the latest run of experiment `name` for the given function."""
    store = Store(spark, output)
    key_values = dict(zip(NAME_COLUMNS, (function_name, name)))
    index_df = store.table("index").filter(
        F.array(*NAME_COLUMNS) == F.lit([function_name, name])
    )
    latest_edition = index_df.agg(F.max("edition")).first()[0]
    if latest_edition is None:
        raise KeyError(f"{output} has no records of {name} on {function_name}")
    return read_by_key(store.folder.edition(latest_edition) / "records", **key_values)


def _calls_to_records(calls_df: DataFrame) -> DataFrame:
    reported_columns = {
        name: plain_decimal(F.col("attributes")[name]).try_cast(data_type)
        for name, data_type in (("newcontainer", "int"), ("runtime", "bigint"))
    }
    timed_df = calls_df.withColumns(
        reported_columns
        | {"round_trip_time": F.col("elapsed_ms").cast("decimal(22,2)")}
    )
    caller_attributes = {
        "threadID": F.col("thread_id"),
        "runID": F.col("run_no"),
        "payload": F.to_json("payload"),
        "roundTripTime": F.col("round_trip_time"),
        "latency": latency(),
    }
    attributes = merge_maps(
        without_nulls(map_of(caller_attributes)), "attributes", "tags"
    ).alias("attributes")
    return timed_df.select(
        *NAME_COLUMNS,
        *CALL_KEYS,
        *reported_columns,
        "round_trip_time",
        latency().alias("latency"),
        attributes,
    )


def _index(records_df: DataFrame, store: Store) -> DataFrame:
    return records_df.select(
        *NAME_COLUMNS, F.lit(store.version + 1).alias("edition")
    ).distinct()
