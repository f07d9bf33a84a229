"""End-to-end file-based jobs, each exposed as a `runsheet.cli` command with the same arguments."""

import importlib
import json
import os
import shlex
import sys
import time
from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from runsheet.analysis.cost import Pricing
from runsheet.execution.chains import Workflow, next_in_order
from runsheet.execution.experiments import (
    load_recorded_runs,
    run_experiments,
    run_workflows,
)
from runsheet.execution.scripts import Script
from runsheet.execution.worker import UserFunction
from runsheet.infrastructure.call_log import write_infrastructure_report
from runsheet.ingest.folders import import_folder_tree
from runsheet.ingest.run_table import split_into_experiments, write_run_table
from runsheet.ingest.upserts import merge_result_files, result_store
from runsheet.orders.jobs import transform_order_folder
from runsheet.plans.payloads import inherited_payloads
from runsheet.plans.settings import validate_experiments
from runsheet.reports import documents
from runsheet.reports.buckets import pull_bucket
from runsheet.reports.exports import export_reports
from runsheet.reports.sections import split_reports
from runsheet.session import materialise_parquet
from runsheet.sinks.folders import Folder
from runsheet.sources import files
from runsheet.sources.settings import read_experiment_files, read_workflow_files
from runsheet.sources.tables import empty_table
from runsheet.streaming.landing import ingest_bucket, read_landed_runs


def run(
    spark: SparkSession,
    settings: str,
    output: str,
    *,
    function: Sequence[str] = (),
    script: Sequence[str] = (),
    rule: str | None = None,
    stage_settings: Sequence[str] = (),
    payload_folder: str | None = None,
    override: Sequence[str] = (),
) -> DataFrame:
    """Run the experiment defined in a settings file and write a report for each iteration.

    Specify each `function` and the transition `rule` as module:name. A `script` is a command that
    reads its payload from stdin. Multiple functions or scripts form a workflow, whose later stages
    read their payloads and output-to-input mappings from `stage_settings` (default: `settings`).
    An `override` is key=value, or key[stage]=value for one stage; the value is JSON or plain text.
    """
    stages = [
        *map(_import_function, function),
        *(Script(shlex.split(command)) for command in script),
    ]
    if not stages:
        raise ValueError("Name a function or a script to call")
    if len(stage_settings) not in (0, len(stages) - 1):
        raise ValueError("Name the settings of every stage after the first, or of none")
    if payload_folder:
        override = [f"payloadFolder={Folder(spark, payload_folder).uri}", *override]
    if len(stages) > 1 or rule:
        paths = [settings, *(stage_settings or [settings] * (len(stages) - 1))]
        experiments, *inputs = read_workflow_files(
            spark,
            [
                (path, _parse_overrides(override, i) | {"function": i})
                for i, path in enumerate(paths)
            ],
        )
        stages_by_name = {str(i): stage for i, stage in enumerate(stages)}
        workflow = Workflow(
            stages_by_name, _import_function(rule) if rule else next_in_order
        )
        execute = partial(run_workflows, experiments, *inputs, workflow, output)
    else:
        experiments, payloads = read_experiment_files(
            spark, settings, _parse_overrides(override)
        )
        payload_entries = inherited_payloads(experiments, payloads)
        execute = partial(
            run_experiments, experiments, payload_entries, stages[0], output
        )

    validation_results = validate_experiments(experiments).take(2)
    if len(validation_results) != 1:
        raise ValueError(f"{settings} is not a single experiment file")
    (experiment,) = validation_results
    if experiment.status != "ok":
        raise ValueError(f"The experiment cannot run: {experiment.status}")
    result = execute()

    runs = load_recorded_runs(spark, output)
    lines = documents.iteration_report_lines(runs, experiments)
    documents.write_report_files(lines, f"{output}/reports")
    if experiment.combine:
        lines = documents.combined_report_lines(runs, experiments)
        documents.write_report_files(lines, f"{output}/combined")
    return result


def report(
    spark: SparkSession,
    folders: str,
    settings: str,
    output: str,
    *,
    override: Sequence[str] = (),
) -> None:
    """Write a full report for each folder or bucket of run files, configured by a settings file."""
    experiments, _ = read_experiment_files(spark, settings, _parse_overrides(override))
    run_files = files.read_run_folders(spark, folders, "runner", in_order=True)
    documents.write_report_files(
        documents.folder_report_lines(run_files, experiments), output
    )


def tabulate(
    spark: SparkSession, folders: str, output: str, *, settings: str | None = None
) -> DataFrame:
    """Convert folders of run files into the input tables for the built-in queries on runs.

    Folders whose names differ only in memory setting and iteration are grouped into one experiment.
    """
    run_files = materialise_parquet(
        files.read_run_folders(spark, folders, "runner"), "run-files"
    )
    return write_run_table(
        *split_into_experiments(run_files, _read_experiments(spark, settings)), output
    )


def import_folders(
    spark: SparkSession, root: str, output: str, *, settings: str | None = None
) -> DataFrame:
    """Import each folder under `root` as a table of raw runs."""
    return import_folder_tree(spark, root, _read_experiments(spark, settings), output)


def merge(spark: SparkSession, folders: str, output: str) -> DataFrame:
    """Upsert result folders into a single store, keeping the latest file for each file name."""
    merge_result_files(files.read_run_folders(spark, folders, "runner"), output)
    return result_store(spark, output).table("files").drop("body")


def pull(spark: SparkSession, bucket: str, output: str) -> DataFrame:
    """Copy new results from a bucket and report on all results pulled so far."""
    return pull_bucket(spark, bucket, output)


def land(
    spark: SparkSession, bucket: str, output: str, *, every: float = 0.0
) -> DataFrame:
    """Append a bucket's results to a typed table. To poll, set `every` to a delay in seconds."""
    ingest_bucket(spark, bucket, output)
    while every:
        time.sleep(every)
        ingest_bucket(spark, bucket, output)
    return read_landed_runs(spark, output).drop("attributes")


def split(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Split text reports into sections and consolidate them into a few large files."""
    return split_reports(files.read_reports(spark, reports), output)


def export(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Export each report section as a plain CSV file. `reports` may be a file, folder or glob."""
    return export_reports(files.read_reports(spark, reports), output)


def infrastructure(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    saved_containers: str | None = None,
    saved_hosts: str | None = None,
    price: Decimal = Pricing.dollars_per_gb_second,
    memory_mb: int = Pricing.assumed_memory_mb,
    host_field: str = "host",
) -> DataFrame:
    """Report on the containers, hosts, CPUs and cost in a call log."""
    saved_keys = empty_table(spark, "saved_keys")
    for kind, path in (("container", saved_containers), ("host", saved_hosts)):
        if path:
            saved_keys = saved_keys.unionByName(
                files.read_saved_keys(spark, path, kind)
            )
    return write_infrastructure_report(
        files.read_call_log(spark, log),
        saved_keys,
        output,
        report_time=int(time.time()),
        pricing=Pricing(price, memory_mb),
        host_field=host_field,
    )


def orders(
    spark: SparkSession, folder: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write a transformed copy of each order file. If `strict`, skip files that contain errors."""
    return transform_order_folder(spark, folder, output, strict=strict)


def _read_experiments(spark: SparkSession, settings: str | None) -> DataFrame:
    if settings is None:
        return empty_table(spark, "experiments")
    return read_experiment_files(spark, settings)[0]


def _parse_overrides(assignments: Sequence[str], stage: int = 0) -> dict[str, object]:
    overrides = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        key = key.removesuffix(f"[{stage}]")
        try:
            overrides[key] = json.loads(raw_value)
        except ValueError:
            overrides[key] = raw_value
    return overrides


def _import_function(name: str) -> UserFunction:
    """Import a function given as module:name, also searching the working directory.

    The module is pickled by value so that it ships to executors with each task.
    """
    sys.path.append(os.getcwd())
    module_name, _, function_name = name.partition(":")
    module = importlib.import_module(module_name)
    cloudpickle.register_pickle_by_value(module)
    return getattr(module, function_name)
