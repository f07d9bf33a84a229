"""Streaming queries that process all available data in a table directory and return the result.

When rerun with the same `output`, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_table, stream_table
from runsheet.streaming import containers, experiments, landing, orders
from runsheet.streaming.views import MergedView, StatefulView


def stream_land_run_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest run files from a bucket into a typed table with exactly-once semantics.

    Returns one row per ingested run. Ingestion compacts many small files into a table partitioned
    by day that is cheap to query.
    """
    output = resolve_output_folder(spark, output, "landed")
    files = stream_table(
        spark, tables, "run_files", spread_by=["modified_at", "file_id"]
    )
    landing.ingest_run_files(files, output).awaitTermination()
    return landing.read_landed_runs(spark, output).select(
        "file_id",
        "experiment_id",
        "day",
        "lang",
        "uuid",
        "function_name",
        "start_time",
        "runtime",
    )


def stream_order_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Transform incoming order files and maintain running totals per file and priority.

    Returns one row per file and priority. Each order is counted once per file, even if the file's
    lines span multiple micro-batches.
    """
    output = resolve_output_folder(spark, output, "order-stream")
    lines = stream_table(
        spark, tables, "order_csv_lines", spread_by=["file_name", "line_no"]
    )
    orders.stream_order_files(lines, output).awaitTermination()
    return orders.read_running_totals(spark, output)


def stream_first_container_use(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate runs, keeping the first for each container in each sheet.

    Returns one row per sheet and container, with the number of runs dropped. A late-arriving run
    can still replace the current first run.
    """
    return _refresh_and_read_view(
        containers.first_container_use(), spark, tables, output
    )


def stream_container_registry(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a registry of all containers with their first and last use.

    Returns one row per container, with its use count, cold starts and host, and whether it served
    multiple experiments.
    """
    return _refresh_and_read_view(
        containers.container_registry(), spark, tables, output
    )


def stream_container_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each container's runs using a five-minute inactivity gap.

    Returns one row per container and session. A late-arriving run may merge two sessions.
    """
    return _refresh_and_read_view(
        containers.container_sessions(), spark, tables, output
    )


def stream_category_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each experiment's grouped report.

    Returns one row per experiment, category and value, so a long-running experiment can be
    evaluated before it ends.
    """
    view = experiments.category_report(read_table(spark, tables, "experiments"))
    return _refresh_and_read_view(view, spark, tables, output)


def stream_experiment_progress(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the progress of each sheet.

    Returns one row per sheet, comparing its finished and failed run counts with the number
    expected from the experiment settings.
    """
    view = experiments.experiment_progress(read_table(spark, tables, "experiments"))
    return _refresh_and_read_view(view, spark, tables, output)


def stream_hourly_function_health(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate hourly calls, cold starts and latency per function; late data updates past hours.

    Returns one row per function and UTC hour of execution, with the number of records that arrived
    more than ten minutes late.
    """
    return _refresh_and_read_view(
        experiments.hourly_function_health(), spark, tables, output
    )


def stream_workflow_completion(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the completion status and missing stages of each workflow execution.

    Returns one row per execution. Stages are recorded separately and can arrive out of order, so
    only this view reveals a stalled execution.
    """
    view = experiments.workflow_completion(read_table(spark, tables, "experiments"))
    return _refresh_and_read_view(view, spark, tables, output)


def _refresh_and_read_view(
    view: MergedView | StatefulView,
    spark: SparkSession,
    tables: str,
    output: str | None,
) -> DataFrame:
    output = resolve_output_folder(spark, output, "view")
    view.start(stream_table(spark, tables, "runs"), output).awaitTermination()
    return view.read(spark, output)
