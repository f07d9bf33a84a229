"""Import saved experiment folders as tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.maps import list_contains, map_of, merge_maps
from runsheet.functions.records import (
    all_attributes,
    as_decimal,
    as_text,
    as_whole,
    string_literal,
)
from runsheet.functions.runs import all_not_null
from runsheet.functions.text import MISSING_SENTINEL
from runsheet.ingest.run_files import (
    FOLDER_KEYS,
    attribute,
    is_json_file,
    is_readable,
    is_top_level,
    with_records,
)
from runsheet.operators.rows import union_arrays_per_group, with_columns_evaluated_once
from runsheet.plans.settings import with_experiment_settings
from runsheet.session import run_concurrently, materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import read_by_key, write_keyed
from runsheet.sinks.plain import read_plain, read_routed, write_plain, write_routed
from runsheet.sources.files import read_run_folders

# Time values in a record are assumed to have at most this many digits before the decimal point.
_TIME_DIGITS = 16


def import_folder_tree(
    spark: SparkSession,
    root: str,
    experiments: DataFrame,
    output: str,
    experiment_id: int = 0,
) -> DataFrame:
    """Import each folder under `root` as a table; see `import_folders`."""
    files = read_run_folders(spark, f"{root}/*", "runner", experiment_id)
    return import_folders(files, experiments, output)


def import_folders(files: DataFrame, experiments: DataFrame, output: str) -> DataFrame:
    """Write each runner folder's runs for `load_imported_table`, replacing the previous import.

    Returns the catalog: each folder's table name, column names, and counts of runs, skipped files
    and missing cells.
    """
    spark = files.sparkSession
    parsed = with_records(
        files.filter(F.col("source") == "runner"), is_json_file() & is_top_level()
    )
    filtered_record = F.map_filter(
        "record", lambda key, _: ~list_contains(key, "ignore_from_all")
    )
    entries = materialise(
        with_experiment_settings(parsed, experiments, "ignore_from_all")
        .withColumn(
            "table_name", F.translate(F.substring_index("folder", "/", -1), "-", "_")
        )
        .select(
            *FOLDER_KEYS,
            "table_name",
            "file_id",
            all_attributes(filtered_record).alias("attributes"),
        )
    )
    runs = entries.filter(all_not_null("attributes"))
    folder = Folder(spark, output)
    with folder.next_edition() as staging_dir:
        run_concurrently(
            spark,
            partial(
                write_keyed,
                runs,
                staging_dir / "runs",
                ["table_name"],
                order=["file_id"],
            ),
            partial(write_plain, _build_catalog(entries), staging_dir / "catalog"),
        )
    return read_plain(folder.current() / "catalog")


def load_imported_table(
    spark: SparkSession, output: str, table_name: str, *, fill_missing: bool = False
) -> DataFrame:
    """Load an imported table, with a string column for every attribute found in any of its runs.

    With `fill_missing`, attributes missing from a run are set to -999999999999 instead of null.
    """
    version_dir = Folder(spark, output).current()
    catalog = read_plain(version_dir / "catalog").filter(
        F.col("table_name") == table_name
    )
    column_names = sorted(
        row[0] for row in catalog.select(F.explode("column_names")).distinct().collect()
    )

    def extract_attribute(name: str) -> Column:
        value = F.when(
            F.map_contains_key("attributes", name), F.col("attributes")[name]
        )
        return value.otherwise(MISSING_SENTINEL if fill_missing else None).alias(name)

    return read_by_key(version_dir / "runs", table_name=table_name).select(
        *map(extract_attribute, column_names)
    )


def load_notebook_experiment(
    spark: SparkSession,
    root: str,
    function_name: str,
    experiment_name: str,
    output: str,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the experiment that a notebook saved under `root`; see `load_tagged_runs`."""
    folder = f"{root}/functions/{function_name}/experiments/{experiment_name}"
    files = read_run_folders(spark, folder, "notebook", relative_to=root)
    tag_map = map_of({name: F.lit(value) for name, value in (tags or {}).items()})
    experiment = spark.range(1).toDF("experiment_id").withColumn("tags", tag_map)
    return load_tagged_runs(files, experiment, output)


def load_tagged_runs(
    files: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Write and return the notebook runs, with their experiment's tags merged into each record.

    Tags override attributes with the same name. All attributes remain available in `attributes`.
    Unreadable files are routed to the 'unreadable' output.
    """
    parsed = with_records(files.filter(F.col("source") == "notebook"))
    tags = F.transform_values("tags", lambda _, value: string_literal(value))
    tagged = with_columns_evaluated_once(
        with_experiment_settings(parsed, experiments, "tags"),
        tagged=F.when(is_readable(), merge_maps("record", tags)),
    ).withColumn("record", F.col("tagged"))
    path_parts = F.split("folder", "/")
    records = tagged.select(
        "file_id",
        *FOLDER_KEYS,
        "file_name",
        F.get(path_parts, 1).alias("function_name"),
        F.get(path_parts, 3).alias("experiment_name"),
        as_text(attribute("lang")).alias("lang"),
        as_text(attribute("functionRegion")).alias("function_region"),
        as_text(attribute("team")).alias("team"),
        *(
            F.bround(ms, 2).cast("decimal(22,2)").alias(name)
            for name, ms in call_times().items()
        ),
        all_attributes(F.col("record")).alias("attributes"),
    )
    folder = Folder(files.sparkSession, output)
    with folder.next_edition() as staging_dir:
        write_routed(
            records,
            staging_dir,
            F.when(all_not_null("attributes"), "runs").otherwise("unreadable"),
        )
    return read_routed(folder.current(), "runs")


def call_times() -> dict[str, Column]:
    """Return expressions for runtime, round-trip time and latency, in ms.

    Threaded callers record the round-trip time; forked callers record the call's start and end.
    """
    runtime, recorded_rtt, start, end = (
        as_decimal(attribute(name), _TIME_DIGITS)
        for name in ("runtime", "roundTripTime", "callStartTime", "callEndTime")
    )
    derived_rtt = (end - start) * 1000
    recorded_latency = recorded_rtt - as_whole(attribute("runtime"))
    return {
        "runtime": runtime,
        "round_trip_time": F.coalesce(recorded_rtt, derived_rtt),
        "latency": F.when(recorded_rtt.isNotNull(), recorded_latency).otherwise(
            derived_rtt - runtime
        ),
    }


def _build_catalog(entries: DataFrame) -> DataFrame:
    table_keys = [*FOLDER_KEYS, "table_name"]
    is_run = all_not_null("attributes")
    counts = {
        "runs": is_run.cast("int"),
        "skipped": (~is_run).cast("int"),
        "cells": F.when(is_run, F.size("attributes")),
    }
    missing_cells = F.col("runs") * F.size("column_names") - F.col("cells")
    return (
        union_arrays_per_group(
            entries, table_keys, {"column_names": F.map_keys("attributes")}, counts
        )
        .filter(F.col("runs") > 0)
        .select(
            *table_keys,
            "runs",
            "skipped",
            "column_names",
            missing_cells.alias("missing_cells"),
        )
    )
