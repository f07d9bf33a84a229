"""Export raw, unaggregated runs in arrival order."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    SHEET_KEYS,
    all_not_null,
    cpu_label,
    latency,
    succeeded,
)
from runsheet.functions.text import csv_cell
from runsheet.operators.joins import join_lookup
from runsheet.operators.ordered import with_row_number
from runsheet.reports.categories import GROUP, by_category, category_columns
from runsheet.session import run_concurrently, materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import read_by_key, write_keyed, write_lines
from runsheet.sinks.plain import write_plain

LISTABLE_CATEGORIES = [
    "cpuType",
    "newcontainer",
    "functionName",
    "containerID",
    "vmID",
    "uuid",
]
VALUE_ORDER = ["number", "value"]


def _export_fields() -> dict[str, Column]:
    return {
        "1_run_id": F.col("run_no"),
        "2_thread_id": F.col("thread_id"),
        "cpuType": cpu_label(),
        "latency": latency(),
        "message": F.col("extras")["message"],
        "newcontainer": F.col("newcontainer"),
        "roundTripTime": F.col("round_trip_time"),
        "runtime": F.col("runtime"),
        "uuid": F.col("uuid"),
    }


def export_raw_results(runs: DataFrame, output: str) -> DataFrame:
    """Publish each sheet's successful runs as unquoted `csv` and as `json` in a new edition.

    Returns each run's CSV line and line number. The header is line 0 of every sheet.
    """
    spark = runs.sparkSession
    fields = _export_fields()
    successful_df = runs.filter(succeeded())
    line = F.concat_ws(",", *map(csv_cell, fields.values())).alias("line")
    unnumbered_df = successful_df.select(*SHEET_KEYS, *ARRIVAL_ORDER, line)
    lines_df = materialise(
        with_row_number(unnumbered_df, SHEET_KEYS, ARRIVAL_ORDER, "line_no")
    )
    headers_df = lines_df.filter(F.col("line_no") == 1).withColumns(
        {"line_no": F.lit(0), "line": F.lit(",".join(fields))}
    )
    with Folder(spark, output).next_edition() as staging:
        run_concurrently(
            spark,
            partial(
                write_lines,
                lines_df.unionByName(headers_df),
                staging / "csv",
                SHEET_KEYS,
            ),
            partial(write_plain, successful_df, staging / "json", "json"),
        )
    return lines_df.select("run_id", "line_no", "line")


def runs_by_group(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return one row per successful run and `category` that its experiment selects for raw output.

    `number` is the sort key for categories whose `value` is ordered numerically.
    """
    raw_categories = F.array_intersect("output_groups", "output_raw_of_group")
    settings_df = experiments.select(
        "experiment_id", raw_categories.alias("shown")
    ).filter(F.size("shown") > 0)
    return (
        join_lookup(runs.filter(succeeded()), settings_df, ["experiment_id"], "inner")
        .transform(by_category, category_columns(*LISTABLE_CATEGORIES), "shown")
        .filter(all_not_null("value"))
        .withColumn(
            "number", F.when(F.col("category") == "newcontainer", F.col("newcontainer"))
        )
        .drop("shown")
    )


def group_positions(categorised_df: DataFrame) -> DataFrame:
    """Number the groups and runs in the output of `runs_by_group`.

    `group_no` numbers the values within a category, and `position` the runs within a value.
    """
    section_keys = [*SHEET_KEYS, "category"]
    group_keys = [*section_keys, *VALUE_ORDER]
    ranked_df = with_row_number(
        categorised_df.select(*group_keys, *ARRIVAL_ORDER),
        group_keys,
        ARRIVAL_ORDER,
        "position",
    )
    values_df = categorised_df.select(*group_keys)
    groups_df = with_row_number(
        values_df.distinct(), section_keys, VALUE_ORDER, "group_no", like=values_df
    )
    return join_lookup(ranked_df, groups_df, group_keys).select(
        "run_id", *GROUP, "group_no", "position"
    )


def write_runs_by_group(
    runs: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Publish the full run records in `group_positions` order and return the positions."""
    categorised_df = runs_by_group(runs, experiments)
    folder = Folder(runs.sparkSession, output)
    with folder.next_edition() as staging:
        write_keyed(
            categorised_df,
            staging / "runs",
            [*SHEET_KEYS, "category"],
            order=[*VALUE_ORDER, *ARRIVAL_ORDER],
        )
    return group_positions(read_by_key(folder.current() / "runs"))
