"""Reports fully recomputed from folders of JSON run files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.amounts import amounts_in, average, rounded_sum
from runsheet.functions.maps import list_contains
from runsheet.functions.records import is_nested, scalar_attributes
from runsheet.functions.runs import all_not_null
from runsheet.ingest.run_files import (
    FOLDER_KEYS,
    is_json_file,
    is_readable,
    is_top_level,
    with_records,
)
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.plans.settings import with_experiment_settings
from runsheet.reports import layouts
from runsheet.reports.categories import GROUP
from runsheet.reports.groups import group_counts, group_items, group_totals
from runsheet.reports.screening import SCREENING, is_invalidated, with_verdicts
from runsheet.session import run_concurrently, materialise, materialise_parquet
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import write_keyed, write_lines
from runsheet.sinks.plain import write_plain
from runsheet.sources.files import read_run_folders

LOCAL_SOURCES = ["runner", "notebook"]


def parse_folder_records(files: DataFrame) -> DataFrame:
    """Parse each folder's top-level JSON files into `record`, which is null for unreadable files."""
    json_files = files.filter(is_json_file() & is_top_level())
    return with_records(json_files).select(
        *FOLDER_KEYS, "file_id", "modified_at", "record"
    )


def compile_folder_reports(
    spark: SparkSession,
    folder: str,
    experiments: DataFrame,
    output: str,
    experiment_id: int = 0,
) -> DataFrame:
    """Report on the run files in `folder`, which may be a glob; see `write_folder_reports`."""
    files = read_run_folders(spark, folder, "runner", experiment_id, in_order=True)
    return write_folder_reports(files, experiments, output)


def write_folder_reports(
    files: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Publish each folder's `raw` runs, `categories` and file `counts` as CSV, in a new version.

    Returns the category report: the sum or average per group and numeric attribute, over valid runs.
    """
    spark = files.sparkSession
    parsed_files = parse_folder_records(
        files.filter(F.col("source").isin(LOCAL_SOURCES))
    )
    records = materialise_parquet(
        _with_screening_columns(parsed_files, experiments), "records"
    )
    counts = records.groupBy(*FOLDER_KEYS).agg(
        F.count_if("readable").alias("runs"),
        F.count_if(~F.col("readable")).alias("unreadable"),
    )
    runs = records.filter("readable")
    raw_runs = runs.withColumn("attributes", F.map_concat("attributes", "nested"))
    folder_layouts = materialise_parquet(
        layouts.with_columns(
            layouts.report_layouts(raw_runs, experiments, FOLDER_KEYS)
        ),
        "layouts",
    )
    report = materialise_parquet(
        _aggregate_categories(runs, folder_layouts), "categories"
    )
    write_csv = partial(
        write_keyed, keys=[*FOLDER_KEYS, *GROUP, "attribute"], file_format="csv"
    )
    with Folder(spark, output).next_edition() as staging_folder:
        run_concurrently(
            spark,
            partial(
                write_lines,
                _format_raw_lines(raw_runs, folder_layouts),
                staging_folder / "raw",
                FOLDER_KEYS,
                "file_id",
            ),
            partial(write_csv, report, staging_folder / "categories"),
            partial(write_plain, counts, staging_folder / "counts", "csv"),
        )
    return report


def count_listed_values(files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Count the `runs` for each distinct value (`item`) of each listed attribute, per group."""
    value_counts = group_items(
        _prepare_runs_for_listing(files, experiments), FOLDER_KEYS
    )
    return value_counts.withColumnRenamed("text", "item")


def category_value_lists(files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Collect the distinct values of each listed attribute, per folder and group.

    Values are deduplicated before they are collected, but each list must still fit in one row. For
    an attribute with millions of values in a group, use `count_listed_values` instead.
    """
    runs = _prepare_runs_for_listing(files, experiments)
    value_lists = (
        group_items(runs, FOLDER_KEYS)
        .groupBy(*FOLDER_KEYS, *GROUP, "attribute")
        .agg(F.sort_array(F.collect_list("text")).alias("value_list"))
    )
    return join_lookup(
        value_lists, group_counts(runs, FOLDER_KEYS), [*FOLDER_KEYS, "category"]
    )


def _prepare_runs_for_listing(files: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return all runs with their layout, keeping only the grouping and listed attributes."""
    records_with_settings = with_columns_evaluated_once(
        layouts.with_settings(
            parse_folder_records(files).filter(is_readable()), experiments
        ),
        wanted=F.concat("categories", "listed", F.lit([*layouts.STAND_INS.values()])),
    )
    selected_attributes = F.map_filter(
        "record", lambda name, _: list_contains(name, "wanted")
    )
    runs = materialise(
        records_with_settings.select(
            *FOLDER_KEYS,
            "file_id",
            scalar_attributes(selected_attributes).alias("attributes"),
        )
    )
    folder_layouts = layouts.report_layouts(
        runs.withColumn("amounts", F.create_map()), experiments, FOLDER_KEYS
    )
    folder_layouts = materialise(
        layouts.with_columns(layouts.without_stand_ins(folder_layouts))
    )
    return layouts.with_layouts(runs, folder_layouts, FOLDER_KEYS, "file_id")


def _with_screening_columns(
    parsed_files: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Split each record into scalar and `nested` values, and add the columns used to filter runs."""
    records_with_settings = with_experiment_settings(
        parsed_files, experiments, *SCREENING
    )
    return with_columns_evaluated_once(
        records_with_settings, attributes=scalar_attributes(F.col("record"))
    ).select(
        *FOLDER_KEYS,
        "file_id",
        is_readable().alias("readable"),
        F.col("attributes")["uuid"].alias("uuid"),
        is_invalidated("attributes").alias("invalidated"),
        "remove_duplicate_containers",
        "attributes",
        amounts_in("attributes").alias("amounts"),
        F.map_filter(
            "record", lambda _, value: value.isNull() | is_nested(value)
        ).alias("nested"),
    )


def _aggregate_categories(runs: DataFrame, folder_layouts: DataFrame) -> DataFrame:
    valid_runs = with_verdicts(runs, FOLDER_KEYS, ["file_id"]).filter("kept")
    totals = group_totals(
        layouts.with_layouts(valid_runs, folder_layouts, FOLDER_KEYS, "file_id"),
        FOLDER_KEYS,
    )
    attribute = F.get("figures", F.col("first") + F.col("place"))
    total = F.col("total")
    is_sum = list_contains(attribute, "summed")
    is_ignored = list_contains(attribute, F.col("ignore_by_group")[F.col("category")])
    amount = F.when(is_sum, rounded_sum(total)).otherwise(average(total, F.col("uses")))
    return (
        join_lookup(
            totals,
            folder_layouts.select(*FOLDER_KEYS, "figures", "summed", "ignore_by_group"),
            FOLDER_KEYS,
        )
        .select("*", F.posexplode("totals").alias("place", "total"))
        .filter(all_not_null("total") & ~is_ignored)
        .select(
            *FOLDER_KEYS,
            *GROUP,
            attribute.alias("attribute"),
            F.when(is_sum, "sum").otherwise("avg").alias("measure"),
            "uses",
            amount.cast("decimal(38,6)").alias("amount"),
        )
    )


def _format_raw_lines(runs: DataFrame, folder_layouts: DataFrame) -> DataFrame:
    """Format each folder's runs as CSV lines, plus a header line with a null `file_id`."""
    csv_layouts = folder_layouts.withColumn(
        "columns", F.array_except("names", "ignored")
    )
    headers = csv_layouts.select(
        *FOLDER_KEYS, layouts.csv_header("columns").alias("line")
    )
    data_rows = layouts.with_layouts(runs, csv_layouts, FOLDER_KEYS, "file_id").select(
        *FOLDER_KEYS, "file_id", layouts.csv_row("columns").alias("line")
    )
    return data_rows.unionByName(headers, allowMissingColumns=True)
