"""Entry points that build experiment reports from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.reports import (
    buckets,
    exports,
    extras,
    folders,
    iterations,
    overlap,
    raw,
    sections,
)
from runsheet.session import resolve_output_folder
from runsheet.sources.tables import read_repartitioned, read_table


def iteration_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report for each sheet and return its category sections.

    One row per sheet, category and value, aggregated over the runs that pass the experiment's
    filters. This is the main summary of an experiment.
    """
    return iterations.write_iteration_reports(
        _read_full_runs(spark, tables),
        _read_experiments(spark, tables),
        resolve_output_folder(spark, output, "iterations"),
    )


def combined_iteration_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a combined report of the post-warm-up iterations and return its category sections.

    One row per pool, category and value. Pooling gives larger samples. Hosts are grouped per
    iteration because runs from different iterations never overlap.
    """
    return iterations.write_combined_reports(
        _read_full_runs(spark, tables),
        _read_experiments(spark, tables),
        resolve_output_folder(spark, output, "combined"),
    )


def compile_folder_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a report for each folder of run files and return its sums and averages.

    One row per folder, group and numeric attribute. Use this to report on saved runs with new
    settings, without invoking the function again.
    """
    return folders.write_folder_reports(
        _files(spark, tables),
        _read_experiments(spark, tables),
        resolve_output_folder(spark, output, "folders"),
    )


def category_value_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Collect the values of the listed attributes for each folder and group.

    One row per folder, group and attribute. Use this for attributes that cannot be averaged, such
    as the CPU types of cold starts.
    """
    return folders.category_value_lists(
        _files(spark, tables), _read_experiments(spark, tables)
    )


def listed_category_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the values of `category_value_lists` in long format, with a run count for each.

    One row per folder, group, attribute and value, so row size stays bounded for high-cardinality
    attributes such as IDs.
    """
    return folders.count_listed_values(
        _files(spark, tables), _read_experiments(spark, tables)
    )


def pull_bucket_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Copy new bucket objects, write a report for each bucket and return its sections.

    One row per bucket, category and value. Asynchronous calls return nothing to their caller, so
    their records have to be fetched.
    """
    return buckets.pull_and_report(
        _files(spark, tables), resolve_output_folder(spark, output, "buckets")
    )


def split_report_sections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each section of the stored reports as CSV and return the lines.

    One row per report, section and CSV line. A report contains several tables, so tools that
    expect a single table cannot load it directly.
    """
    reports = read_repartitioned(spark, tables, "reports")
    return sections.split_reports(
        reports, resolve_output_folder(spark, output, "sections")
    )


def export_report_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export each section of the stored reports as a plain CSV file and return a file manifest.

    One row per file, with its header, shape, size and checksum. The files open directly in a
    spreadsheet or any CSV reader.
    """
    reports = read_repartitioned(spark, tables, "reports")
    return exports.export_reports(
        reports, resolve_output_folder(spark, output, "tables")
    )


def report_section_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the stored reports into cells, each with its section and column header.

    One row per cell. Use this to query the metrics of earlier sessions when only their reports
    were retained.
    """
    return sections.parse_section_cells(read_repartitioned(spark, tables, "reports"))


def export_raw_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each sheet's runs as CSV and JSON and return the CSV lines.

    One row per successful run, numbered within its sheet in arrival order. The lines need no
    quoting, so even basic CSV parsers can read them.
    """
    output = resolve_output_folder(spark, output, "export")
    return raw.export_raw_results(_read_full_runs(spark, tables), output)


def raw_runs_by_group(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the runs of the groups configured for raw output and return their positions.

    One row per run and category. Use this to drill down from an unexpected average to the
    underlying runs.
    """
    return raw.write_runs_by_group(
        _read_runs(spark, tables),
        _read_experiments(spark, tables),
        resolve_output_folder(spark, output, "groups"),
    )


def runtime_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's time overlap with its peer group in the same sheet.

    One row per timed run. A run that overlaps n others for its whole duration scores n. This shows
    whether calls that were submitted together actually ran concurrently.
    """
    return overlap.runtime_overlap(
        _read_runs(spark, tables), _read_experiments(spark, tables)
    )


def runtime_overlap_all_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's time overlap with all other runs.

    One row per timed run. This shows the total concurrent load during a run, including load from
    other experiments.
    """
    return overlap.runtime_overlap_all_runs(_read_runs(spark, tables))


def custom_attribute_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise every custom attribute that a function adds to its records.

    One row per function and attribute, with statistics over the numeric values. Attributes do not
    need to be declared in advance.
    """
    return extras.custom_attribute_report(_read_runs(spark, tables))


def error_attribute_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the errors and error rates of each experiment.

    One row per experiment, error attribute and message, with when it was first and last seen. A
    high error rate means the other reports may be unreliable.
    """
    return extras.error_attribute_report(_read_runs(spark, tables))


def _read_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "runs")


def _read_full_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Read runs for jobs that write every column, co-locating adjacent runs (usually one sheet's)."""
    return read_repartitioned(spark, tables, "runs", F.shiftright("run_id", 8))


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "run_files")


def _read_experiments(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "experiments")
