"""Parse stored report text into sections, lines and cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import MISSING_SENTINEL
from runsheet.operators.rows import last_per, with_columns_evaluated_once
from runsheet.session import materialise_parquet
from runsheet.sinks.keyed import read_by_key, write_lines
from runsheet.sinks.plain import write_plain
from runsheet.sinks.stores import Store

SECTION_KEYS = ["report_id", "section"]


def parse_report_sections(reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the CSV `lines` of each report section, excluding titles and free-text lines.

    Sections are separated by blank lines and named by their first line. If a name is duplicated,
    for example in two concatenated reports, only the last section with that name is kept.
    """

    def to_section_struct(chunk: Column, position: Column) -> Column:
        name = F.replace(F.substring_index(chunk, "\n", 1), F.lit(":"))
        return F.struct(
            name.alias("section"), position.alias("place"), chunk.alias("text")
        )

    def is_last_occurrence(section: Column, index: Column) -> Column:
        return ~F.get("by_name", index + 1)["section"].eqNullSafe(section["section"])

    chunks = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n\n")
    sections = F.transform(
        F.filter(chunks, lambda chunk: chunk.contains("\n")), to_section_struct
    )
    csv_lines = F.regexp_extract_all("text", F.lit(r"\n([^\n,]*+,[^\n]*+)"), 1)
    return (
        with_columns_evaluated_once(reports, by_name=F.sort_array(sections))
        .select(
            "report_id",
            *passthrough_cols,
            F.inline(F.filter("by_name", is_last_occurrence)),
        )
        .select(
            *SECTION_KEYS,
            *passthrough_cols,
            F.explode(F.array(csv_lines)).alias("lines"),
        )
    )


def parse_section_lines(reports: DataFrame) -> DataFrame:
    """Explode `parse_report_sections` into numbered lines, with the field count in `fields`."""
    return (
        parse_report_sections(reports)
        .select(*SECTION_KEYS, F.posexplode("lines").alias("index", "line"))
        .select(
            *SECTION_KEYS,
            (F.col("index") + 1).alias("line_no"),
            "line",
            F.size(F.split("line", ",")).alias("fields"),
        )
    )


def parse_section_cells(reports: DataFrame) -> DataFrame:
    """Return one row per section cell with its column header, so old reports can be queried.

    The missing-value sentinel becomes null. `whole_line` is false when a line's field count
    differs from its header's, as in the last line of a truncated report.
    """
    sections_df = with_columns_evaluated_once(
        parse_report_sections(reports), headings=F.split(F.get("lines", 0), ",")
    )
    lines_df = sections_df.select(
        *SECTION_KEYS, "headings", F.posexplode("lines").alias("row_no", "line")
    )
    return (
        with_columns_evaluated_once(
            lines_df.filter(F.col("row_no") > 0), cells=F.split("line", ",")
        )
        .select("*", F.posexplode("cells").alias("index", "cell"))
        .select(
            *SECTION_KEYS,
            "row_no",
            (F.col("index") + 1).alias("column_no"),
            F.get("headings", F.col("index")).alias("heading"),
            F.nullif("cell", F.lit(MISSING_SENTINEL)).alias("value"),
            (F.size("cells") == F.size("headings")).alias("whole_line"),
        )
    )


def split_reports(reports: DataFrame, output: str) -> DataFrame:
    """Write the sections of new or changed reports to `output` and return the lines of all reports."""
    store = Store(reports.sparkSession, output)
    pending_df = reports.withColumn("digest", F.xxhash64("body"))
    if store.version:
        latest_df = last_per(store.table("reports"), ["report_id"], ["edition"])
        pending_df = pending_df.join(latest_df, ["report_id", "digest"], "left_anti")
    edition = F.lit(store.version + 1).alias("edition")
    lines_df = materialise_parquet(parse_section_lines(pending_df), "sections")
    with store.folder.next_edition() as staging:
        write_lines(lines_df, staging / "sections", SECTION_KEYS)
        write_plain(
            pending_df.select("report_id", "file_name", "digest", edition),
            staging / "reports",
        )
    return lines_df if store.version == 1 else parse_section_lines(reports)


def read_section(
    spark: SparkSession, output: str, report_id: int, section: str
) -> DataFrame:
    """Read the latest version of a section written by `split_reports`, in line order."""
    store = Store(spark, output)
    versions_df = store.table("reports").filter(F.col("report_id") == report_id)
    latest_edition = versions_df.agg(F.max("edition")).first()[0]
    if latest_edition is None:
        raise KeyError(f"Report {report_id} has not been split into {output}")
    sections_folder = store.folder.edition(latest_edition) / "sections"
    return read_by_key(sections_folder, report_id=report_id, section=section).orderBy(
        "line_no"
    )
