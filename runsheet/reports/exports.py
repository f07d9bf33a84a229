"""Export stored reports as plain CSV files, one per section, for use in other tools.

Writing one file per section is intended for inspecting selected reports. For bulk storage,
`sections.split_reports` writes any number of reports to a few large files.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import concat_parts
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.reports.sections import SECTION_KEYS, parse_report_sections
from runsheet.sinks.keyed import sanitise_file_name
from runsheet.sinks.stores import Store, keep_all
from runsheet.sources.listing import with_file_contents
from runsheet.task_files import TaskFileSystems, flat_map_rows


def export_reports(
    reports: DataFrame, output: str, report_ids: Sequence[int] | None = None
) -> DataFrame:
    """Write all or selected reports to `<output>/<report>/<section>.csv` and return the manifest.

    Each file contains only its section's CSV lines. The manifest records its `header`, counts of
    `data_rows` and `ragged_rows` (field count differs from the header), size in `bytes` and SHA-256.
    A report counts as exported once all its files are in the manifest, and is never rewritten.
    """
    store = _manifest_store(reports.sparkSession, output)
    selected_reports = (
        reports
        if report_ids is None
        else reports.filter(F.col("report_id").isin(*report_ids))
    )
    sections = parse_report_sections(
        store.unseen(selected_reports, ["report_id"], "files"), "file_name"
    )
    content = F.concat_ws("\n", "lines", F.lit("")).cast("binary")
    report_folder = sanitise_file_name(
        concat_parts(F.col("report_id"), "-", F.col("file_name"))
    )
    root = store.folder.uri.rpartition("/")[0]

    def is_ragged(line: Column) -> Column:
        return _count_commas(line) != F.col("commas")

    header = F.get("lines", 0)
    export_files = with_columns_evaluated_once(
        sections, content=content, commas=_count_commas(header)
    ).select(
        "content",
        concat_parts(
            root, "/", report_folder, "/", sanitise_file_name(F.col("section")), ".csv"
        ).alias("path"),
        *SECTION_KEYS,
        header.alias("header"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("data_rows"),
        F.size(F.filter("lines", is_ragged)).cast("bigint").alias("ragged_rows"),
        F.length("content").cast("bigint").alias("bytes"),
        F.sha2("content", 256).alias("checksum"),
    )
    manifest = flat_map_rows(
        export_files, _write, export_files.drop("content").schema.toDDL()
    )
    store.commit(
        files=manifest.select(*SECTION_KEYS, *manifest.drop(*SECTION_KEYS).columns)
    )
    return store.table("files").join(selected_reports, "report_id", "left_semi")


def load_exported_section(
    spark: SparkSession, output: str, report_id: int, section: str
) -> DataFrame:
    """Read an exported section in file order, as string columns named by its header.

    Short rows are padded with nulls. In long rows, the last column holds the rest of the line.
    """
    manifest = _manifest_store(spark, output).table("files")
    manifest = manifest.filter(
        (F.col("report_id") == report_id) & (F.col("section") == section)
    )
    entry = manifest.first()
    if entry is None:
        raise KeyError(f"{output} has no section {section!r} of report {report_id}")
    column_names = entry["header"].split(",") if entry["header"] else []
    lines = with_file_contents(manifest.select("path")).select(
        F.posexplode(F.split("body", "\n"))
    )
    data_rows = lines.filter(F.col("pos").between(1, entry["data_rows"])).orderBy("pos")
    fields = F.split("col", ",", len(column_names))
    return data_rows.select(
        *(F.get(fields, index).alias(name) for index, name in enumerate(column_names))
    )


def _manifest_store(spark: SparkSession, output: str) -> Store:
    return Store(spark, f"{output}/file-list", files=keep_all)


def _count_commas(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def _write(
    files: TaskFileSystems, content: bytes, path: str, *facts: object
) -> Iterator[tuple]:
    files.write(path, content)
    yield path, *facts
