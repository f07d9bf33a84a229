"""Readers that load raw function and client output files into the input table schemas.

All files are read, including empty ones and those whose names start with '.' or '_'. Files are
identified by path, so an overwritten file keeps its identity. Source files are never modified.
"""

import io
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.records import all_attributes, parse_record
from runsheet.operators.ordered import with_row_number
from runsheet.session import materialise
from runsheet.sinks.folders import Folder
from runsheet.sources.listing import (
    decode_utf8,
    find_files,
    relative_path,
    with_file_contents,
)
from runsheet.sources.tables import conform_to_schema
from runsheet.task_files import TaskFileSystems, flat_map_rows

_LINE_ORDER = ["split", "index"]
# Matches paths with a component that Spark's file listing ignores.
_IGNORED_PATH_PATTERN = r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\z)"


def read_run_folders(
    spark: SparkSession,
    path: str,
    source: str,
    experiment_id: int = 0,
    relative_to: str | None = None,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Recursively read all files under `path`, which may be a glob, as a `run_files` table.

    `folder` is the folder's path relative to `relative_to`, or just its name by default. `file_id`
    is a hash of the path or, with `in_order`, a row number ordered by modification time and path.
    """
    files = find_files(spark, path)
    if in_order:
        files = with_row_number(files, [], ["modified_at", "path"], "file_id")
    return as_run_files(with_file_contents(files), source, experiment_id, relative_to)


def as_run_files(
    files: DataFrame,
    source: str,
    experiment_id: int = 0,
    relative_to: str | None = None,
) -> DataFrame:
    """Convert a file listing with contents to a `run_files` table; see `read_run_folders`."""
    folder = F.substring_index("root", "/", -1)
    if relative_to:
        folder = F.substr(
            "root", F.lit(len(Folder(files.sparkSession, relative_to).uri) + 2)
        )
    columns = {
        "file_id": (
            F.col("file_id") if "file_id" in files.columns else F.xxhash64("path")
        ),
        "experiment_id": F.lit(experiment_id),
        "source": F.lit(source),
        "folder": folder,
        "file_name": relative_path(),
    }
    return conform_to_schema(files.withColumns(columns), "run_files")


def read_run_lines(
    spark: SparkSession, folder: str, experiment_id: int = 0
) -> DataFrame:
    """Read JSON Lines records as a `run_files` table, treating each line as a file."""
    lines = spark.read.text(folder).select(
        F.monotonically_increasing_id().alias("file_id"),
        F.lit(experiment_id).alias("experiment_id"),
        F.lit("runner").alias("source"),
        F.lit(folder.rstrip("/").rpartition("/")[2]).alias("folder"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )
    file_name = F.concat(F.col("file_id").cast("string"), F.lit(".json"))
    return conform_to_schema(
        materialise(lines).withColumn("file_name", file_name), "run_files"
    )


def read_reports(spark: SparkSession, folder: str, experiment_id: int = 0) -> DataFrame:
    """Recursively read the CSV reports in a folder as a `reports` table, one row per file."""
    files = with_file_contents(
        find_files(spark, folder).filter(F.col("path").endswith(".csv"))
    )
    columns = {
        "report_id": F.xxhash64("path"),
        "experiment_id": F.lit(experiment_id),
        "file_name": relative_path(),
    }
    return conform_to_schema(files.withColumns(columns), "reports")


def select_payload_files(files: DataFrame) -> DataFrame:
    """Parse the JSON files in a listing as payloads, numbered by path within each `root`."""
    json_files = with_row_number(
        files.filter(is_json_path()), ["root"], ["path"], "payload_id"
    )
    body = all_attributes(parse_record(F.col("body"))).alias("body")
    return with_file_contents(json_files).select(
        "root", "payload_id", F.lit("folder").alias("origin"), body
    )


def read_payload_folder(
    spark: SparkSession, folder: str, experiment_id: int = 0
) -> DataFrame:
    """Read a folder's JSON files, numbered in name order, as `payloads` with origin 'folder'."""
    payloads = select_payload_files(find_files(spark, folder, recursive=False))
    return conform_to_schema(
        payloads.withColumn("experiment_id", F.lit(experiment_id)), "payloads"
    )


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files in a folder as an `order_csv_lines` table."""
    lines = with_row_number(
        _read_text_lines(spark, folder), ["path"], _LINE_ORDER, "line_no"
    )
    depth = len(Folder(spark, folder).uri.rstrip("/").split("/"))
    file_name = F.regexp_replace("path", rf"\A(?:[^/]*/){{0,{depth}}}", "")
    return conform_to_schema(
        lines.withColumn("file_name", file_name), "order_csv_lines"
    )


def read_call_log(spark: SparkSession, path: str, experiment_id: int = 0) -> DataFrame:
    """Read a log file, or a folder of logs in name order, as one experiment's `call_log`."""
    lines = with_row_number(
        _read_text_lines(spark, path), [], ["path", *_LINE_ORDER], "line_id"
    )
    return conform_to_schema(
        lines.withColumn("experiment_id", F.lit(experiment_id)), "call_log"
    )


def read_saved_keys(
    spark: SparkSession, path: str, kind: str, experiment_id: int = 0
) -> DataFrame:
    """Read a text file with one 'container' or 'host' key per line as a `saved_keys` table."""
    keys = _read_text_lines(spark, path).withColumnRenamed("line", "saved_key")
    columns = {"experiment_id": F.lit(experiment_id), "kind": F.lit(kind)}
    return conform_to_schema(keys.withColumns(columns), "saved_keys")


def is_json_path() -> Column:
    """Return whether `path` has a `.json` extension."""
    return F.col("path").endswith(".json")


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their positions. Hidden files, which Spark skips, are read separately.

    Spark may split large files differently on each read, so materialise to keep positions stable.
    """
    hidden_files = find_files(spark, path).filter(
        relative_path().rlike(_IGNORED_PATH_PATTERN)
    )
    schema = (
        "path string, uploaded_at timestamp, split bigint, index bigint, line binary"
    )
    hidden_lines = flat_map_rows(
        hidden_files.select("path", "modified_at"), _read_file_lines, schema
    )
    # The path is a URI, where '+' is literal. Escape it so url_decode does not make it a space.
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        decoded_path.alias("path"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("index"),
        F.col("value").alias("line"),
    )
    return materialise(
        lines.unionByName(hidden_lines.withColumn("line", decode_utf8("line")))
    )


def _read_file_lines(
    store: TaskFileSystems, path: str, uploaded_at: object
) -> Iterator[tuple]:
    # Latin-1 round-trips every byte while letting the wrapper handle universal newlines.
    with io.TextIOWrapper(store.open(path), "latin-1") as reader:
        for index, line in enumerate(reader):
            yield path, uploaded_at, 0, index, line.removesuffix("\n").encode("latin-1")
