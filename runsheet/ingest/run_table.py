"""Convert run files to a `runs` table so that reports and analyses can start from raw folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from runsheet.functions.numbers import integer_divide
from runsheet.functions.records import (
    all_attributes,
    as_decimal,
    as_text,
    as_whole,
    is_nested,
)
from runsheet.functions.runs import (
    ARRIVAL_ORDER,
    ATTRIBUTE_COLUMNS,
    CPU_DELTA_ATTRIBUTES,
    SHEET_KEYS,
    all_not_null,
    cpu_unit_ms,
)
from runsheet.functions.text import concat_parts
from runsheet.ingest.folders import call_times
from runsheet.ingest.run_files import attribute, is_json_file, is_readable, with_records
from runsheet.operators.ordered import with_row_number
from runsheet.session import materialise_parquet
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain, write_plain, write_sorted
from runsheet.sources.tables import SCHEMAS, conform_to_schema

# Maps source attributes and their aliases to columns. The first alias found in a record is used.
SOURCE_COLUMNS = {
    **ATTRIBUTE_COLUMNS,
    "runID": "run_no",
    "threadID": "thread_id",
    "bootTime": "boot_time",
    "contextSwitchDelta": "context_switches_delta",
    **{
        name: f"cpu_{state}_delta"
        for state, names in CPU_DELTA_ATTRIBUTES.items()
        for name in names
    },
}
# Attributes that clients add to a record and that reports recompute.
DERIVED_ATTRIBUTES = ["payload", "latency", "zAll", "runtimeOverlap"]
# Matches a sheet's folder name suffix, as in 'hello-trial-512MBs-run2' or a rerun's '...-run2-1'.
SHEET_FOLDER_PATTERN = r"-([0-9]{1,9})MBs-run([0-9]{1,9})(?:-[0-9]+)?\z"
# Sentinel thread ID for runs whose record is missing a thread ID or run number.
UNKNOWN_THREAD = -1
RUN_POSITION_COLUMNS = ["thread_id", "run_no"]


def record_columns() -> dict[str, Column]:
    """Return expressions mapping `record` to `runs` columns, with other attributes in `extras`."""
    schema = StructType.fromDDL(SCHEMAS["runs"])
    candidates: dict[str, list[Column]] = {}
    for name, column in SOURCE_COLUMNS.items():
        candidates.setdefault(column, []).append(
            _cast_literal(attribute(name), schema[column].dataType)
        )
    known_attributes = [*SOURCE_COLUMNS, *DERIVED_ATTRIBUTES]
    extras = all_attributes(
        F.map_filter("record", lambda name, _: ~name.isin(known_attributes))
    )
    return {column: F.coalesce(*values) for column, values in candidates.items()} | {
        "extras": extras
    }


def files_to_runs(files: DataFrame) -> DataFrame:
    """Return one run per parseable JSON file, with unmapped attributes in `extras`.

    Memory setting and iteration are parsed from the folder name and default to 0. Runs missing a
    thread ID or run number, such as those from buckets, are assigned to `UNKNOWN_THREAD` and
    numbered in arrival order within their sheet, so each has a unique call slot. If only one of
    the two values is present, it is preserved in `extras`.
    """
    columns = record_columns() | {
        "run_id": F.col("file_id"),
        "received_at": F.col("modified_at"),
        "payload": _parse_payload(attribute("payload")),
        "round_trip_time": F.bround(call_times()["round_trip_time"], 2).try_cast(
            "decimal(12,2)"
        ),
    }
    for group, column in enumerate(["memory_setting", "iteration"], 1):
        columns[column] = F.zeroifnull(
            F.regexp_extract("folder", SHEET_FOLDER_PATTERN, group).try_cast("int")
        )
    has_position = all_not_null(*RUN_POSITION_COLUMNS)
    position_aliases = [
        name
        for name, column in SOURCE_COLUMNS.items()
        if column in RUN_POSITION_COLUMNS
    ]
    position_attributes = all_attributes(
        F.map_filter("record", lambda name, _: name.isin(position_aliases))
    )
    extras_with_position = F.map_concat("extras", position_attributes)
    parsed = (
        with_records(files.filter(is_json_file()))
        .filter(is_readable())
        .withColumns(columns)
        .withColumn("cpu_type", _strip_cpu_model(F.col("cpu_type"), F.col("cpu_model")))
        .withColumns(_cpu_deltas_in_native_units())
        .withColumn(
            "extras",
            F.when(has_position, F.col("extras")).otherwise(extras_with_position),
        )
    )
    runs = materialise_parquet(conform_to_schema(parsed, "runs"), "parsed-runs")
    runs_without_position = runs.filter(~has_position).withColumn(
        "thread_id", F.lit(UNKNOWN_THREAD)
    )
    numbered_runs = with_row_number(
        runs_without_position, SHEET_KEYS, ARRIVAL_ORDER, "run_no", start=0
    )
    return runs.filter(has_position).union(conform_to_schema(numbered_runs, "runs"))


def split_into_experiments(
    files: DataFrame, settings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign experiment IDs by folder name and return the updated files and `experiments`.

    The experiment name is the folder name without its sheet suffix. The ID is a hash of that name,
    so it is stable as folders are added. Each experiment inherits the `settings` of its files'
    original experiment.
    """
    experiment_name = F.regexp_replace("folder", SHEET_FOLDER_PATTERN, "")
    hashed_id = F.shiftrightunsigned(F.xxhash64("name"), 1)
    named_files = files.withColumn("name", experiment_name)
    experiments = (
        named_files.groupBy("experiment_id", "name")
        .agg(F.min("modified_at").alias("started_at"))
        .join(settings.drop("name", "started_at"), "experiment_id", "left")
        .withColumn("function_names", F.coalesce("function_names", F.array("name")))
    )
    return (
        conform_to_schema(
            named_files.withColumn("experiment_id", hashed_id), "run_files"
        ),
        conform_to_schema(
            experiments.withColumn("experiment_id", hashed_id), "experiments"
        ),
    )


def write_run_table(files: DataFrame, experiments: DataFrame, output: str) -> DataFrame:
    """Write the `files_to_runs` result and `experiments` as tables, and return the runs."""
    folder = Folder(files.sparkSession, output)
    with folder.next_edition() as staging_dir:
        write_sorted(files_to_runs(files), staging_dir / "runs.parquet", SHEET_KEYS)
        write_plain(experiments, staging_dir / "experiments.parquet")
    return read_plain(folder.current() / "runs.parquet")


def _cast_literal(literal: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return as_text(literal)
    if isinstance(data_type, DecimalType):
        return F.bround(as_decimal(literal), data_type.scale).try_cast(data_type)
    return as_whole(literal, data_type.simpleString())


def _cpu_deltas_in_native_units() -> dict[str, Column]:
    """Convert CPU deltas to the native unit of the record's language.

    Records that use the Python attribute names report CPU times in ms, regardless of language.
    """
    is_in_ms = F.map_contains_key("record", CPU_DELTA_ATTRIBUTES["user"][0])
    divisor = F.when(is_in_ms, cpu_unit_ms(F.col("lang"))).otherwise(1)
    delta_columns = (f"cpu_{state}_delta" for state in CPU_DELTA_ATTRIBUTES)
    return {name: integer_divide(F.col(name), divisor) for name in delta_columns}


def _parse_payload(literal: Column) -> Column:
    """Parse a payload from a JSON object, or a string whose commas a client replaced with ';'."""
    restored_json = F.regexp_replace(as_text(literal), r""";(?= ["'])""", ",")
    payload_json = F.when(is_nested(literal), literal).otherwise(restored_json)
    return F.from_json(payload_json, "map<string,string>")


def _strip_cpu_model(cpu_type: Column, model: Column) -> Column:
    """Strip the `cpu_label` suffix added by a client so that reports do not append it twice."""
    suffix = concat_parts(" - Model ", model)
    stripped = F.left(cpu_type, F.length(cpu_type) - F.length(suffix))
    return F.when(cpu_type.endswith(suffix), stripped).otherwise(cpu_type)
