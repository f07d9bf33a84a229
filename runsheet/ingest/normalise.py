"""Normalise records from Python, Java, Node.js and bash functions to a common typed schema.

Attribute names differ between languages, and all except Python report CPU time in ticks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.records import all_attributes, as_double, as_text, as_whole
from runsheet.functions.runs import CPU_DELTA_ATTRIBUTES, MS_PER_TICK
from runsheet.ingest.run_files import (
    attribute,
    is_json_file,
    record_status,
    with_records,
)
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_routed, write_routed

_as_int = partial(as_whole, data_type="int")

# Maps each column to its conversion function and its source attributes, in order of precedence.
COMMON_COLUMNS: dict[str, tuple[Callable[[Column], Column], list[str]]] = {
    "lang": (as_text, ["lang"]),
    "container": (as_text, ["uuid", "containerID"]),
    "newcontainer": (_as_int, ["newcontainer"]),
    "function_memory": (_as_int, ["functionMemory"]),
    "total_memory": (as_whole, ["totalMemory"]),
    "boot_time": (as_whole, ["bootTime", "vmuptime"]),
    "start_time": (as_whole, ["startTime"]),
    "runtime": (as_double, ["runtime"]),
    "context_switches": (as_whole, ["contextSwitchesDelta", "contextSwitchDelta"]),
}


def cpu_delta_ms(state: str) -> Column:
    """Extract the time spent in a CPU state from the `record` column, in ms for any language."""
    delta_ms, delta_ticks = (
        as_double(attribute(name)) for name in CPU_DELTA_ATTRIBUTES[state]
    )
    return F.when(as_text(attribute("lang")) == "python", delta_ms).otherwise(
        delta_ticks * MS_PER_TICK
    )


def normalise_records(files: DataFrame) -> DataFrame:
    """Parse each file and add `status`, the `COMMON_COLUMNS`, CPU times and `extras`.

    `extras` holds the remaining attributes. If a column has several source attributes, they all
    stay in `extras`, since only one of them supplies the column's value.
    """
    typed_columns = {
        name: F.coalesce(*(convert(attribute(source)) for source in sources))
        for name, (convert, sources) in COMMON_COLUMNS.items()
    } | {f"cpu_{state}_ms": cpu_delta_ms(state) for state in CPU_DELTA_ATTRIBUTES}
    promoted_attributes = [
        sources[0] for _, sources in COMMON_COLUMNS.values() if len(sources) == 1
    ]
    extras = all_attributes(
        F.map_filter("record", lambda key, _: ~key.isin(promoted_attributes))
    )
    return with_records(files, only=is_json_file()).select(
        *files.columns,
        record_status().alias("status"),
        *(value.alias(name) for name, value in typed_columns.items()),
        extras.alias("extras"),
    )


def write_normalised_records(files: DataFrame, output: str) -> DataFrame:
    """Write and return the valid normalised records, quarantining all other files."""
    is_valid = F.col("status") == "ok"
    records = normalise_records(files).withColumn(
        "body", F.when(~is_valid, F.col("body"))
    )
    folder = Folder(files.sparkSession, output)
    with folder.next_edition() as staging_dir:
        write_routed(
            records, staging_dir, F.when(is_valid, "runs").otherwise("quarantine")
        )
    return read_routed(folder.current(), "runs").drop("body", "status")
