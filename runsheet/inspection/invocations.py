"""Build invocation metrics records from timestamps and system file snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet import __version__
from runsheet.functions.maps import map_of, without_nulls
from runsheet.functions.runs import all_not_null
from runsheet.functions.text import concat_parts, strip
from runsheet.inspection import system_files
from runsheet.inspection.platforms import classify_platform
from runsheet.inspection.recommendation import memory_recommendation_columns
from runsheet.inspection.system_files import CPU_COUNTERS
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.session import materialise
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import write_plain

# Maps each standard invocation span to its start and end timestamp columns.
SPANS = {
    "runtime": ("start_time", "end_time"),
    "frameworkRuntime": ("start_time", "inspected_time"),
    "userRuntime": ("inspected_time", "work_done_time"),
    "frameworkRuntimeDeltas": ("work_done_time", "end_time"),
}


def invocation_time_spans(probes: DataFrame) -> DataFrame:
    """Return each invocation's standard spans and user marks, in ms and as a share of runtime."""
    prefixed_marks = F.transform_keys(
        _relative_timestamps(), lambda key, _: F.concat(F.lit("mark."), key)
    )
    spans = F.map_concat(map_of(_span_durations(), "bigint"), prefixed_marks)
    runtime = _span_durations()["runtime"]
    return (
        probes.select("*", F.explode(spans).alias("span", "ms"))
        .filter(all_not_null("ms"))
        .select(
            "probe_id",
            "span",
            "ms",
            F.when(runtime > 0, F.col("ms") / runtime).alias("share"),
        )
    )


def page_fault_deltas(probes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return page faults before and during each invocation, with a status explaining any nulls."""
    readings = _with_readings(
        probes, snapshots, vmstat=system_files.page_faults(F.col("text"))
    )
    status = (
        F.when(F.col("vmstat.first").isNull(), "no_reading")
        .when(F.col("vmstat.last").isNull(), "one_reading")
        .otherwise("ok")
    )
    return readings.select(
        "probe_id",
        status.alias("status"),
        F.col("vmstat.first.all").alias("page_faults"),
        F.col("vmstat.first.major").alias("major_page_faults"),
        _delta("vmstat", "all").alias("page_faults_delta"),
        _delta("vmstat", "major").alias("major_page_faults_delta"),
    )


def invocation_records(probes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one flat record per probe, with column names matching the run record attributes.

    CPU times are in ms. Missing readings produce nulls and are reported in an error attribute. The
    `marks` map holds user-defined timestamps, in ms since the start of the invocation.
    """
    text = F.col("text")
    ticks = system_files.total_ticks(text, blank=" \t")
    boot_time = system_files.stat_figure(text, "btime")
    readings = _with_readings(
        probes,
        snapshots,
        stat=F.when(
            ticks.isNotNull(), F.struct(ticks.alias("ticks"), boot_time.alias("boot"))
        ),
        vmstat=system_files.page_faults(text),
        meminfo=F.struct(
            system_files.meminfo_kb(text, "MemTotal").alias("total"),
            system_files.meminfo_kb(text, "MemFree").alias("free"),
        ),
        cpuinfo=F.struct(
            system_files.processor_count(text).alias("cores"),
            strip(F.get(system_files.cpuinfo_values(text, "model name"), 0)).alias(
                "type"
            ),
            strip(F.get(system_files.cpuinfo_values(text, "model"), 0)).alias("model"),
            (F.size(system_files.cpuinfo_values(text, "CPU revision")) > 0).alias(
                "has_revision"
            ),
            system_files.core_value(text, "Model").alias("board"),
        ),
    )
    attributes = {
        "version": F.lit(__version__),
        "lang": F.col("lang"),
        "platform": F.col("platform"),
        "functionName": F.col("function_name"),
        "functionMemory": F.col("function_memory"),
        "functionRegion": F.col("function_region"),
        "containerID": F.col("container_id"),
        "vmID": F.col("vm_id"),
        "startTime": F.col("start_time"),
        "endTime": F.col("end_time"),
        **_span_durations(),
        **_cpu_attributes(),
        **_memory_attributes(),
        **memory_recommendation_columns(
            F.col("busy_ticks"), _span_durations()["userRuntime"]
        ),
        "marks": without_nulls(_relative_timestamps()),
    }
    busy_ticks = _tick_delta("user") + _tick_delta("kernel")
    return (
        readings.join(classify_platform(probes, snapshots), "probe_id")
        .withColumn("busy_ticks", busy_ticks)
        .select(
            "probe_id",
            "experiment_id",
            *(v.alias(name) for name, v in attributes.items()),
        )
    )


def write_invocation_records(
    probes: DataFrame, snapshots: DataFrame, output: str
) -> DataFrame:
    """Write `invocation_records` as JSON Lines, readable by `read_run_lines`, and return them.

    Each user-defined timestamp is written as a top-level attribute. To avoid collisions, its name
    is prefixed with 'mark.' if it matches a standard attribute, ignoring existing 'mark.' prefixes.
    """
    records = materialise(invocation_records(probes, snapshots))
    standard_columns = records.drop("marks").columns

    def escape_mark_name(name: Column, _: Column) -> Column:
        is_reserved = F.regexp_replace(name, r"\A(?:mark\.)+", "").isin(
            standard_columns
        )
        return F.when(is_reserved, concat_parts("mark.", name)).otherwise(name)

    json_fragments = (
        F.nullif(F.regexp_extract(F.to_json(part), r"(?s)\{(.*)\}", 1), F.lit(""))
        for part in (
            F.struct(*standard_columns),
            F.transform_keys("marks", escape_mark_name),
        )
    )
    json_lines = records.select(
        concat_parts("{", F.concat_ws(",", *json_fragments), "}").alias("value")
    )
    with Folder(probes.sparkSession, output).next_edition() as staging_dir:
        write_plain(json_lines, staging_dir / "records", "text")
    return records


def _relative_timestamps() -> Column:
    marks = F.coalesce("marks", F.create_map().cast("map<string,bigint>"))
    return F.transform_values(
        marks, lambda _, timestamp: timestamp - F.col("start_time")
    )


def _span_durations() -> dict[str, Column]:
    return {name: F.col(end) - F.col(start) for name, (start, end) in SPANS.items()}


def _with_readings(
    probes: DataFrame, snapshots: DataFrame, **parsers: Column
) -> DataFrame:
    """Add a struct column per snapshot kind, holding each probe's `first` and `last` reading.

    Parsers return null for invalid snapshots. `last` is null unless there are at least two valid
    polls. Readings are selected by min/max aggregation, so duplicate snapshots have no effect.
    """
    kind, poll_no = F.col("kind"), F.col("poll_no")
    parsed = with_columns_evaluated_once(
        snapshots.filter(kind.isin(*parsers)),
        **{name: F.when(kind == name, parser) for name, parser in parsers.items()},
    )

    def agg_first_last(name: str) -> Column:
        valid_poll_no = F.when(all_not_null(name), poll_no)
        last = F.when(
            F.max(valid_poll_no) > F.min(valid_poll_no), F.max_by(name, valid_poll_no)
        )
        return F.struct(
            F.min_by(name, valid_poll_no).alias("first"), last.alias("last")
        ).alias(name)

    return probes.join(
        parsed.groupBy("probe_id").agg(*map(agg_first_last, parsers)),
        "probe_id",
        "left",
    )


def _delta(kind: str, field: str) -> Column:
    return F.col(f"{kind}.last.{field}") - F.col(f"{kind}.first.{field}")


def _tick_delta(counter: str) -> Column:
    first, last = (
        system_files.counter(f"stat.{reading}.ticks", counter)
        for reading in ("first", "last")
    )
    return last - first


def _error_if_missing(reading: str, message: str) -> Column:
    return F.when(F.col(reading).isNull(), message)


def _cpu_attributes() -> dict[str, Column]:
    tick_rate = F.col("clk_tck")
    core_count = F.nullifzero("cpuinfo.first.cores")
    cpuinfo = F.col("cpuinfo.first")
    is_x86 = cpuinfo["type"].isNotNull()
    is_arm = cpuinfo["has_revision"]
    attributes = {
        "architecture": F.when(is_x86, "x86").when(is_arm, "arm64"),
        "cpuType": cpuinfo["type"],
        "cpuModel": F.when(is_x86, cpuinfo["model"]).when(is_arm, cpuinfo["board"]),
        "cpuCores": core_count,
        "bootTime": F.col("stat.first.boot"),
    }
    for counter, name in CPU_COUNTERS.items():
        initial_ticks = system_files.counter("stat.first.ticks", counter)
        attributes[name] = system_files.ticks_to_ms(initial_ticks, tick_rate)
        attributes[f"{name}Delta"] = system_files.ticks_to_ms(
            _tick_delta(counter), tick_rate
        )
    return attributes | {
        "CPUInfoError": F.when(core_count.isNull(), "no CPU description"),
        "CPUDeltaError": F.coalesce(
            _error_if_missing("stat.first", "no first CPU reading"),
            _error_if_missing("stat.last", "no second CPU reading"),
        ),
    }


def _memory_attributes() -> dict[str, Column]:
    total = F.col("meminfo.first.total")
    free = F.col("meminfo.first.free")
    return {
        "totalMemory": total,
        "freeMemory": free,
        "pageFaults": F.col("vmstat.first.all"),
        "majorPageFaults": F.col("vmstat.first.major"),
        "pageFaultsDelta": _delta("vmstat", "all"),
        "majorPageFaultsDelta": _delta("vmstat", "major"),
        "MemoryError": F.when(total.isNull() | free.isNull(), "no memory sizes"),
        "MemoryDeltaError": F.coalesce(
            _error_if_missing("vmstat.first", "no first memory reading"),
            _error_if_missing("vmstat.last", "no second memory reading"),
        ),
    }
