"""Key columns and row-level column expressions for the runs table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.numbers import integer
from runsheet.functions.text import null_if_empty, concat_parts

# Grouping keys, coarsest to finest: pool (all iterations of one memory setting), sheet (one
# iteration), chain (one function or workflow execution in a sheet) and slot (one call in a chain).
POOL_KEYS = ["experiment_id", "memory_setting"]
SHEET_KEYS = [*POOL_KEYS, "iteration"]
CHAIN_KEYS = [*SHEET_KEYS, "thread_id", "run_no"]
SLOT_KEYS = [*CHAIN_KEYS, "stage"]
ARRIVAL_ORDER = ["received_at", "run_id"]

# The report category that includes every run, and its only value.
ALL_CATEGORY = "zAll"
ALL_VALUE = "Final Results:"

MS_PER_TICK = 10
# Maps each CPU state to its time delta attribute: (name in Python, name in other languages).
CPU_DELTA_ATTRIBUTES = {
    "user": ("cpuUserDelta", "cpuUsrDelta"),
    "kernel": ("cpuKernelDelta", "cpuKrnDelta"),
    "idle": ("cpuIdleDelta", "cpuIdleDelta"),
    "iowait": ("cpuIOWaitDelta", "cpuIowaitDelta"),
    "steal": ("cpuStealDelta", "vmcpustealDelta"),
}
CPU_STATES = list(CPU_DELTA_ATTRIBUTES)

# Maps record attribute names, as used in report settings, to columns of the runs table.
ATTRIBUTE_COLUMNS = {
    "1_run_id": "run_no",
    "2_thread_id": "thread_id",
    "3_pipeline_stage": "stage",
    "version": "version",
    "lang": "lang",
    "platform": "platform",
    "functionName": "function_name",
    "functionRegion": "function_region",
    "functionMemory": "function_memory",
    "uuid": "uuid",
    "containerID": "container_id",
    "vmID": "vm_id",
    "vmuptime": "boot_time",
    "newcontainer": "newcontainer",
    "cpuType": "cpu_type",
    "cpuModel": "cpu_model",
    "cpuCores": "cpu_cores",
    "startTime": "start_time",
    "endTime": "end_time",
    "runtime": "runtime",
    "userRuntime": "user_runtime",
    "roundTripTime": "round_trip_time",
    "contextSwitchesDelta": "context_switches_delta",
    "pageFaultsDelta": "page_faults_delta",
    "freeMemory": "free_memory",
}


def succeeded() -> Column:
    """Return whether the function responded. Only successful runs have a version."""
    return F.col("version").isNotNull()


def all_not_null(*column_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    condition = F.col(column_names[0]).isNotNull()
    for name in column_names[1:]:
        condition &= F.col(name).isNotNull()
    return condition


def is_cold() -> Column:
    """Return whether the run reported a cold start (a new container)."""
    return F.col("newcontainer").eqNullSafe(1)


def latency() -> Column:
    """Return the round-trip time minus the function runtime, in ms."""
    return (F.col("round_trip_time") - F.col("runtime")).cast("decimal(22,2)")


def cpu_label(
    cpu_type: Column | str = "cpu_type", model: Column | str = "cpu_model"
) -> Column:
    """Append the model number, if any, to the CPU type to distinguish CPUs with the same name."""
    return F.coalesce(F.concat(cpu_type, F.lit(" - Model "), model), cpu_type)


def cpu_unit_ms(lang: Column) -> Column:
    """Return the factor that converts CPU deltas to ms. Only Python functions report in ms."""
    return F.when(lang == "python", 1).otherwise(MS_PER_TICK)


def cpu_ms(state: str) -> Column:
    """Return the CPU time spent in one of `CPU_STATES`, in ms."""
    return F.col(f"cpu_{state}_delta") * cpu_unit_ms(F.col("lang"))


def container_key() -> Column:
    """Return the container's UUID, falling back to the platform's container ID."""
    return F.coalesce(null_if_empty("uuid"), null_if_empty("container_id"))


def host_iteration_label() -> Column:
    """Return the host ID followed by the iteration, e.g. 'abc123[2]'."""
    return concat_parts(F.col("vm_id"), "[", F.col("iteration"), "]")


def work_size(payload: str = "payload") -> Column:
    """Return the payload's workload size, or null unless `calcs` consists of 1 to 9 digits."""
    return integer(F.col(payload)["calcs"], "[0-9]{1,9}").cast("int")
