"""Schemas and readers for the input tables, each a file or folder at `<folder>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.session import task_count
from runsheet.sinks.folders import Folder

SCHEMAS = {
    "experiments": """
        experiment_id bigint, name string, function_names array<string>, platform string,
        endpoint string, started_at timestamp, total_runs int, threads int, iterations int,
        memory_settings array<int>, call_async boolean, random_state int,
        shuffle_payloads boolean, parent_payload map<string,string>,
        output_groups array<string>, output_raw_of_group array<string>,
        show_as_list array<string>, show_as_sum array<string>, ignore_from_all array<string>,
        ignore_from_groups array<string>, ignore_by_group map<string,array<string>>,
        invalidators map<string,string>, remove_duplicate_containers boolean,
        overlap_filter string, combine_sheets boolean, warmup_buffer int, pass_payloads boolean,
        transitions map<string,string>, tags map<string,string>""",
    "payloads": "payload_id bigint, experiment_id bigint, origin string, body map<string,string>",
    "runs": """
        run_id bigint, experiment_id bigint, memory_setting int, iteration int, thread_id int,
        run_no int, stage int, received_at timestamp, version string, lang string,
        platform string, function_name string, function_region string, function_memory int,
        uuid string, container_id string, vm_id string, boot_time bigint, newcontainer int,
        cpu_type string, cpu_model string, cpu_cores int, start_time bigint, end_time bigint,
        runtime bigint, user_runtime bigint, round_trip_time decimal(12,2),
        cpu_user_delta bigint, cpu_kernel_delta bigint, cpu_idle_delta bigint,
        cpu_iowait_delta bigint, cpu_steal_delta bigint, context_switches_delta bigint,
        page_faults_delta bigint, free_memory bigint, payload map<string,string>,
        extras map<string,string>""",
    "responses": """
        call_id bigint, experiment_id bigint, memory_setting int, iteration int, thread_id int,
        run_no int, stage int, client string, sent_at timestamp, round_trip_time decimal(12,2),
        payload string, body string""",
    "run_files": """
        file_id bigint, experiment_id bigint, source string, folder string, file_name string,
        modified_at timestamp, body string""",
    "reports": "report_id bigint, experiment_id bigint, file_name string, body string",
    "call_log": "line_id bigint, experiment_id bigint, line string",
    "saved_keys": "experiment_id bigint, kind string, saved_key string",
    "probes": """
        probe_id bigint, experiment_id bigint, lang string, clk_tck int, start_time bigint,
        inspected_time bigint, work_done_time bigint, end_time bigint, marks map<string,bigint>,
        env map<string,string>""",
    "proc_snapshots": "probe_id bigint, kind string, poll_no int, taken_time bigint, text string",
    "order_csv_lines": "file_name string, line_no bigint, uploaded_at timestamp, line string",
    "workflow_stages": """
        stage_id bigint, experiment_id bigint, function_name string,
        parent_payload map<string,string>, pass_payloads boolean,
        transitions map<string,string>""",
    "stage_payloads": """
        stage_payload_id bigint, stage_id bigint, origin string, body map<string,string>""",
}

SMALLEST_SPLIT_BYTES = 4 * 2**20
LARGEST_SPLIT_BYTES = 256 * 2**20
BYTES_PER_CORE_AND_BATCH = 512 * 2**20
# By default, a file stream ignores files more than a week older than the newest it has seen.
ANY_AGE = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, folder, name) for name in names]


def read_repartitioned(
    spark: SparkSession, folder: str, name: str, *together: Column
) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning if the scan would leave cores idle.

    Raw text compresses so well that a single row group can take minutes to parse. `together`
    gives the partition keys. Large tables are never shuffled.
    """
    return repartition_if_needed(
        read_table(spark, folder, name), f"{folder}/{name}.parquet", *together
    )


def repartition_if_needed(df: DataFrame, path: str, *together: Column) -> DataFrame:
    """Repartition a Parquet table read from `path` if needed; see `read_repartitioned`."""
    if _has_low_parallelism(df, path):
        return df.repartition(task_count(df.sparkSession), *together)
    return df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    bytes_per_batch: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table as a file stream, including files that are added later.

    With `spread_by`, a small table is range-partitioned on those columns to use all cores.
    """
    bytes_per_batch = bytes_per_batch or BYTES_PER_CORE_AND_BATCH * task_count(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    stream = reader.options(**ANY_AGE).parquet(f"{folder}/{{{name}.parquet}}")
    path = f"{folder}/{name}.parquet"
    if spread_by and _has_low_parallelism(read_table(spark, folder, name), path):
        return stream.repartitionByRange(task_count(spark), *spread_by)
    return stream


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with a table's schema, for use as an optional job input."""
    return conform_to_schema(spark.range(0), name)


def conform_to_schema(rows: DataFrame, name: str) -> DataFrame:
    """Project and cast `rows` to a table's schema, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )


def _has_low_parallelism(df: DataFrame, path: str) -> bool:
    """Return whether scanning a table would use at most half of the cores."""
    spark = df.sparkSession
    size_bytes = Folder(spark, path).size()
    half_cores = task_count(spark) / 2
    if size_bytes > half_cores * LARGEST_SPLIT_BYTES:
        return False
    if size_bytes <= half_cores * SMALLEST_SPLIT_BYTES:
        return True
    # Splits without a row group are empty. Counting non-empty ones reads only the Parquet footers.
    return df.select(F.spark_partition_id()).distinct().count() <= half_cores
