"""Spark session setup, shared checkpoint storage and library configuration."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
HOT_GROUP_ROWS_CONF = "spark.runsheet.hotGroupRows"
OUTPUT_SHARDS_CONF = "spark.runsheet.outputShards"
BROADCAST_ROWS_CONF = "spark.runsheet.broadcastRows"

DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_HOT_GROUP_ROWS = 100_000
# Slices of skewed groups are hash-partitioned, so use several per task to even out collisions.
SLICES_PER_TASK = 8
MAX_SLICES = 20_000

# These only affect performance and storage: results are the same in a session without them.
DEFAULT_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let later batches reuse the code generated for the first batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "runsheet",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs. `settings` override the defaults."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable checkpoint folder shared by all executors.

    `spark.checkpoint.dir` must be set on a cluster. Only local sessions fall back to a
    temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="runsheet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/runsheet/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so downstream steps survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_parquet(
    df: DataFrame, prefix: str = "step", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise `df` as Parquet: smaller than a checkpoint, with column and row group pruning."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, None, prefix)
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialise_bucketed(
    df: DataFrame, prefix: str, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Materialise `df` as bucketed Parquet, so grouping or joining on `keys` needs no shuffle.

    Bucketing requires a table. This one is external, so its data stays readable after it is dropped.
    """
    spark = df.sparkSession
    name = f"runsheet_{uuid.uuid4().hex}"
    # A union loses the bucketing of keys read directly from a table, but keeps it for aliased keys.
    aliases = {key: f"_bucket_{key}" for key in keys}
    renamed_df = df.repartition(num_buckets, *keys).withColumnsRenamed(aliases)
    writer = renamed_df.write.bucketBy(num_buckets, *aliases.values())
    folder = resolve_output_folder(spark, None, prefix)
    writer.saveAsTable(name, "parquet", path=folder, compression="zstd")
    try:
        return spark.table(name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE {name}")


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost Spark cannot estimate from its input size."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that scales with input size, at least one per core."""
    return max(task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the skew threshold: the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, str(DEFAULT_HOT_GROUP_ROWS)))


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per slice when splitting a table's skewed groups."""
    num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    return max(
        math.ceil(total_rows / num_slices),
        get_hot_group_rows(spark) // SLICES_PER_TASK,
        1,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, raising the first failure after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
