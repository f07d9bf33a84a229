"""Incremental upserts into the run store and the result file store.

Both stores track the deliveries they have merged, so batches can be replayed, overlap or arrive
out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.records import as_text
from runsheet.functions.runs import ARRIVAL_ORDER, SLOT_KEYS, succeeded
from runsheet.ingest.run_files import (
    FOLDER_KEYS,
    attribute,
    is_json_file,
    is_readable,
    with_records,
)
from runsheet.operators.rows import last_per
from runsheet.session import materialise
from runsheet.sinks.stores import Store, keep_all

FILE_VERSION_ORDER = ["modified_at", "file_id"]


def run_store(spark: SparkSession, path: str) -> Store:
    """Return a store whose `runs` table keeps the latest run per call slot.

    Each row also tracks the slot's `deliveries` count and `first_received` timestamp.
    """

    def deduplicate_runs(runs: DataFrame) -> DataFrame:
        return last_per(
            runs,
            SLOT_KEYS,
            ARRIVAL_ORDER,
            deliveries=F.sum("deliveries"),
            first_received=F.min("first_received"),
        )

    return Store(
        spark, path, runs=deduplicate_runs, failed=keep_all, delivered=keep_all
    )


def upsert_runs(runs: DataFrame, path: str) -> None:
    """Upsert a batch into a `run_store`. Runs without a version go to the `failed` table."""
    store = run_store(runs.sparkSession, path)
    new_runs = store.unseen(runs, ARRIVAL_ORDER, "delivered")
    # These rows feed three tables. Materialise them unless they are a plain scan, which is
    # cheaper to repeat.
    new_runs = runs if new_runs is runs else materialise(new_runs)
    delivery_columns = {
        "deliveries": F.lit(1).cast("bigint"),
        "first_received": F.col("received_at"),
    }
    store.commit(
        runs=new_runs.filter(succeeded()).withColumns(delivery_columns),
        failed=new_runs.filter(~succeeded()),
        delivered=new_runs.select(*ARRIVAL_ORDER),
    )


def result_store(spark: SparkSession, path: str) -> Store:
    """Return a store whose `files` table keeps the latest parseable file per experiment and name.

    `copies` counts the parseable versions merged into each row.
    """

    def deduplicate_files(files: DataFrame) -> DataFrame:
        return last_per(
            files, ["experiment_id", "name"], FILE_VERSION_ORDER, copies=F.sum("copies")
        )

    return Store(
        spark, path, files=deduplicate_files, skipped=keep_all, delivered=keep_all
    )


def merge_result_files(files: DataFrame, path: str) -> None:
    """Upsert a batch into a `result_store`, counting unreadable files in the `skipped` table."""
    store = result_store(files.sparkSession, path)
    new_files = materialise(
        with_records(
            store.unseen(files, FILE_VERSION_ORDER, "delivered"), only=is_json_file()
        ).select(
            *files.columns,
            F.substring_index("file_name", "/", -1).alias("name"),
            as_text(attribute("uuid")).alias("uuid"),
            is_readable().cast("bigint").alias("copies"),
        )
    )
    has_record = F.col("copies") > 0
    store.commit(
        files=new_files.filter(has_record),
        skipped=new_files.filter(~has_record)
        .groupBy(*FOLDER_KEYS)
        .agg(F.count("*").alias("files")),
        delivered=new_files.select(*FILE_VERSION_ORDER),
    )
