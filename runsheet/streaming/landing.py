"""Incremental ingestion of function result files into a typed landing table.

Spark's file sink provides exactly-once appends. Runs and quarantined files are `area` partitions
of the same sink, so each file is parsed once and both partitions are committed together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runsheet.functions.records import all_attributes, as_text, as_whole
from runsheet.functions.times import utc_date
from runsheet.ingest.run_files import (
    attribute,
    is_json_file,
    record_status,
    with_records,
)
from runsheet.session import materialise_parquet
from runsheet.sinks.stores import Store, keep_all
from runsheet.sources.files import as_run_files
from runsheet.sources.listing import find_files, with_file_contents
from runsheet.sources.tables import ANY_AGE, SCHEMAS
from runsheet.streaming.views import start

LANDED_SCHEMA = f"""
    {SCHEMAS["run_files"]}, status string, lang string, uuid string, function_name string,
    start_time bigint, runtime bigint, attributes map<string,string>, area string, day date"""


def ingest_bucket(spark: SparkSession, bucket: str, path: str) -> None:
    """Ingest new files and files with changed content from `bucket`, which may be a glob.

    Spark's file source skips hidden and empty files, so the bucket is listed by tasks instead.
    New data is committed to a Parquet staging store, which serves as the streaming source.
    """
    staging = Store(spark, f"{path}/inbox", versions=keep_all)
    changed_files = staging.unseen(
        find_files(spark, bucket), ["modified_at", "path"], "versions"
    )
    if not (staging.version and changed_files.isEmpty()):
        hashed_files = materialise_parquet(
            with_file_contents(changed_files).withColumn("digest", F.sha2("body", 256)),
            "dropped",
        )
        staging.commit(
            files=as_run_files(
                staging.unseen(hashed_files, ["path", "digest"], "versions"), "bucket"
            ),
            versions=hashed_files.select("modified_at", "path", "digest"),
        )
    reader = spark.readStream.schema(SCHEMAS["run_files"]).options(**ANY_AGE)
    ingest_run_files(
        reader.parquet(f"{staging.folder.path}/[0-9]*/files"), path
    ).awaitTermination()


def ingest_run_files(
    files: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each bucket file in a stream to the table at `path`, partitioned by area and day."""
    is_valid_run = F.col("status") == "ok"
    parsed_files = (
        with_records(files.filter(F.col("source") == "bucket"), only=is_json_file())
        .withColumn("status", record_status())
        .withColumns(
            {
                "body": F.when(~is_valid_run, F.col("body")),
                "lang": as_text(attribute("lang")),
                "uuid": as_text(attribute("uuid")),
                "function_name": as_text(attribute("functionName")),
                "start_time": as_whole(attribute("startTime")),
                "runtime": as_whole(attribute("runtime")),
                "attributes": all_attributes(F.col("record")),
                "area": F.when(is_valid_run, "runs").otherwise("quarantine"),
                "day": utc_date("modified_at"),
            }
        )
        .drop("record")
    )
    writer = parsed_files.writeStream.format("parquet").partitionBy("area", "day")
    return start(writer.option("path", f"{path}/table"), path, trigger_interval)


def read_landed_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the ingested runs with all their attributes."""
    return _read_area(spark, path, "runs").drop("body", "status")


def read_quarantined_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files that contained no valid run, with the rejection reason in `status`."""
    return _read_area(spark, path, "quarantine").select(
        "file_id",
        "experiment_id",
        "folder",
        "file_name",
        "modified_at",
        "status",
        "body",
    )


def _read_area(spark: SparkSession, path: str, area: str) -> DataFrame:
    df = spark.read.schema(LANDED_SCHEMA).parquet(f"{path}/table")
    return df.filter(F.col("area") == area).drop("area")
