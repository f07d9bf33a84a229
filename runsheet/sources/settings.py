"""Readers for experiment files: JSON objects containing run and report settings."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

from runsheet.functions.maps import merge_maps
from runsheet.functions.records import all_attributes, as_text, parse_record
from runsheet.operators.ordered import with_row_number
from runsheet.operators.rows import with_columns_evaluated_once
from runsheet.session import materialise
from runsheet.sources.files import is_json_path, select_payload_files
from runsheet.sources.listing import list_files, find_files, with_file_contents
from runsheet.sources.tables import SCHEMAS, conform_to_schema, empty_table

# Maps experiment file keys to columns of the experiments table.
SETTING_COLUMNS = {
    "platform": "platform",
    "endpoint": "endpoint",
    "callAsync": "call_async",
    "memorySettings": "memory_settings",
    "parentPayload": "parent_payload",
    "shufflePayloads": "shuffle_payloads",
    "runs": "total_runs",
    "threads": "threads",
    "iterations": "iterations",
    "randomSeed": "random_state",
    "outputGroups": "output_groups",
    "outputRawOfGroup": "output_raw_of_group",
    "showAsList": "show_as_list",
    "showAsSum": "show_as_sum",
    "ignoreFromAll": "ignore_from_all",
    "ignoreFromGroups": "ignore_from_groups",
    "ignoreByGroup": "ignore_by_group",
    "invalidators": "invalidators",
    "removeDuplicateContainers": "remove_duplicate_containers",
    "overlapFilter": "overlap_filter",
    "combineSheets": "combine_sheets",
    "warmupBuffer": "warmup_buffer",
    "passPayloads": "pass_payloads",
    "transitions": "transitions",
    "tags": "tags",
}


def read_experiment_files(
    spark: SparkSession, path: str, overrides: Mapping[str, object] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the `experiments` and `payloads` tables from a file, folder or glob pattern.

    Experiments are named after their files and numbered from 0 in path order. `overrides` replace
    keys in every file. A file that is not a JSON object raises an error, whereas a setting of the
    wrong type is treated as missing. A relative `payloadFolder` resolves against the file's folder.
    """
    json_files = find_files(spark, path, recursive=False).filter(is_json_path())
    files = with_file_contents(
        with_row_number(json_files, [], ["path"], "experiment_id", start=0)
    )
    parse_error = F.raise_error(F.concat("path", F.lit(" is not a JSON object")))
    override_record = parse_record(F.lit(json.dumps(overrides or {})))
    documents = materialise(
        with_columns_evaluated_once(files, written=parse_record(F.col("body"))).select(
            "experiment_id",
            "path",
            F.regexp_extract("path", r"([^/]*)\.json\z", 1).alias("name"),
            F.col("modified_at").alias("started_at"),
            merge_maps(F.coalesce("written", parse_error), override_record).alias(
                "record"
            ),
        )
    )
    return _parse_experiments(documents), _parse_payloads(documents).unionByName(
        _read_folder_payloads(documents)
    )


def read_workflow_files(
    spark: SparkSession, stages: Sequence[tuple[str, Mapping[str, object]]]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the `experiments`, `workflow_stages` and `stage_payloads` tables for one workflow.

    Each stage is a single experiment file with its overrides. The first stage also supplies the
    runs, threads, iterations and report settings.
    """
    stage_tables = [
        read_experiment_files(spark, path, overrides) for path, overrides in stages
    ]

    def union_stages(
        dfs: Sequence[DataFrame], table_name: str, **columns: Column
    ) -> DataFrame:
        numbered_dfs = (df.withColumn("stage_id", F.lit(i)) for i, df in enumerate(dfs))
        return conform_to_schema(
            reduce(DataFrame.union, numbered_dfs).withColumns(columns), table_name
        )

    experiments, payloads = zip(*stage_tables)
    return (
        experiments[0],
        union_stages(
            experiments, "workflow_stages", function_name=F.col("function_names")[0]
        ),
        union_stages(payloads, "stage_payloads", stage_payload_id=F.col("payload_id")),
    )


def _parse_experiments(documents: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["experiments"])
    columns = {
        column: _cast_setting(_extract_setting(key), schema[column].dataType)
        for key, column in SETTING_COLUMNS.items()
    }
    columns["function_names"] = F.array(
        F.coalesce(_extract_setting("function"), "name")
    )
    return conform_to_schema(documents.withColumns(columns), "experiments")


def _parse_payloads(documents: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.from_json(_extract_setting("payloads"), "array<string>"))
    payloads = documents.select(
        "experiment_id", exploded.alias("payload_id", "document")
    )
    columns = {
        "origin": F.lit("list"),
        "body": all_attributes(parse_record(F.col("document"))),
    }
    return conform_to_schema(payloads.withColumns(columns), "payloads")


def _read_folder_payloads(documents: DataFrame) -> DataFrame:
    payload_dir = F.regexp_replace(
        _extract_setting("payloadFolder"), r"\A(?:\./)+(?=.)|/+\z", ""
    )
    fs_root, parent_dir = (
        F.regexp_extract("path", pattern, 0)
        for pattern in (r"\w+:(//[^/]*)?", "(?s).*/")
    )
    base = (
        F.when(payload_dir.rlike(r"\A\w+:/"), "")
        .when(payload_dir.startswith("/"), fs_root)
        .otherwise(parent_dir)
    )
    folders = documents.filter(payload_dir != "").select(
        "experiment_id", F.concat(base, payload_dir).alias("root")
    )
    if folders.isEmpty():
        return empty_table(documents.sparkSession, "payloads")
    payloads = materialise(select_payload_files(list_files(folders, recursive=False)))
    return conform_to_schema(payloads.join(folders, "root"), "payloads")


def _extract_setting(key: str) -> Column:
    return as_text(F.col("record")[key])


def _cast_setting(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, AtomicType):
        return text.try_cast(data_type)
    return F.from_json(text, data_type)
