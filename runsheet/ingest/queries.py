"""Ingestion jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.runs import ARRIVAL_ORDER, SLOT_KEYS
from runsheet.ingest import folders, normalise, responses, run_files, run_table, upserts
from runsheet.session import resolve_output_folder
from runsheet.sinks.stores import BACKFILL_BATCHES, split_by_arrival_time
from runsheet.sources.tables import read_repartitioned, read_table


def collect_responses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store valid client responses as runs, quarantine the rest, and return each call's outcome.

    One row per call. Clients wrap the function's record in their own output, and failures arrive
    as errors or truncated text. This job separates valid records, errors and malformed responses.
    """
    return responses.collect_responses(
        read_repartitioned(spark, tables, "responses"),
        read_table(spark, tables, "experiments"),
        resolve_output_folder(spark, output, "responses"),
    )


def audit_run_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid result files and return each file's status and the file it duplicates.

    One row per file. Use it to explain why a report counts fewer runs than a folder has files, and
    to find duplicate runs.
    """
    return run_files.audit_files(
        _files(spark, tables), resolve_output_folder(spark, output, "audit")
    )


def attribute_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the attributes in each language's records and flag the numeric ones.

    One row per language and attribute, with counts by value type. Use it to choose which
    attributes a report should group by, average or ignore.
    """
    return run_files.attribute_catalog(_files(spark, tables))


def normalise_run_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write records from all languages to a table with one schema and return its typed columns.

    One row per record with a version. Attribute names and CPU units differ between languages, so
    records must be normalised before they can be compared.
    """
    output = resolve_output_folder(spark, output, "normalised")
    records = normalise.write_normalised_records(_files(spark, tables), output)
    return records.select(
        "file_id",
        "lang",
        "container",
        "newcontainer",
        "function_memory",
        "total_memory",
        "boot_time",
        "start_time",
        "runtime",
        *(f"cpu_{state}_ms" for state in ("user", "kernel", "iowait", "steal")),
        "context_switches",
    )


def build_run_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert run files to a runs table, write it for downstream analyses, and return it.

    One row per parseable JSON file. CPU times stay in each language's native unit, following the
    convention of the runs table.
    """
    return run_table.write_run_table(
        _files(spark, tables),
        read_table(spark, tables, "experiments"),
        resolve_output_folder(spark, output, "runs"),
    )


def import_experiment_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Import each runner folder as a table of raw runs, and return the catalog of tables.

    One row per folder that contains runs. Each table has one column per attribute and can be
    loaded independently for analysis in a notebook.
    """
    return folders.import_folders(
        _files(spark, tables),
        read_table(spark, tables, "experiments"),
        resolve_output_folder(spark, output, "imported"),
    )


def load_tagged_runs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load runs saved by notebooks, with their tags, round trip time and latency.

    One row per parseable file. Tags label an experiment's runs so that several experiments can be
    compared in one table.
    """
    runs = folders.load_tagged_runs(
        _files(spark, tables),
        read_table(spark, tables, "experiments"),
        resolve_output_folder(spark, output, "tagged"),
    )
    return runs.drop(*run_files.FOLDER_KEYS, "file_name", "attributes")


def upsert_run_store(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Upsert all runs into a store keyed by call slot and return the stored runs.

    One row per slot, with the latest record received and the delivery count. Deduplication keeps
    retries and redeliveries from being counted as separate calls.
    """
    output = resolve_output_folder(spark, output, "run-store")
    for batch in split_by_arrival_time(
        read_table(spark, tables, "runs"), "received_at", batches
    ):
        upserts.upsert_runs(batch, output)
    columns = [
        *SLOT_KEYS,
        *ARRIVAL_ORDER,
        "uuid",
        "runtime",
        "deliveries",
        "first_received",
    ]
    return upserts.run_store(spark, output).table("runs", *columns).drop("received_at")


def merge_result_folders(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge each experiment's folders into a store keyed by file name and return the stored files.

    One row per experiment and file name. The latest parseable file is kept, so a corrupt copy
    never overwrites a valid one.
    """
    output = resolve_output_folder(spark, output, "result-store")
    for batch in split_by_arrival_time(_files(spark, tables), "modified_at", batches):
        upserts.merge_result_files(batch, output)
    columns = [
        "experiment_id",
        "name",
        *upserts.FILE_VERSION_ORDER,
        "folder",
        "uuid",
        "copies",
    ]
    return (
        upserts.result_store(spark, output).table("files", *columns).drop("modified_at")
    )


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "run_files")
