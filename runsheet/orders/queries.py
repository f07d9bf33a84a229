"""Entry points that run the order jobs against a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.orders import jobs
from runsheet.orders.parsing import round_to_cents
from runsheet.session import resolve_output_folder
from runsheet.sinks.stores import BACKFILL_BATCHES, split_by_arrival_time
from runsheet.sources.tables import read_repartitioned


def validate_order_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each order file and report its first error, if any.

    Returns one row per file with counts of headers, sales, invalid lines and duplicate orders, so
    that an invalid export can be sent back.
    """
    return jobs.validate_order_files(_read_order_lines(spark, tables))


def transform_order_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a transformed copy of each order file and return its sales.

    Returns one row per file and order, keeping the first occurrence, with the full priority name,
    the days until shipping and the gross margin.
    """
    sales = jobs.transform_order_files(
        _read_order_lines(spark, tables), resolve_output_folder(spark, output, "sales")
    )
    return sales.select(
        "file_name",
        "order_id",
        "region",
        "country",
        "priority",
        "order_date",
        "ship_date",
        "units",
        round_to_cents("revenue"),
        round_to_cents("profit"),
        "processing_days",
        "gross_margin",
        "output_file",
    )


def merge_order_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Merge all order files into a store, deduplicated by order, and return its contents.

    Returns one row per order across all files. The earliest uploaded sale is kept; later
    amendments do not overwrite it.
    """
    output = resolve_output_folder(spark, output, "order-store")
    for batch in split_by_arrival_time(
        _read_order_lines(spark, tables), "uploaded_at", batches
    ):
        jobs.merge_order_batch(batch, output)
    revenue = round_to_cents("revenue")
    stored_orders = jobs.read_stored_orders(
        spark, output, "country", "ship_date", revenue, "gross_margin"
    )
    return stored_orders.select(
        "order_id",
        "file_name",
        "line_no",
        "country",
        "ship_date",
        "revenue",
        "gross_margin",
        "files",
    )


def _read_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "order_csv_lines")
