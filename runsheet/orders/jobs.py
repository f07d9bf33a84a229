"""Jobs that validate, transform and merge order files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import null_if_empty
from runsheet.operators.joins import join_lookup
from runsheet.operators.rows import first_per_group
from runsheet.operators.slices import slice_skewed_groups
from runsheet.orders.parsing import (
    LINE_SCHEMA,
    MONEY_DIGITS,
    bad_lines,
    field_text,
    is_invalid_line,
    is_sale,
    classify_lines,
    sales,
)
from runsheet.session import run_concurrently, materialise, get_shuffle_partitions
from runsheet.sinks.folders import Folder
from runsheet.sinks.keyed import write_named
from runsheet.sinks.plain import write_plain
from runsheet.sinks.stores import Store
from runsheet.sources.files import read_order_files

FILE_ORDER_KEYS = ["order_key", "file_name"]
ARRIVAL_ORDER = ["uploaded_at", "file_name", "line_no"]


def validate_order_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by type, whether all lines are valid, and its first error."""
    outcome = F.col("outcome")
    bad_line_no = F.when(is_invalid_line(), F.col("line_no"))
    distinct_orders = F.count_distinct(F.when(is_sale(), F.col("order_key")))
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(outcome == "header").alias("headers"),
            F.count_if(is_sale()).alias("sales"),
            F.count(bad_line_no).alias("bad_lines"),
            (F.count_if(is_sale()) - distinct_orders).alias("repeated_orders"),
            (F.count(bad_line_no) == 0).alias("accepted"),
            F.min(bad_line_no).alias("first_bad_line"),
            F.min_by(outcome, bad_line_no).alias("first_fault"),
        )
    )


def first_in_file(sold: DataFrame) -> DataFrame:
    """Deduplicate sales by order id within each file, keeping the earliest line."""
    return first_per_group(sold, FILE_ORDER_KEYS, ["line_no"])


def output_file_name(file_name: Column | str) -> Column:
    """Return the name of a transformed file: 'orders.csv' becomes 'orders-et.csv'."""
    return F.regexp_replace(file_name, r"(?s)\A(.*?)(\.[^.]*+)?\z", "$1-et$2")


def transform_order_folder(
    spark: SparkSession, folder: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Transform the order files under `folder`; see `transform_order_files`."""
    return transform_order_files(read_order_files(spark, folder), output, strict=strict)


def transform_order_files(
    lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Publish each file's transformed `sales` as CSV and write invalid lines to `quarantine`.

    With `strict`, a file with any invalid line is not transformed. The new output version replaces
    the previous one. Returns the sales with their `output_file`.
    """
    spark = lines.sparkSession
    digits = {"revenue": MONEY_DIGITS, "profit": MONEY_DIGITS}
    classified_df = materialise(
        classify_lines(lines, integers=["order_id", "units"], digits=digits)
    )
    sale_lines = classified_df.filter(is_sale())
    if strict:
        invalid_files = bad_lines(classified_df).select("file_name").distinct()
        sale_lines = materialise(
            join_lookup(sale_lines, invalid_files, ["file_name"], "left_anti")
        )
    deduped_df = materialise(
        _deduplicate_sales_by_file(sale_lines).withColumn(
            "output_file", output_file_name("file_name")
        )
    )
    write_sales = partial(
        write_named,
        name="output_file",
        order=["line_no"],
        columns=_csv_columns(),
        already_dealt=True,
    )
    with Folder(spark, output).next_edition() as staging_dir:
        run_concurrently(
            spark,
            partial(
                write_sales, sales(deduped_df, keep_fields=True), staging_dir / "sales"
            ),
            partial(write_plain, bad_lines(classified_df), staging_dir / "quarantine"),
        )
    return sales(deduped_df)


def order_store(spark: SparkSession, path: str) -> Store:
    """Open the store of first-uploaded `orders`, their file `mentions` and `quarantine` lines.

    All three merges are idempotent and order-independent, so lines can be replayed in any order.
    """
    return Store(
        spark,
        path,
        orders=lambda sold: first_per_group(sold, ["order_id"], ARRIVAL_ORDER),
        mentions=lambda df: df.distinct(),
        quarantine=lambda df: df.distinct(),
    )


def merge_order_batch(lines: DataFrame, path: str) -> None:
    """Merge a batch of lines into an `order_store`."""
    classified_df = materialise(
        classify_lines(lines, integers=["order_id"], digits={"revenue": MONEY_DIGITS})
    )
    sale_lines = classified_df.filter(is_sale())
    merged_tables = {"orders": _deduplicate_sales(sale_lines)}
    order_store(lines.sparkSession, path).commit(
        merged_tables,
        orders=sales(classified_df),
        mentions=sale_lines.select(*FILE_ORDER_KEYS),
        quarantine=bad_lines(classified_df),
    )


def read_stored_orders(
    spark: SparkSession, path: str, *fields: Column | str
) -> DataFrame:
    """Read each order in an `order_store` with `fields` (default: all) and its `files` count."""
    store = order_store(spark, path)
    columns = ["order_id", *ARRIVAL_ORDER, *fields] if fields else []
    file_counts = (
        store.table("mentions").groupBy(_order_id()).agg(F.count("*").alias("files"))
    )
    return store.table("orders", *columns).join(file_counts, "order_id")


def _order_id() -> Column:
    return F.col("order_key").cast("bigint").alias("order_id")


def _deduplicate_sales(sold: DataFrame) -> DataFrame:
    """Return each order's first sale, deduplicating before parsing as raw lines are far smaller."""
    raw_lines = sold.select(_order_id(), "*").drop("outcome", "order_key")
    classification_cols = {
        "outcome": F.lit("sale"),
        "order_key": F.col("order_id").cast("string"),
    }
    return sales(
        first_per_group(raw_lines, ["order_id"], ARRIVAL_ORDER).withColumns(
            classification_cols
        )
    )


def _deduplicate_sales_by_file(sold: DataFrame) -> DataFrame:
    """Apply `first_in_file` to materialised sales and partition the result for `write_named`.

    One shuffle by file serves both deduplication and writing. A skewed file is too large for one
    task, so it is deduplicated across all tasks and then range-partitioned by line number.
    """
    num_partitions = get_shuffle_partitions(sold.sparkSession)
    boundaries = slice_skewed_groups(sold, ["file_name"], ["line_no"])
    if not boundaries:
        return first_in_file(sold.repartition(num_partitions, "file_name"))
    sliced_df = boundaries.sliced(sold)
    is_skewed = boundaries.is_cut().eqNullSafe(True)
    unskewed_df = sliced_df.filter(~is_skewed).drop("_group", "_slice")
    skewed_df = sliced_df.filter(is_skewed).drop("_group")
    deduped_files = first_in_file(unskewed_df.repartition(num_partitions, "file_name"))
    deduped_slices = (
        first_in_file(skewed_df)
        .repartitionById(boundaries.count + 1, "_slice")
        .drop("_slice")
    )
    return deduped_files.unionByName(deduped_slices)


def _csv_columns() -> list[Column]:
    def format_field(name: str, field_type: str) -> Column:
        if field_type == "date":
            year = F.lpad(F.year(name).cast("string"), 4, "0")
            return F.concat_ws("/", F.month(name), F.day(name), year)
        # Convert empty strings to null so the CSV writer does not quote them.
        return (
            field_text(name)
            if field_type == "amount"
            else null_if_empty(F.col(name).cast("string"))
        )

    return [
        *(
            format_field(name, field_type).alias(header)
            for name, field_type, header in LINE_SCHEMA
        ),
        F.col("processing_days").alias("Order Processing Time"),
        F.col("gross_margin").alias("Gross Margin"),
    ]
