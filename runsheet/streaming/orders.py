"""Streaming transformation of order files, with running totals per file and priority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runsheet.operators.joins import join_lookup
from runsheet.orders.jobs import FILE_ORDER_KEYS, first_in_file
from runsheet.orders.parsing import (
    AMOUNT_DIGITS,
    bad_lines,
    round_to_cents,
    classify_lines,
    sales,
)
from runsheet.session import materialise
from runsheet.sinks.stores import Store, keep_all, min_max_filter
from runsheet.streaming.views import is_next_batch, start

TOTALS_KEY = ["file_name", "priority"]
MEASURE_COLUMNS = ["revenue", "profit", "processing_days"]
_TOTALS_INPUT_COLUMNS = [*FILE_ORDER_KEYS, "line_no", "priority", *MEASURE_COLUMNS]


def sales_store(spark: SparkSession, path: str) -> Store:
    """Return the store of transformed `sales`, their `totals` and a `quarantine` of bad lines."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ["orders", *MEASURE_COLUMNS])
        return deltas.groupBy(*TOTALS_KEY).agg(*sums)

    return Store(
        spark,
        f"{path}/store",
        sales=first_in_file,
        totals=sum_deltas,
        quarantine=keep_all,
    )


def read_running_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read running totals of orders, revenue, profit and processing days per file and priority."""
    return (
        sales_store(spark, path)
        .table("totals")
        .filter(F.col("orders") > 0)
        .withColumns(
            {
                name: round_to_cents(name, "decimal(28,2)")
                for name in ("revenue", "profit")
            }
        )
    )


def stream_order_files(
    lines: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the `sales_store` at `path`."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: apply_order_batch(batch, batch_id, path)
    )
    return start(writer, path, trigger_interval)


def apply_order_batch(lines: DataFrame, batch_id: int, path: str) -> None:
    """Commit a micro-batch to the store, skipping it if it is already committed.

    A file can span batches, so an earlier line for an order may arrive after a later one was
    counted. The stored sale is then retracted from the totals and replaced by the earlier line.
    """
    store = sales_store(lines.sparkSession, path)
    if not is_next_batch(store, batch_id):
        return
    classified_lines = materialise(
        classify_lines(lines, digits=dict.fromkeys(MEASURE_COLUMNS[:2], AMOUNT_DIGITS))
    )
    new_sales = sales(classified_lines).select(*_TOTALS_INPUT_COLUMNS)
    matched_sales = new_sales.limit(0)
    if batch_id:
        stored_sales = store.table("sales", *_TOTALS_INPUT_COLUMNS).filter(
            min_max_filter(classified_lines, "file_name")
        )
        batch_keys = new_sales.select(*FILE_ORDER_KEYS).distinct()
        matched_sales = materialise(
            join_lookup(stored_sales, batch_keys, FILE_ORDER_KEYS, "left_semi")
        )
    deduplicated_sales = first_in_file(new_sales.unionByName(matched_sales)).withColumn(
        "orders", F.lit(1)
    )
    retractions = matched_sales.withColumns(
        {"orders": F.lit(-1)} | {name: -F.col(name) for name in MEASURE_COLUMNS}
    )
    deltas = deduplicated_sales.unionByName(retractions).select(
        *TOTALS_KEY, "orders", *MEASURE_COLUMNS
    )
    store.commit(
        sales=sales(classified_lines),
        totals=deltas,
        quarantine=bad_lines(classified_lines),
    )
