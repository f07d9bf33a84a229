"""Helpers for passing text to Python workers in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured. Does not affect results.

    A worker holds several copies of each batch of full documents while processing it.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession, return_type: str, batch_fn: Callable[[pa.Array], Iterable]
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes a batch and returns one value per row."""
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = batch_fn(values)
        return (
            results
            if isinstance(results, pa.Array)
            else pa.array(list(results), arrow_type)
        )

    return F.arrow_udf(process_batch, spark_type)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls converted to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def batch_by_bytes(texts: Iterable[bytes], target_bytes: int) -> Iterator[list[bytes]]:
    """Batch texts in order, yielding each batch as soon as it reaches `target_bytes`."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
