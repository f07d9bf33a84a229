"""Corpus table readers and helpers for adding operator results to documents.

Operators preserve all input rows, including duplicates, and all columns. A result column overwrites
an input column of the same name; no other column names are reserved.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.sources.tables import repartition_if_needed

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Sentinel that makes documents with a null id sort last.
MAX_DOC_ID = 2**63 - 1

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents` (`DOCUMENT_COLUMNS`), `pages` (page_id, url) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    return repartition_if_needed(
        documents, f"{corpus_dir}/documents.parquet", F.col("doc_id")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` maps to `fold`. Null ids belong to every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def document_key(*extra_cols: str) -> Column:
    """Build a join key from the id and a content hash that distinguishes rows with the same id."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64("text", *extra_cols).alias("variant"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing
    )


def with_derived_columns(
    df: DataFrame, value: Column, columns: ColumnsBuilder
) -> DataFrame:
    """Compute `value` once per row and add the columns that are derived from it."""
    name = unused_column_name(df)
    return df.withColumn(name, value).withColumns(dict(columns(F.col(name)))).drop(name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    names = df.select(struct_col).schema[0].dataType.names
    return with_derived_columns(
        df, struct_col, lambda fields: {name: fields[name] for name in names}
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, columns: ColumnsBuilder
) -> DataFrame:
    """Left-join `lookup_df` on `join_key` and add columns derived from the matching row.

    `lookup_df` must be unique on its `key` column. `columns` receives the matching row as a
    struct, or null if there is no match.
    """
    key_col = unused_column_name(df)
    keyed = df.withColumn(key_col, join_key)
    lookup_col = unused_column_name(keyed)
    lookup_row = F.col(lookup_col)
    joined = keyed.join(
        lookup_df.select(F.struct("*").alias(lookup_col)),
        F.col(key_col) == lookup_row["key"],
        "left",
    )
    return joined.withColumns(dict(columns(lookup_row))).drop(key_col, lookup_col)
