"""Helpers for testing catalog queries on small inputs against hand-calculated results."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from runsheet import catalog
from runsheet.sources.tables import SCHEMAS
from tests.support import arrow_table, collect_tuples


def result_of(
    spark: SparkSession, folder: Path, name: str, **tables: list[dict]
) -> list[tuple]:
    """Run a catalog query and return its sorted rows, with fractional values as rounded floats.

    Omitted input tables default to empty.
    """
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, *tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    result_rows = collect_tuples(catalog.queries()[name](spark, str(folder)))
    return [tuple(map(_round_if_fractional, row)) for row in result_rows]


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build row dicts from space-separated `columns` and value tuples, applying `defaults`."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def _round_if_fractional(value: object) -> object:
    return round(float(value), 8) if isinstance(value, float | Decimal) else value
