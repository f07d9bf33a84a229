"""Invoke a user function, or a chain of functions, for every row of a DataFrame.

Results are evaluated lazily, like any DataFrame: each action repeats the calls and measurements.
Write or `materialise` them to avoid recomputation. A retried task repeats its calls.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runsheet.execution.chains import STEP_SCHEMA, Chain, Workflow
from runsheet.execution.worker import PROFILE_SCHEMA, Caller, UserFunction, call_batches
from runsheet.session import task_count

# Limits how many calls a straggler task can delay or a failed task has to repeat.
CALLS_PER_TASK = 10_000


def get_task_count(spark: SparkSession, call_count: int) -> int:
    """Return the number of tasks to use for `call_count` calls, with at least one per core."""
    return max(task_count(spark), math.ceil(call_count / CALLS_PER_TASK))


def profile_calls(
    rows: DataFrame,
    function: UserFunction,
    payload: str = "body",
    tasks: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `function` with each row's payload as a dict and append the profiling columns.

    Return values are stored in `attributes` and exceptions in `error`. Rows are sorted by `order`
    within each partition before the calls are made.
    """

    def call_once(worker, body):
        return [worker.call(function, body)]

    return _invoke_per_row(
        _repartition_evenly(rows, tasks, order), call_once, payload, PROFILE_SCHEMA
    )


def run_chains(
    rows: DataFrame,
    chain: Chain | Workflow,
    payload: str = "body",
    tasks: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run a chain for each row, returning one profiled row per call with its step and request."""
    extra_ddl = f"{STEP_SCHEMA}, {PROFILE_SCHEMA}"
    return _invoke_per_row(
        _repartition_evenly(rows, tasks, order), chain.calls, payload, extra_ddl
    )


def _repartition_evenly(
    rows: DataFrame, tasks: int | None, order: Sequence[str]
) -> DataFrame:
    """Repartition round-robin, since cost depends on the number of calls, not on payload size."""
    repartitioned = rows.repartition(
        tasks or get_task_count(rows.sparkSession, rows.count())
    )
    return repartitioned.sortWithinPartitions(*order) if order else repartitioned


def _invoke_per_row(
    rows: DataFrame, caller: Caller, payload: str, extra_ddl: str
) -> DataFrame:
    extra_schema = StructType.fromDDL(extra_ddl)
    map_batches = partial(
        call_batches,
        caller=caller,
        payload=payload,
        added=to_arrow_schema(extra_schema),
    )
    return rows.mapInArrow(
        map_batches, StructType(rows.schema.fields + extra_schema.fields)
    )
