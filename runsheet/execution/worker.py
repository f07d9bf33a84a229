"""Executor-side code that calls and profiles user functions within a task."""

import json
import resource
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise
from operator import sub

import pyarrow as pa

Payload = dict[str, str | None]
UserFunction = Callable[[Payload | None], object]

PROFILE_SCHEMA = """
    attributes map<string,string>, error string, start_time bigint, end_time bigint,
    runtime bigint, elapsed_ms double, cpu_user_delta double, cpu_kernel_delta double,
    page_faults_delta bigint, context_switches_delta bigint, uuid string, invocations bigint,
    newcontainer int"""
ROWS_PER_BATCH = 1000

_as_json = json.JSONEncoder(default=str).encode


class Worker:
    """A task attempt, modelled as a container: a cold start on the first call, then warm reuse."""

    def __init__(self) -> None:
        self.uuid = str(uuid.uuid4())
        self.invocations = 0

    def call(self, function: UserFunction, payload: Payload | None) -> dict:
        """Call the function and return a `PROFILE_SCHEMA` row, even if it raises."""
        self.invocations += 1
        attributes = error = None
        start_time = time.time_ns() // 1_000_000
        start_usage = _get_resource_usage()
        start_counter = time.perf_counter()
        try:
            attributes = as_attributes(function(payload))
        except (Exception, SystemExit) as exc:
            error = described(exc)
        elapsed_ms = (time.perf_counter() - start_counter) * 1000
        cpu_user, cpu_kernel, page_faults, context_switches = map(
            sub, _get_resource_usage(), start_usage
        )
        end_time = max(time.time_ns() // 1_000_000, start_time)
        return {
            "attributes": attributes,
            "error": error,
            "start_time": start_time,
            "end_time": end_time,
            "runtime": end_time - start_time,
            "elapsed_ms": elapsed_ms,
            "cpu_user_delta": max(cpu_user, 0.0) * 1000,
            "cpu_kernel_delta": max(cpu_kernel, 0.0) * 1000,
            "page_faults_delta": page_faults,
            "context_switches_delta": context_switches,
            "uuid": self.uuid,
            "invocations": self.invocations,
            "newcontainer": int(self.invocations == 1),
        }


Caller = Callable[[Worker, object], Iterable[dict]]


def as_attributes(result: object) -> Payload:
    """Convert a function result to string attributes, storing a non-mapping under 'result'."""
    if not isinstance(result, Mapping):
        return {"result": _as_text(result)}
    return {
        _replace_surrogates(str(name)): _as_text(value)
        for name, value in result.items()
    }


def described(exc: BaseException) -> str:
    """Format an exception as its type name and message."""
    return _replace_surrogates(f"{type(exc).__name__}: {exc}")


def call_batches(
    batches: Iterator[pa.RecordBatch], caller: Caller, payload: str, added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply `caller` to each input row, emitting one row per call with `added` columns appended."""
    worker = Worker()
    for batch in batches:
        calls = (
            (row_index, call)
            for row_index, body in enumerate(_arrow_to_pylist(batch.column(payload)))
            for call in caller(worker, body)
        )
        while chunk := list(islice(calls, ROWS_PER_BATCH)):
            row_indices, results = zip(*chunk)
            inputs = batch.take(list(row_indices))
            outputs = pa.array(results, pa.struct(added)).flatten()
            names = inputs.schema.names + added.names
            yield pa.RecordBatch.from_arrays(inputs.columns + outputs, names)


def _get_resource_usage() -> tuple[float, float, int, int]:
    """Return CPU seconds, page faults and context switches for this process and its children."""
    self_usage, child_usage = map(
        resource.getrusage, (resource.RUSAGE_SELF, resource.RUSAGE_CHILDREN)
    )
    return (
        self_usage.ru_utime + child_usage.ru_utime,
        self_usage.ru_stime + child_usage.ru_stime,
        self_usage.ru_minflt + child_usage.ru_minflt,
        self_usage.ru_nvcsw
        + self_usage.ru_nivcsw
        + child_usage.ru_nvcsw
        + child_usage.ru_nivcsw,
    )


def _arrow_to_pylist(values: pa.Array) -> list:
    """Convert an Arrow array to a list by nesting level, which is much faster than row by row."""
    if pa.types.is_struct(values.type):
        return [
            dict(zip(values.type.names, row))
            for row in zip(*map(_arrow_to_pylist, values.flatten()))
        ]
    if not pa.types.is_nested(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    spans = [slice(*bounds) for bounds in pairwise(_arrow_to_pylist(values.offsets))]
    if pa.types.is_map(values.type):
        keys = _arrow_to_pylist(values.keys)
        items = _arrow_to_pylist(values.items)
        rows = (dict(zip(keys[span], items[span])) for span in spans)
    else:
        rows = map(_arrow_to_pylist(values.values).__getitem__, spans)
    return [
        row if is_valid else None
        for row, is_valid in zip(rows, _arrow_to_pylist(values.is_valid()))
    ]


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    return _replace_surrogates(
        str(value) if type(value) in (str, int) else _as_json(value)
    )


def _replace_surrogates(text: str) -> str:
    """Replace lone surrogates, which cannot be encoded as UTF-8 and would fail the whole task."""
    return text if text.isascii() else text.encode(errors="replace").decode()
