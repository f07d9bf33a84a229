"""Generate fuzzed copies of the sample tables that still satisfy their constraints.

All anomalies are synthetic: nulls, ties, hot keys, duplicate rows and corrupted text.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SLOT_KEYS = ["experiment_id", "memory_setting", "iteration", "thread_id", "run_no"]
# Table name -> (key columns, other non-nullable columns).
FUZZ_RULES = {
    "experiments": (
        ["experiment_id"],
        ["name", "function_names", "platform", "started_at"],
    ),
    "payloads": (["payload_id"], ["experiment_id", "origin"]),
    "runs": (["run_id"], [*SLOT_KEYS, "received_at"]),
    "responses": (
        ["call_id"],
        [*SLOT_KEYS, "client", "sent_at", "round_trip_time", "payload"],
    ),
    "run_files": (
        ["file_id"],
        ["experiment_id", "source", "folder", "file_name", "modified_at"],
    ),
    "reports": (["report_id"], ["experiment_id", "file_name"]),
    "call_log": (["line_id"], ["experiment_id", "line"]),
    "saved_keys": ([], ["experiment_id", "kind"]),
    "probes": (["probe_id"], ["experiment_id", "lang", "start_time"]),
    "proc_snapshots": (["probe_id", "kind", "poll_no"], ["taken_time"]),
    "order_csv_lines": (["file_name", "line_no"], ["uploaded_at", "line"]),
    "workflow_stages": (["stage_id", "experiment_id"], ["function_name"]),
    "stage_payloads": (["stage_payload_id"], ["stage_id", "origin"]),
}
TABLES_ALLOWING_DUPLICATES = ["responses", "saved_keys", "proc_snapshots"]

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "null",
        "n/a",
        "TRUE",
        "false",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "1e3",
        "0x1F",
        ".5",
        "5.",
    ],
    *["0", "007", "-3", "2.5", "-0.125", "0.005", "0.015", "1000000", "٣"],
    *["a,b", "a\tb", 'say "hi"', "it's", "back\\slash", "}{", ":", "é", "ｚ", "😀"],
]
EDGE_CASE_JSON = [
    *EDGE_CASE_STRINGS,
    None,
    True,
    False,
    0,
    1,
    -7,
    2.5,
    -0.75,
    [],
    [1, "a"],
    {},
    {"version": 1},
]
EDGE_CASE_DATES = [
    "2/29/2023",
    "2/29/2024",
    "02/03/2020",
    "13/1/2020",
    "1/1/20",
    "0/1/2020",
    "1-1-2020",
]


def write_fuzzed_tables(source: Path, target: Path, seed: int = 0) -> Path:
    """Write fuzzed copies of the tables in `source` to `target` and return `target`."""
    for name, (key_cols, required_cols) in FUZZ_RULES.items():
        rng = random.Random(f"{name}{seed}")
        original = pq.read_table(source / f"{name}.parquet")
        rows = original.to_pylist(maps_as_pydicts="strict")
        if key_cols:
            rows = list(
                {
                    tuple(row[column] for column in key_cols): row for row in rows
                }.values()
            )
        non_keys = [field for field in original.schema if field.name not in key_cols]
        source_rows = [dict(row) for row in rows]
        hot_row = rng.choice(source_rows)
        for row in rows:
            _fuzz_text(name, row, rng)
            if rng.random() < 1 / 3:
                row |= {
                    field.name: hot_row[field.name]
                    for field in non_keys
                    if rng.random() < 0.8
                }
            for field in non_keys:
                if rng.random() < 0.06:
                    fuzzed = _fuzz_value(rng.choice(source_rows)[field.name], rng)
                    row[field.name] = (
                        fuzzed
                        if field.name in required_cols
                        else rng.choice([fuzzed, None])
                    )
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )
    return target


def _fuzz_value(value: object, rng: random.Random) -> object:
    if value is None or isinstance(value, bool) or rng.random() < 0.4:
        return value
    if isinstance(value, str):
        return rng.choice([value.swapcase(), f"{value} ", *EDGE_CASE_STRINGS])
    if isinstance(value, int):
        return rng.choice([value - 1, value + 1] + [0, 1, 2, -1] * (abs(value) < 10**9))
    if isinstance(value, Decimal):
        return rng.choice([Decimal("0.01"), Decimal(0), -value])
    if isinstance(value, list):
        return rng.choice([[], value * 2, value[::-1], value[1:]])
    if isinstance(value, dict):
        sampled_keys = [key for key in value if rng.random() < 0.8]
        return {
            key: rng.choice([None, _fuzz_value(value[key], rng)])
            for key in sampled_keys
        }
    return value + timedelta(microseconds=rng.choice([-1, 1, 600_000_000]))


def _fuzz_text(name: str, row: dict, rng: random.Random) -> None:
    column = next(
        (column for column in ("body", "text", "line") if column in row), None
    )
    text = row.get(column)
    if not isinstance(text, str) or rng.random() < 0.6:
        return
    if name in ("run_files", "responses"):
        row[column] = _fuzz_json_record(text, rng)
    elif column == "line":
        row[column] = _fuzz_delimited_text(
            text, ",", EDGE_CASE_STRINGS + EDGE_CASE_DATES, rng
        ).replace("\n", "")
    else:
        row[column] = _fuzz_delimited_text(
            text, rng.choice("\n\n "), ["", ":", "x", "5"], rng
        )


def _fuzz_delimited_text(
    text: str, separator: str, edge_cases: list[str], rng: random.Random
) -> str:
    fields = text.split(separator)
    index = rng.randrange(len(fields))
    fields[index : index + 1] = rng.choice(
        [
            [],
            [rng.choice(edge_cases)],
            [rng.choice(edge_cases)],
            [fields[index], rng.choice(fields)],
        ]
    )
    return separator.join(fields)


def _fuzz_json_record(text: str, rng: random.Random) -> str:
    try:
        record, end = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return text
    if not isinstance(record, dict) or rng.random() < 0.15:
        return rng.choice(
            [
                f" \n{text}\r\n",
                text * 2,
                f"[{text}]",
                f"{text},",
                text[:-1] + ",}",
                "{}",
                text[:-1],
            ]
        )
    fuzzed_record = {
        key: rng.choice(EDGE_CASE_JSON) if rng.random() < 0.2 else value
        for key, value in record.items()
        if rng.random() < 0.95
    }
    return json.dumps(fuzzed_record, ensure_ascii=rng.random() < 0.5) + text[end:]
