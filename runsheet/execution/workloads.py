"""Small workloads that serve as cluster smoke tests and examples of user code."""

import math

import numpy as np

from runsheet.execution.chains import Chain
from runsheet.execution.scripts import Script
from runsheet.execution.worker import Payload

SUM_MODULUS = 1_000_003
HALVING_TARGET = 1000


def _parse_calcs(payload: Payload | None, max_digits: int) -> int:
    text = (payload or {}).get("calcs") or ""
    if not (text.isascii() and text.isdigit() and len(text) <= max_digits):
        raise ValueError(f"calcs must be 1 to {max_digits} digits")
    return int(text)


def count_primes(payload: Payload | None) -> int:
    """Count the primes up to and including `calcs`."""
    limit = _parse_calcs(payload, 6)
    is_prime = np.ones(limit + 1, dtype=bool)
    is_prime[:2] = False
    for factor in range(2, math.isqrt(limit) + 1):
        if is_prime[factor]:
            is_prime[factor * factor :: factor] = False
    return int(np.count_nonzero(is_prime))


def modular_sum(payload: Payload | None) -> int:
    """Return 1 + 2 + ... + `calcs`, modulo the prime `SUM_MODULUS`."""
    limit = _parse_calcs(payload, 9)
    return limit * (limit + 1) // 2 % SUM_MODULUS


def double_and_increment(payload: Payload | None) -> dict:
    """Return twice `calcs` as the result and increment `calcs` for the next workflow stage."""
    calcs = _parse_calcs(payload, 9)
    return {"calcs": calcs + 1, "result": 2 * calcs}


def echo_record(payload: Payload | None) -> dict:
    """Simulate a deployed function that returns its request merged with its own run record."""
    runtime = _parse_calcs(payload, 9) % 97
    record = {
        "lang": "remote",
        "uuid": f"c{payload['calcs']}",
        "newcontainer": 0,
        "runtime": runtime,
    }
    return payload | record


def _add_name_length(request: Payload) -> int:
    return int(request["calcs"]) + len(request.get("name") or "")


def _halve(request: Payload) -> int:
    return int(request["calcs"]) // 2


def _triple_plus_one(request: Payload) -> int:
    return 3 * int(request["calcs"]) + 1


def _halving_rule(stage: int, request: Payload, output: Payload) -> int | None:
    """Halve until at most `HALVING_TARGET`, or skip to the last stage if `name` is 'End'."""
    if stage == 0:
        return 2 if request.get("name") == "End" else 1
    if stage == 1:
        return 1 if int(output["result"]) > HALVING_TARGET else 2
    return None


HALVING_CHAIN = Chain(
    [_add_name_length, _halve, _triple_plus_one],
    _halving_rule,
    transitions={"result": "calcs"},
)

# Doubles `calcs` and echoes `name`. Written in awk because each payload spawns a process,
# and awk starts about twenty times faster than Python.
_DOUBLING_PROGRAM = r"""
{
    rest = $0
    while (match(rest, /"([^"\\]|\\.)*"|null/)) {
        token = substr(rest, RSTART, RLENGTH)
        rest = substr(rest, RSTART + RLENGTH)
        if (key == "") { key = token } else { member[key] = token; key = "" }
    }
    calcs = member["\"calcs\""]
    name = member["\"name\""] == "" ? "null" : member["\"name\""]
    if (calcs ~ /^"[0-9]+"$/ && length(calcs) <= 11) {
        printf "{\"doubled\": %d, \"name\": %s}", 2 * substr(calcs, 2), name
    } else {
        printf "no calcs"
        printf "bad input" > "/dev/stderr"
    }
}
"""
DOUBLING_SCRIPT = Script(["awk", _DOUBLING_PROGRAM])
