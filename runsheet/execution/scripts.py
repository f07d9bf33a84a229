"""Wrap external scripts as callable user functions."""

import json
import subprocess
from collections.abc import Sequence
from dataclasses import dataclass

from runsheet.execution.processes import run_process
from runsheet.execution.worker import Payload


@dataclass(frozen=True)
class Script:
    """A callable that runs `command` once per payload, passing the payload as JSON.

    The JSON is sent to stdin, or appended as the last argument if `as_argument` is set. No shell is
    used, so payload text is never interpreted. If the script prints a JSON object, its fields
    become attributes; any other output is stored as `standard_output`. `error_output` and
    `exit_code` are always included. The command must be available on every executor.

    There is no timeout unless `timeout_seconds` is set. On timeout, the script is killed, its
    partial output is kept, the exit code is null and `ended_by` records the reason.
    """

    command: Sequence[str]
    as_argument: bool = False
    timeout_seconds: float | None = None

    def __call__(self, payload: Payload | None) -> dict:
        payload_json = json.dumps(payload)
        try:
            result = run_process(
                (
                    [*self.command, payload_json]
                    if self.as_argument
                    else list(self.command)
                ),
                b"" if self.as_argument else payload_json.encode(),
                self.timeout_seconds,
            )
            exit_status = {"exit_code": result.returncode}
        except subprocess.TimeoutExpired as exc:
            result = exc
            exit_status = {
                "exit_code": None,
                "ended_by": f"time limit of {self.timeout_seconds} s",
            }
        stdout, stderr = (
            (data or b"").decode(errors="replace")
            for data in (result.stdout, result.stderr)
        )
        return _parse_stdout(stdout) | {"error_output": stderr} | exit_status


def _parse_stdout(stdout: str) -> dict:
    try:
        parsed = json.loads(stdout)
    except ValueError:
        parsed = None
    return parsed if isinstance(parsed, dict) else {"standard_output": stdout}
