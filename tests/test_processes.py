"""Tests that `run_process` matches `subprocess.run` and leaks no processes or file descriptors."""

import os
import subprocess

import pytest

from runsheet.execution import processes
from runsheet.execution.processes import run_process
from runsheet.execution.scripts import Script

needs_spawn = pytest.mark.skipif(
    not hasattr(os, "POSIX_SPAWN_CLOSEFROM"),
    reason="posix_spawn cannot close files here",
)


def list_open_fds():
    return sorted(os.listdir("/dev/fd"))


@needs_spawn
def test_script_spawns_one_process_per_payload_without_popen(monkeypatch):
    monkeypatch.delattr(subprocess, "Popen")
    script = Script(["sh", "-c", "printf %s $$"])
    assert len({script({"name": "same"})["standard_output"] for _ in range(3)}) == 3


@pytest.mark.parametrize("size", [0, 4096, 4097, 300_000])
@pytest.mark.parametrize(
    "program",
    [
        "cat",
        "cat /dev/stdin >&2",
        "exit 3",
        "kill -TERM $$",
        "head -c 300000 /dev/zero >&2; head -c 300000 /dev/zero; cat",
        "yes | head -n 1",
        "echo a >&2; echo b > /dev/stderr",
        "exec >&- 2>&-; sleep 0.05; exit 4",
        "(sleep 0.05; echo late) &",
        'printf "$GREETING"; pwd',
    ],
)
def test_run_process_result_matches_subprocess(monkeypatch, program, size):
    monkeypatch.setenv("GREETING", "hello")
    command = ["sh", "-c", program]
    stdin_bytes = b"x" * size
    expected = subprocess.run(
        command, input=stdin_bytes, capture_output=True, check=False
    )
    assert vars(run_process(command, stdin_bytes)) == vars(expected)


@pytest.mark.parametrize("command", [["no-such-command"], ["/"], [os.devnull]])
def test_run_process_spawn_error_matches_subprocess(command):
    with pytest.raises(OSError) as expected_error:
        subprocess.run(command, check=False)
    with pytest.raises(expected_error.type) as actual_error:
        run_process(command, b"")
    assert str(actual_error.value) == str(expected_error.value)


def test_file_descriptors_are_not_inherited_or_leaked(tmp_path):
    with (tmp_path / "private").open("w") as private_file:
        os.set_inheritable(private_file.fileno(), True)
        fds_before = list_open_fds()
        assert (
            run_process(
                ["test", "-e", f"/dev/fd/{private_file.fileno()}"], b""
            ).returncode
            == 1
        )
        with pytest.raises(FileNotFoundError):
            run_process(["no-such-command"], b"")
        assert list_open_fds() == fds_before


@needs_spawn
def test_interrupt_terminates_child_process(monkeypatch):
    child_pids = []

    def record_pid_and_interrupt(stdout_fd, _):
        child_pids.append(int(os.read(stdout_fd, 100)))
        raise KeyboardInterrupt

    monkeypatch.setattr(processes, "_read_to_end", record_pid_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_process(["sh", "-c", "echo $$; exec sleep 30"], b"")
    with pytest.raises(ProcessLookupError):
        os.kill(child_pids[0], 0)
