"""Run a subprocess to completion with low enough overhead to do so once per row.

`subprocess.run` sets up buffered files, a selector and a list of candidate executable paths for
every process. For short scripts, that setup costs almost as much as spawning the process.
"""

import os
import select
import signal
import subprocess
from collections.abc import Sequence

_READ_BYTES = 32 * 1024
# Python ignores these signals, so they must be reset to their defaults in child processes.
_IGNORED_SIGNALS = (signal.SIGPIPE, signal.SIGXFSZ)


def run_process(
    command: Sequence[str], stdin_data: bytes, timeout_seconds: float | None = None
) -> subprocess.CompletedProcess:
    """Run `command` with `stdin_data` as standard input, capturing stdout and stderr.

    Falls back to `subprocess.run` if a timeout is set, the input may not fit in a single pipe
    write, or `posix_spawn` cannot close file descriptors inherited from the worker.
    """
    can_spawn = hasattr(os, "POSIX_SPAWN_CLOSEFROM")
    if can_spawn and timeout_seconds is None and len(stdin_data) <= select.PIPE_BUF:
        return _run_directly(command, stdin_data)
    return subprocess.run(
        command,
        input=stdin_data,
        capture_output=True,
        timeout=timeout_seconds,
        check=False,
    )


def _run_directly(
    command: Sequence[str], stdin_data: bytes
) -> subprocess.CompletedProcess:
    (
        (stdin_read, stdin_write),
        (stdout_read, stdout_write),
        (stderr_read, stderr_write),
    ) = (os.pipe(), os.pipe(), os.pipe())
    try:
        os.write(stdin_write, stdin_data)
        pid = _spawn_process(command, stdin_read, stdout_write, stderr_write)
    except BaseException:
        _close_fds(stdout_read, stderr_read)
        raise
    finally:
        _close_fds(stdin_write, stdin_read, stdout_write, stderr_write)
    try:
        captured_output = _read_to_end(stdout_read, stderr_read)
    except BaseException:
        os.kill(pid, signal.SIGKILL)
        raise
    finally:
        _close_fds(stdout_read, stderr_read)
        _, status = os.waitpid(pid, 0)
    return subprocess.CompletedProcess(
        command, os.waitstatus_to_exitcode(status), *captured_output
    )


def _spawn_process(command: Sequence[str], *stdio_fds: int) -> int:
    """Spawn a process with the worker's environment and only `stdio_fds` open."""
    file_actions = [
        (os.POSIX_SPAWN_DUP2, fd, target_fd) for target_fd, fd in enumerate(stdio_fds)
    ]
    file_actions.append((os.POSIX_SPAWN_CLOSEFROM, len(stdio_fds)))
    return os.posix_spawnp(
        command[0], command, None, file_actions=file_actions, setsigdef=_IGNORED_SIGNALS
    )


def _read_to_end(*fds: int) -> list[bytes]:
    """Read all pipes to EOF, polling them together to avoid a deadlock on a full pipe."""
    chunks = {fd: [] for fd in fds}
    open_count = len(fds)
    poller = select.poll()
    for fd in fds:
        poller.register(fd, select.POLLIN)
    while open_count:
        for fd, _ in poller.poll():
            if chunk := os.read(fd, _READ_BYTES):
                chunks[fd].append(chunk)
            else:
                poller.unregister(fd)
                open_count -= 1
    return [b"".join(chunks[fd]) for fd in fds]


def _close_fds(*fds: int) -> None:
    for fd in fds:
        os.close(fd)
