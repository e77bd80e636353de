"""Run an external search program on a single structure."""

import hashlib
import os
import select
import shutil
import signal
import subprocess
import tempfile
import time
from collections.abc import Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass, replace
from importlib import resources
from pathlib import Path
from typing import NamedTuple

from foldcensus.filesystem import MAX_NAME_BYTES, Folder, escape_name
from foldcensus.functions.names import HIT_FILE_SUFFIX, STRUCTURE_SUFFIX

# Conventional shell exit codes for a command that timed out or could not be started.
EXIT_TIMED_OUT = 124
EXIT_NOT_STARTED = 127

_PIPE_BYTES = 1 << 16
_MAX_POLL_SECONDS = 3600


class SearchResult(NamedTuple):
    """The result of one search. ``files`` holds a ``(suffix, content)`` pair per output file."""

    exit_code: int
    stdout: str = ""
    stderr: str = ""
    files: Sequence[tuple[str, bytes]] = ()


@dataclass(frozen=True)
class SearchCommand:
    """A search program with its arguments and a timeout in seconds.

    Arguments may contain three placeholders:

    - ``{input}``: the structure file path. If omitted, the structure is piped to stdin.
    - ``{output}``: the output file prefix, to which the program appends ``_search.tsv`` for the hit
      file. If omitted, the hit file is read from stdout.
    - ``{scratch}``: a directory for the program's temporary files.

    The last two point into a temporary directory created for each attempt. If ``executable`` is
    not set, the first argument names the program.
    """

    argv: Sequence[str]
    time_limit: float
    executable: str | None = None

    def fingerprint(self) -> str:
        """Return a hash of the arguments that identifies this command's results."""
        return hashlib.sha256("\0".join(self.argv).encode()).hexdigest()[:16]

    def needs_files(self) -> bool:
        return any(map(self._mentions, ("{input}", "{output}", "{scratch}")))

    def located(self) -> "SearchCommand":
        """Return a copy with the executable resolved on this node, avoiding repeated PATH lookups."""
        return replace(self, executable=self.executable or shutil.which(self.argv[0]))

    def run(
        self, structure_id: str, structure: Path | bytes | None, scratch_dir: str
    ) -> SearchResult:
        """Search one structure, given as a path or bytes. Search failures are returned, not raised."""
        if structure is None or (
            isinstance(structure, Path) and not os.access(structure, os.R_OK)
        ):
            return SearchResult(
                EXIT_NOT_STARTED, stderr="the structure file cannot be read"
            )
        if not self.needs_files():
            return self._execute(self.argv, structure)
        stem = escape_name(structure_id)
        if len((stem + STRUCTURE_SUFFIX).encode()) > MAX_NAME_BYTES:
            return SearchResult(
                EXIT_NOT_STARTED, stderr="the id is too long for a file name"
            )
        os.makedirs(scratch_dir, exist_ok=True)
        with tempfile.TemporaryDirectory(
            dir=scratch_dir, ignore_cleanup_errors=True
        ) as attempt_dir:
            if isinstance(structure, bytes):
                content, structure = structure, Path(
                    attempt_dir, stem + STRUCTURE_SUFFIX
                )
                structure.write_bytes(content)
            output_folder = Folder(f"{attempt_dir}/output")
            scratch_folder = Folder(f"{attempt_dir}/scratch")
            output_folder.create()
            scratch_folder.create()
            argv = [
                argument.replace("{scratch}", scratch_folder.path)
                .replace("{input}", str(structure))
                .replace("{output}", f"{output_folder.path}/{stem}")
                for argument in self.argv
            ]
            result = self._execute(
                argv, b"" if self._mentions("{input}") else structure
            )
            file_names = sorted(
                name for name in output_folder.files() if name.startswith(structure_id)
            )
            output_files = [
                (name.removeprefix(structure_id), output_folder.read(name))
                for name in file_names
            ]
            return result._replace(files=[*result.files, *output_files])

    def _mentions(self, placeholder: str) -> bool:
        return any(placeholder in argument for argument in self.argv)

    def _execute(self, argv: Sequence[str], stdin: Path | bytes) -> SearchResult:
        stdin = stdin.read_bytes() if isinstance(stdin, Path) else stdin
        pipes = dict.fromkeys(("stdin", "stdout", "stderr"), subprocess.PIPE)
        try:
            process = subprocess.Popen(
                argv,
                bufsize=0,
                executable=self.executable,
                start_new_session=True,
                **pipes,
            )
        except OSError as error:
            return SearchResult(EXIT_NOT_STARTED, stderr=str(error))
        with process:
            try:
                stdout, stderr = _communicate(process, stdin, self.time_limit)
            except subprocess.TimeoutExpired as exc:
                # The program runs in its own process group, so this also kills its child processes.
                with suppress(ProcessLookupError):
                    os.killpg(process.pid, signal.SIGKILL)
                message = f"\nstopped after {self.time_limit:g} seconds"
                return SearchResult(
                    EXIT_TIMED_OUT,
                    _decode_output(exc.stdout),
                    _decode_output(exc.stderr) + message,
                )
        if process.returncode or self._mentions("{output}"):
            return SearchResult(
                process.returncode, _decode_output(stdout), _decode_output(stderr)
            )
        return SearchResult(
            0,
            stderr=_decode_output(stderr),
            files=[(HIT_FILE_SUFFIX, stdout)] * bool(stdout),
        )


def _communicate(
    process: subprocess.Popen, stdin: bytes, time_limit: float
) -> tuple[bytes, bytes]:
    """Like ``process.communicate``, but detect process exit through a pidfd where supported.

    With a timeout, the standard library polls in a sleep loop once the process has closed its
    output. That adds about as much latency as a fast search takes to run.
    """
    deadline = time.monotonic() + time_limit
    stdin_fd = process.stdin.fileno()
    remaining_input = memoryview(stdin)
    os.set_blocking(stdin_fd, False)
    chunks_by_fd = {process.stdout.fileno(): [], process.stderr.fileno(): []}
    pending_fds = {stdin_fd, *chunks_by_fd}
    poller = select.poll()
    with ExitStack() as stack:
        with suppress(AttributeError, OSError):
            pending_fds.add(pidfd := os.pidfd_open(process.pid))
            stack.callback(os.close, pidfd)
        for fd in pending_fds:
            poller.register(fd, select.POLLOUT if fd == stdin_fd else select.POLLIN)
        while pending_fds and (remaining_seconds := deadline - time.monotonic()) > 0:
            for fd, _ in poller.poll(1000 * min(remaining_seconds, _MAX_POLL_SECONDS)):
                if fd == stdin_fd:
                    if remaining_input := _write_to_pipe(stdin_fd, remaining_input):
                        continue
                    process.stdin.close()
                elif fd in chunks_by_fd and (chunk := os.read(fd, _PIPE_BYTES)):
                    chunks_by_fd[fd].append(chunk)
                    continue
                poller.unregister(fd)
                pending_fds.remove(fd)
    stdout, stderr = map(b"".join, chunks_by_fd.values())
    if not pending_fds:
        with suppress(subprocess.TimeoutExpired):
            process.wait(deadline - time.monotonic())
            return stdout, stderr
    raise subprocess.TimeoutExpired(process.args, time_limit, stdout, stderr)


def _write_to_pipe(fd: int, content: memoryview) -> memoryview:
    """Write as much as the pipe accepts and return the remaining bytes.

    The program may close stdin early, in which case the remaining bytes are discarded.
    """
    try:
        return content[os.write(fd, content) :]
    except BrokenPipeError:
        return content[:0]


def _decode_output(output: bytes | None) -> str:
    return (output or b"").decode(errors="replace")


def dry_run_command(time_limit: float = 600) -> SearchCommand:
    """Return a fast stub of the search program, for dry runs that use little cluster time."""
    program = resources.files(__package__).joinpath("dry_run.awk").read_text()
    return SearchCommand(("awk", program), time_limit)
