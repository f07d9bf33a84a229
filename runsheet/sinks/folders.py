"""Versioned output folders with atomic publishing.

Output is written to a hidden staging folder and renamed on success. The rename is atomic on the
same file systems as streaming checkpoints. Each job run publishes the next numbered version, or
*edition*, of its output. Readers use the latest edition, so a rerun supersedes earlier output
without deleting it, and a failed run leaves the previous edition current.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_EDITION_DIGITS = 8


class Folder:
    """A path on any file system that Spark can access. `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    # PySpark has no file system API of its own, so this class uses Hadoop's.
    @cached_property
    def _hadoop(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._hadoop)

    def matches(self) -> list["Folder"]:
        """Expand the path as a glob and return the matching files and folders, fully qualified."""
        statuses = self._files.globStatus(self._hadoop) or []
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return (
            self._files.getContentSummary(self._hadoop).getLength()
            if self.exists()
            else 0
        )

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in this folder."""
        with closing(self._files.create((self / name)._hadoop, False)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file from this folder."""
        with closing(self._files.open((self / name)._hadoop)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def publishing(self, name: str, *, resume: str | None = None) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to `self / name` if the block succeeds.

        `resume` is a fingerprint of the input. If given, any staging folder left by an interrupted
        attempt on the same input is reused.
        """
        staging = self / f"_draft-{name}-{resume or uuid.uuid4().hex}"
        self._files.mkdirs(staging._hadoop)
        yield staging
        target = self / name
        if target.exists():
            raise FileExistsError(f"{target.path} was published by another job")
        if not self._files.rename(staging._hadoop, target._hadoop):
            raise OSError(f"Could not publish {target.path}")

    def publish_once(
        self, name: str, write_fn: Callable[["Folder"], object]
    ) -> "Folder":
        """Publish `self / name` using `write_fn`, unless an earlier attempt already published it."""
        if not (self / name).exists():
            with self.publishing(name) as staging:
                write_fn(staging)
        return self / name

    def edition(self, number: int) -> "Folder":
        """Return the folder for the given 1-based edition number."""
        return self / _edition_name(number)

    def last_edition_number(self) -> int:
        """Return the latest edition number, or 0 if there is none."""
        # Glob results are sorted, so only the last one is fetched.
        editions = self._files.globStatus((self / ("[0-9]" * _EDITION_DIGITS))._hadoop)
        return int(editions[len(editions) - 1].getPath().getName()) if editions else 0

    def current(self) -> "Folder":
        """Return the folder of the latest edition."""
        number = self.last_edition_number()
        if not number:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return self.edition(number)

    def publishing_edition(
        self, number: int, *, resume: str | None = None
    ) -> AbstractContextManager["Folder"]:
        """Return a `publishing` context manager for the given edition number."""
        return self.publishing(_edition_name(number), resume=resume)

    def next_edition(
        self, *, resume: str | None = None
    ) -> AbstractContextManager["Folder"]:
        """Return a `publishing` context manager for the next edition."""
        return self.publishing_edition(self.last_edition_number() + 1, resume=resume)


def _edition_name(number: int) -> str:
    return str(number).zfill(_EDITION_DIGITS)
