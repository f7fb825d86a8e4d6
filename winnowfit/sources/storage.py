"""Hadoop file system paths and versioned output directories with atomic commits."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PATTERN = re.compile(r"v(\d{6,})")
_HIDDEN_PATH_PATTERN = re.compile(r"/[._]")
_COMMIT_MARKER = "_COMMITTED"


def escape_path_segment(name: str) -> str:
    """Escape a data-derived name for use as a single, non-hidden path segment."""
    escaped = quote(name, safe="")
    return escaped if escaped[:1].isalnum() else f"+{escaped}"


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the URI scheme is not ``file``."""
        fs, path = self._open()
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def require(self, description: str) -> Location:
        if not self.exists():
            raise FileNotFoundError(f"{description} does not exist: {self.path}")
        return self

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._open()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def first_data_file(self) -> Location | None:
        """Return this file, or the first file under this directory that Spark would not skip as hidden."""
        fs, path = self._open()
        root = fs.makeQualified(path).toString()
        entries = fs.listFiles(path, True)
        while entries.hasNext():
            file_path = entries.next().getPath().toString()
            if not _HIDDEN_PATH_PATTERN.search(file_path.removeprefix(root)):
                return Location(self.spark, file_path)
        return None

    def read_bytes(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of the file."""
        fs, path = self._open()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file, failing if it already exists unless ``overwrite`` is set."""
        fs, path = self._open()
        with closing(fs.create(path, overwrite)) as stream:
            stream.write(bytearray(content))

    def write_csv(
        self, header: Sequence[str], rows: Iterable[Sequence], overwrite: bool = False
    ) -> None:
        """Write a small report, such as one row per model, to a single CSV file."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        self.write_bytes(buffer.getvalue().encode(), overwrite)

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this path as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path)
        return self.read_table(df.schema)

    def remove(self) -> None:
        """Recursively delete this path. Intended for intermediate data created by this application."""
        fs, path = self._open()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion on exit. Intended for intermediate data created by this application."""
        fs, path = self._open()
        fs.deleteOnExit(path)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)


class VersionedFolder:
    """An output directory whose contents are replaced atomically.

    Each write goes to a new numbered subdirectory and is visible only once its commit marker exists.
    Readers use the latest committed version, so a rerun replaces all previous output, and a job that
    fails mid-write leaves the previous version readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._written: list[Location] = []

    def _numbers(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.root.names())
            if match
        )

    def _version(self, number: int) -> Location:
        return self.root / f"v{number:06d}"

    def committed(self) -> Iterator[Location]:
        """Iterate over the committed versions, newest first."""
        versions = map(self._version, reversed(self._numbers()))
        return (version for version in versions if (version / _COMMIT_MARKER).exists())

    def current(self) -> Location | None:
        return next(self.committed(), None)

    @contextmanager
    def new_version(self) -> Iterator[Location]:
        """Yield a new version directory and commit it if the ``with`` block succeeds."""
        version = self._version(max(self._numbers(), default=0) + 1)
        (version / "_STARTED").write_bytes(b"")
        yield version
        (version / _COMMIT_MARKER).write_bytes(b"")
        self._written.append(version)

    def drop_own_superseded(self, num_retained: int = 2) -> None:
        """Delete versions written by this instance, except the latest ``num_retained``, which may have readers."""
        while len(self._written) > num_retained:
            self._written.pop(0).remove()
