"""File utilities built on the Hadoop FileSystem API, so that they work on any storage Spark can read."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of this folder's direct children."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``. Raises FileExistsError if the target exists or the rename is rejected."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def read_bytes(self, offset: int = 0) -> bytes:
        stream = self._files.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


def to_reader_path(uri: str) -> str:
    """URL-decode a file URI reported by Spark and escape glob characters, so readers match only that file."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(uri))


class Journal:
    """An append-only log of JSON entries, numbered from 1 and stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self._known = 0

    def __len__(self) -> int:
        """Count the entries using exponential search, to avoid listing a large folder."""
        step = 1
        while step:
            if self._entry(self._known + step).exists():
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def read(self, entry_no: int) -> Any:
        return self._entry(entry_no).read_json()

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        return self.read(count) if (count := len(self)) else None

    def write(self, entry_no: int, entry: Any) -> None:
        """Write ``entry`` at ``entry_no``. Raises FileExistsError if another writer has already created it."""
        self._entry(entry_no).create_json(entry)

    def _entry(self, entry_no: int) -> Location:
        return self._folder / f"{entry_no:010d}.json"
