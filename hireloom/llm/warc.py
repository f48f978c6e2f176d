"""Parse, read and write web archives (WARC, ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
READ_BATCH_BYTES = 8 * 1024 * 1024

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,10}")


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        header, body, *_ = *_BLANK_LINE.split(data, maxsplit=1), b""
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _CONTINUATION.sub(" ", text).split("\n")
        fields = [
            (name.strip(), value.strip(" \t\r"))
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), [field for field in fields if field[0]], body)

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or None."""
        return next(
            (value for field, value in self.fields if field.lower() == name.lower()),
            None,
        )


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise ValueError if it is malformed or truncated."""
    record = Message.parse(data)
    length = _block_length(record)
    if len(record.body) < length:
        raise ValueError("record is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting ``fields`` whose value is None and adding Content-Length."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return (header + RECORD_END).encode() + block + RECORD_END.encode()


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a hex or base32 ``algorithm:value`` digest. Return None if missing or unsupported."""
    label, _, value = (expected or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, into ``path``, ``position`` and ``record`` columns.

    Files are read in parallel and decompressed record by record. Corrupt data yields a null record and ends the file.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
        )
        rows, batch_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for position, record in enumerate(_iter_records(content.as_py())):
                rows.append(
                    {"path": file_path.as_py(), "position": position, "record": record}
                )
                batch_bytes += len(record or b"")
                if batch_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        split_records, "path string, position bigint, record binary"
    )


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write the non-null values of ``record`` to a new directory, one archive per partition."""
    record = F.col("record")
    suffix = RECORD_END.encode()
    stripped = F.when(
        F.endswith(record, F.lit(suffix)),
        F.substr(record, F.lit(1), F.length(record) - len(suffix)),
    )
    lines = records.where(record.isNotNull()).select(
        stripped.otherwise(record).cast("string")
    )
    lines.write.text(output_dir, compression=compression, lineSep=RECORD_END)


def _block_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = record.get("Content-Length") or ""
    if not _LENGTH.fullmatch(length):
        raise ValueError("record has no valid length")
    return int(length)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while header := _read_next_header(stream):
            length = _block_length(Message.parse(header))
            block = stream.read(length)
            yield header + block + RECORD_END.encode() if len(block) == length else None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_next_header(stream: BinaryIO) -> bytes:
    lines = []
    for line in stream:
        if line.strip():
            lines.append(line)
        elif lines:
            return b"".join([*lines, line])
    return b"".join(lines)
