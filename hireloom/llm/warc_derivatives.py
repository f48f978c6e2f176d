"""Derive linked metadata and plain-text records from WARC response records."""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.llm.batches import apply_arrow_udf
from hireloom.llm.html_blocks import parse_page
from hireloom.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
)

DERIVATIVE_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, source_block_digest string, "
    "source_payload_digest string, digests_match boolean, block_digest string, problem string, record binary"
)
MAX_INFLATED_BYTES = 256 * 1024 * 1024
HTML_TYPES = ("text/html", "application/xhtml+xml")

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n")


def derive_records(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Emit a ``metadata`` record for each response in ``record``, plus a ``conversion`` record for text payloads.

    Both reference the response in WARC-Refers-To and copy its target URI, date and digests. The metadata
    record is JSON containing all WARC and HTTP headers in order and the page's title, meta tags and
    links. It references the conversion record, which contains all visible text. Record IDs are
    deterministic, so reruns and duplicate rows produce identical bytes.

    Declared digests are preserved and validated in ``digests_match``, which is null if there are
    none. Other record types are skipped. A null or malformed record yields one row with only
    ``problem`` set; an undecodable payload yields its metadata record with ``problem`` set. Other columns
    pass through unless their names collide with output columns. No shuffle is required.
    """

    def derive_batch(values: pa.Array) -> list[list]:
        return [
            [
                _build_derivatives(record or b"", max_inflated_bytes)
                for record in values.to_pylist()
            ]
        ]

    output_cols = StructType.fromDDL(DERIVATIVE_SCHEMA).names
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in records.drop(*output_cols).columns
    ]
    derived = apply_arrow_udf(
        derive_batch, f"derived array<struct<{DERIVATIVE_SCHEMA}>>", "record"
    )
    return records.select(*passthrough_cols, F.inline(derived["derived"]))


def _build_derivatives(data: bytes, max_inflated_bytes: int) -> list[dict[str, Any]]:
    try:
        source = parse_record(data)
    except ValueError as error:
        return [{"problem": str(error)}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [{"problem": "response has no record id"}]

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    provenance = _extract_provenance(source, response)
    try:
        content_type = (response if is_http else source).get("Content-Type") or ""
        text, page_metadata = _read_payload(
            _decode_body(response, max_inflated_bytes), content_type
        )
    except ValueError as error:
        text, page_metadata, provenance["problem"] = None, None, str(error)

    conversions = (
        []
        if text is None
        else [
            _build_derived_record(
                "conversion", "text/plain; charset=utf-8", text, source, provenance
            )
        ]
    )
    envelope = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": (
            {"status": response.first_line, "headers": response.fields}
            if is_http
            else None
        ),
        "source": provenance | {"payload_bytes": len(response.body)},
        "html": page_metadata,
    }
    links = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    return [
        _build_derived_record(
            "metadata",
            "application/json",
            json.dumps(envelope),
            source,
            provenance,
            *links,
        ),
        *conversions,
    ]


def _extract_provenance(source: Message, response: Message) -> dict[str, Any]:
    """Return the provenance fields shared by both derived records, computing any missing digests."""
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    payload = _dechunk_body(response)
    # Crawlers may compute the payload digest before or after dechunking, so accept either.
    payload_matches = digest_matches(payload_digest, payload) or digest_matches(
        payload_digest, response.body
    )
    checks = {digest_matches(block_digest, source.body), payload_matches} - {None}
    return {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(payload),
        "digests_match": all(checks) if checks else None,
    }


def _build_derived_record(
    record_type: str,
    media_type: str,
    text: str,
    source: Message,
    provenance: dict,
    *links: tuple[str, str],
) -> dict:
    block = text.encode(errors="replace")
    uuid_name = (
        f"{record_type} {provenance['refers_to']} {provenance['source_block_digest']}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = digest(block)
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source.get("WARC-Date")),
        ("WARC-Target-URI", provenance["target_uri"]),
        ("WARC-Refers-To", provenance["refers_to"]),
        *links,
        ("WARC-Source-Block-Digest", provenance["source_block_digest"]),
        ("WARC-Source-Payload-Digest", provenance["source_payload_digest"]),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", media_type),
    ]
    record = format_record(fields, block)
    return provenance | {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk but keep the header; return those bodies unchanged."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    chunks, position = [], 0
    while (header := _CHUNK_SIZE.match(response.body, position)) and (
        size := int(header[1], 16)
    ):
        position = header.end() + size
        chunks.append(response.body[header.end() : position])
    return b"".join(chunks) if chunks or header else response.body


def _decode_body(response: Message, max_inflated_bytes: int) -> bytes:
    body = _dechunk_body(response)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity" or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    gzip_or_zlib = zlib.MAX_WBITS + 32
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (gzip_or_zlib, raw_deflate):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, max_inflated_bytes + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > max_inflated_bytes:
            raise ValueError("payload inflates beyond the limit")
        return decompressed
    raise ValueError("payload can't be inflated")


def _read_payload(payload: bytes, content_type: str) -> tuple[str | None, dict | None]:
    """Return the visible text (None for non-text payloads) and page metadata (None for non-HTML payloads)."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in HTML_TYPES or (
        not media_type and payload.lstrip().startswith(b"<")
    ):
        page = parse_page(_decode_text(payload, content_type))
        text = "\n".join(block.text for block in page.blocks)
        return text, {"title": page.title, "metas": page.metas, "links": page.links}
    return (
        _decode_text(payload, content_type) if media_type.startswith("text/") else None
    ), None


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using browser charset precedence: BOM, Content-Type header, a tag in the first 1 KB, then UTF-8."""
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    if not payload.startswith(codecs.BOM_UTF8):
        for charset in _CHARSET.findall(
            f"{content_type} {payload[:1024].decode('latin-1')}"
        ):
            try:
                return payload.decode(charset, "replace")
            except (LookupError, UnicodeError):
                continue
    return payload.decode("utf-8-sig", "replace")
