"""Write web pages to WARC archives with payload deduplication, and read WARC archives."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill import __version__
from oddsmill.llm.documents import clean_text
from oddsmill.llm.storage import create_file, resolve_new_output_folder, open_file
from oddsmill.llm.tasks import (
    SLICE_BYTES,
    Columns,
    rows_to_columns,
    map_partitions,
    slice_batches,
)
from oddsmill.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    digest,
    read_records,
    serialize_record,
)
from oddsmill.operators.joins import skew_join
from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import materialize

# The standard WARC profile for a revisit whose payload matches that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_CAPTURE_COLUMN_TYPES = {
    "page_id": "long",
    "url": "string",
    "captured_at": "timestamp",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
    "file": "string",
    "offset": "long",
    "length": "long",
}


def write_archives(
    pages: DataFrame,
    captured_at: Column,
    folder: str | None = None,
    min_revisit_bytes: int = 0,
) -> str:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder; return its path.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response and the others become revisits of it. Rows that tie for that id are all responses. A
    null id sorts lowest, null html is treated as empty, a null url is written as ``about:blank``
    and a null timestamp as the Unix epoch. Spaces and control characters in URLs are
    percent-encoded. Each partition becomes one file, and ``_SUCCESS`` marks the folder as complete.
    """
    spark = pages.sparkSession
    folder = resolve_new_output_folder(spark, folder)
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        clean_text("url").alias("url"),
        F.coalesce(F.unix_micros(captured_at), F.lit(0)).alias("micros"),
    )
    hashed_pages = pages.select(
        capture.alias("capture"), clean_text("html").alias("text")
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    originals = materialize(
        hashed_pages.filter(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        if (first_page := next(page_iter, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        with create_file(f"{folder}/{file_name}") as file:
            file.write(_build_warcinfo_record(file_name, folder, first_page["capture"]))
            for page in chain([first_page], page_iter):
                file.write(
                    _build_page_record(
                        page["capture"], page["text"].encode(), page["original"]
                    )
                )
        yield {"file": [file_name]}

    with_originals = skew_join(hashed_pages, originals, ["content"], "left").select(
        "capture", "text", "original"
    )
    map_partitions(with_originals, write_partition, "file string").write.format(
        "noop"
    ).mode("append").save()
    HadoopPath(spark, folder).create_file("_SUCCESS", "")
    return folder


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit in a folder's ``.warc.gz`` files, with its location.

    A response's ``payload_digest`` and ``payload_bytes`` are computed from the bytes read; its
    ``payload`` is null unless `payloads` is set. A revisit has only the digest from its header.
    A corrupt record fails the read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, size = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for record in _read_captures(path):
                rows.append(_build_capture_row(record, path, payloads))
                if (size := size + len(record.block) + record.length) >= SLICE_BYTES:
                    yield rows_to_columns(rows, *_CAPTURE_COLUMN_TYPES)
                    rows, size = [], 0
        yield rows_to_columns(rows, *_CAPTURE_COLUMN_TYPES)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _CAPTURE_COLUMN_TYPES.items()
    )
    return map_partitions(files.select("path"), read_partition, schema)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join revisits to their responses to populate ``payload_bytes`` and ``refers_to`` (page id).

    Both stay null if the response is missing from `captures`. The input is scanned twice.
    """
    responses = (
        captures.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    revisits = skew_join(
        captures.filter("record_type = 'revisit'"),
        responses,
        ["refers_to_record"],
        "left",
    )
    resolved = revisits.withColumn("payload_bytes", F.col("full_bytes")).drop(
        "full_bytes"
    )
    return captures.filter("record_type = 'response'").unionByName(
        resolved, allowMissingColumns=True
    )


def _build_warcinfo_record(
    file_name: str, folder: str, first_capture: Mapping[str, Any]
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, file_name),
        "WARC-Date": _format_warc_date(first_capture),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    metadata = f"software: oddsmill/{__version__}\r\nformat: WARC File Format 1.1\r\n"
    return serialize_record(fields, metadata.encode())


def _build_page_record(
    capture: Mapping[str, Any], payload: bytes, original: Mapping[str, Any] | None
) -> bytes:
    payload_digest = digest(payload)
    headers = _HTTP_HEADERS % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(*capture.values(), payload_digest),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": _format_target_uri(capture),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == capture["page_id"]:
        return serialize_record(fields, headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original.values(), payload_digest),
        "WARC-Refers-To-Target-URI": _format_target_uri(original),
        "WARC-Refers-To-Date": _format_warc_date(original),
    }
    return serialize_record(fields | revisit_fields, headers)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _format_warc_date(capture: Mapping[str, Any]) -> str:
    return pa.scalar(capture["micros"], pa.timestamp("us")).as_py().isoformat() + "Z"


def _format_target_uri(capture: Mapping[str, Any]) -> str:
    return (
        _INVALID_URL_CHAR_PATTERN.sub(lambda match: quote(match[0]), capture["url"])
        or "about:blank"
    )


def _read_captures(path: str) -> Iterator[WarcRecord]:
    with open_file(path) as file:
        try:
            for record in read_records(file):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    yield record
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def _build_capture_row(record: WarcRecord, path: str, payloads: bool) -> tuple:
    fields = record.fields
    payload = record.payload if fields["warc-type"] == "response" else None
    labelled_digest = (
        fields.get("warc-payload-digest", "") if payload is None else digest(payload)
    )
    return (
        int(fields["page-id"]) if "page-id" in fields else None,
        fields["warc-target-uri"],
        datetime.fromisoformat(fields["warc-date"]),
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-refers-to"),
        labelled_digest.partition(":")[2] or None,
        None if payload is None else len(payload),
        payload if payloads else None,
        path,
        record.offset,
        record.length,
    )
