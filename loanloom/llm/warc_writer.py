"""Write web pages to WARC archives, deduplicating identical payloads."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.warc_format import format_record, open_file_system, payload_digest
from loanloom.operators.joins import Lookup
from loanloom.sources.folders import publishing, qualify_path
from loanloom.workspace import ScratchSpace, ship_package

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per row to a new folder and return the record count.

    Each task writes one archive, and empty input produces an empty folder. ``pages`` must have
    ``page_id``, ``url`` and ``html`` (string or binary); other columns are ignored.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the smallest
    id is a ``response`` and the others are ``revisit`` records that refer to it. Null ids sort
    last, and ties are broken by URL. Duplicate rows produce identical records. A null ``html``
    becomes an empty payload and a null ``url`` becomes ``about:blank``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(
        F.col("page_id").isNull().alias("unnamed"),
        F.col("page_id").alias("id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
    )
    # SHA-1 collisions can be forged, so payloads are compared by SHA-256.
    hashed_df = pages.select(page, payload, F.unhex(F.sha2(payload, 256)))
    hashed_df = hashed_df.toDF("page", "payload", "content")
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    with ScratchSpace(spark) as scratch, publishing(spark, path) as staging_path:
        records_df = Lookup(scratch.table(duplicates_df), ["content"]).attach(hashed_df)
        write = partial(
            _write_archive, qualify_path(spark, staging_path), date, compress
        )
        return (
            records_df.mapInArrow(write, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to an archive and yield its record count.

    The file is written under a hidden name and then renamed, so failed or retried task attempts
    leave no partial or duplicate output visible.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    file_system, folder = open_file_system(folder)
    tmp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1024**2
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(format_record(*_record(date=date, **row), compress))
            record_count += 1
    file_name = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    file_system.move(tmp_path, f"{folder}/{file_name}")
    yield pa.record_batch({"records": [record_count]})


def _record(
    page: dict, payload: bytes, content: bytes, original: dict | None, date: str
) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, content, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, content, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Return a deterministic id, so a revisit can be written independently of its response."""
    name = f"{page['url']} {page['id']} {content_hash.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
