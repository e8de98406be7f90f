"""Tests for writing and reading WARC archives. All pages and records are synthetic."""

import gzip
import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.errors import WriteError
from loanloom.llm.warc_format import ArchiveRange, format_record, payload_digest
from loanloom.llm.warc_reader import (
    DamagedArchiveError,
    _find_exit_offsets,
    read_warc,
    resolve_revisits,
)
from loanloom.llm.warc_writer import write_warc
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(record_id, payload, compress=False):
    record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, payload, False
    )
    # Level 0 stores the bytes uncompressed, so embedded gzip members stay visible.
    return zlib.compress(record, 0, 31) if compress else record


def test_embedded_records_are_not_parsed_as_top_level_records(spark, tmp_path):
    expected = []
    for compress in (False, True):
        embedded = b"".join(
            resource(f"decoy {n}", b"x" * 40, compress) for n in range(12)
        )
        payloads = [
            b"",
            embedded,
            b"WARC/1.1\r\n\x1f\x8b\x08",
            embedded[:-4],
            b"y" * 3000,
            embedded,
        ]
        records = [
            resource(f"real {n}", payload, compress)
            for n, payload in enumerate(payloads)
        ]
        (tmp_path / f"with space {compress}.warc").write_bytes(b"".join(records))
        offsets = np.cumsum([0, *map(len, records)]).tolist()
        expected += [
            (f"real {n}", offsets[n], payload) for n, payload in enumerate(payloads)
        ]
    (tmp_path / "empty.warc").touch()

    for split_bytes in (611, 10**6):
        result = read_warc(spark, str(tmp_path), split_bytes)
        assert_rows_equal(result.select("record_id", "offset", "payload"), expected)


def read_warc_sequentially(content):
    """Yield the offset and content block of each record in an uncompressed archive, in order."""
    stream = io.BytesIO(content)
    while (offset := stream.tell()) < len(content):
        headers = dict(
            line.partition(b":")[::2] for line in iter(stream.readline, b"\r\n")
        )
        yield offset, stream.read(int(headers[b"Content-Length"]))
        stream.read(4)


def test_nested_archives_match_sequential_reader(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        b"",
        b"\r\n\r\n",
        b"a: WARC/1.0\r\n" * 700,
        b"Content-Length: 0\r\n\r\n\r\n\r\n",
    ]
    for i in range(25):
        record_id = "x" * 9000 if i % 7 == 0 else i
        fragments.append(
            resource(
                record_id,
                b"".join(rng.choices(fragments, k=3))[: rng.randint(0, 30_000)],
            )
        )
    content = b"".join(fragments[4:])
    (tmp_path / "nested.warc").write_bytes(content)
    result = read_warc(spark, str(tmp_path), 7001)
    assert_rows_equal(
        result.select("offset", "payload"), read_warc_sequentially(content)
    )


def test_payload_with_spurious_magic_bytes_is_scanned_once(monkeypatch):
    scanned_offsets = []
    original_scan = ArchiveRange._scan_fields

    def spy_scan_fields(archive, offset):
        scanned_offsets.append(offset)
        return original_scan(archive, offset)

    monkeypatch.setattr(ArchiveRange, "_scan_fields", spy_scan_fields)
    record = resource("real", b"a: WARC/1.0\r\n" * 8000)
    archive = ArchiveRange(pa.BufferReader(record), 0, len(record))
    assert (
        list(archive.candidates()) == [(0, len(record))] and len(scanned_offsets) == 1
    )


def test_exit_offset_is_end_of_each_candidate_chain():
    offsets = np.array([0, 5, 7, 10, 20])
    successors = np.array([10, 7, 99, 20, 31])
    assert _find_exit_offsets(offsets, successors).tolist() == [31, 99, 99, 31, 31]


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path, compress
):
    intact_record = resource("whole", b"first", compress)
    (tmp_path / "cut.warc").write_bytes(
        intact_record + resource("cut", b"second", compress)[:-9]
    )
    with pytest.raises(DamagedArchiveError, match=f"byte {len(intact_record)} of"):
        read_warc(spark, str(tmp_path))
    assert_rows_equal(
        read_warc(spark, str(tmp_path), strict=False).select("record_id"), [("whole",)]
    )


def test_edge_case_pages_round_trip(spark, tmp_path, either_scale):
    long_text = generate_text(1, 300_000)
    rows = [
        (5, "http://a.test/", "same é"),
        (2, "http://b.test/\r\nWARC-Type: forged", "same é"),
        (None, "http://c.test/", "same é"),
        (3, None, None),
        (4, "http://d.test/", ""),
        (6, "http://e.test/", long_text),
        (6, "http://e.test/", long_text),
    ]
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    assert write_warc(pages, f"{tmp_path}/out") == len(rows)

    records = (
        read_warc(spark, f"{tmp_path}/out")
        .withColumn("original", F.lit(0))
        .checkpoint()
    )
    result = resolve_revisits(records, ["target_uri", "payload"]).select(
        F.col("headers")["warc-page-id"],
        "record_type",
        F.coalesce("original.target_uri", "target_uri"),
        F.coalesce("original.payload", "payload").cast("string"),
    )
    original_uri = "http://b.test/%0D%0AWARC-Type:%20forged"
    assert_rows_equal(
        result,
        [
            ("5", "revisit", original_uri, "same é"),
            ("2", "response", original_uri, "same é"),
            (None, "revisit", original_uri, "same é"),
            ("3", "response", "about:blank", ""),
            ("4", "revisit", "about:blank", ""),
            *[("6", "response", "http://e.test/", long_text)] * 2,
        ],
    )


def test_small_payloads_are_not_deduplicated_and_output_is_valid_gzip(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(table(spark, rows, PAGES_SCHEMA), f"{tmp_path}/out", min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in (tmp_path / "out").iterdir()
    )
    assert content.count(b"WARC-Type: response\r\n") == 3
    assert content.count(b"WARC-Type: revisit\r\n") == 1
    assert payload_digest(b"abc") == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert content.count(b"sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5") == 2


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    pages = table(spark, [], PAGES_SCHEMA)
    assert write_warc(pages, f"{tmp_path}/out", compress=False) == 0
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
    with pytest.raises(WriteError):
        write_warc(pages, f"{tmp_path}/out")
