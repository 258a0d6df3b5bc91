"""Test WARC round trips across arbitrary split boundaries. Pages and corruption are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest

from shelfcast.llm.warc import extract_page_id, read_warc, write_warc
from shelfcast.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptRecord,
    encode_record,
    sha1_base32,
)
from tests.llm.support import generate_text, table
from tests.support import rows_of


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def record(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(data, range_bytes):
    reader = WarcReader(pa.BufferReader(data))
    starts = range(0, len(data), range_bytes)
    records = (
        r
        for start in starts
        for r in reader.records(start, min(start + range_bytes, len(data)))
    )
    return [r if isinstance(r, CorruptRecord) else r.block for r in records]


@pytest.mark.parametrize("size", [1, 97, 5000, 10**6])
def test_embedded_gzip_magic_and_nested_archives_are_not_parsed_as_records(size):
    nested = record(b"inner") * 3
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested,
        gzip.compress(b"text"),
        random.Random(0).randbytes(9000),
    ]
    assert (
        read_blocks_by_range(b"".join(record(block, 0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [50, 997, 10**6])
def test_reports_corrupt_records_once_and_reads_valid_records(size):
    blocks = [
        b"first",
        b"second",
        b"broken",
        b"fourth",
        random.Random(0).randbytes(70_000),
        b"cut",
    ]
    members = list(map(record, blocks))
    members[2], members[5] = members[2][:-6] + bytes(6), members[5][:-3]
    offsets = [sum(map(len, members[:n])) for n in range(6)]
    expected = [
        *blocks[:2],
        CorruptRecord(offsets[2]),
        *blocks[3:5],
        CorruptRecord(offsets[5]),
    ]
    assert read_blocks_by_range(b"".join(members), size) == expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    html = [
        None,
        "",
        "é\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 400_000),
        "tiny",
        "tiny",
    ]
    html += ["again"] * 30
    rows = [
        (n - 1, f"http://a.test/{n} \r\nX: y" if n else None, t)
        for n, t in enumerate(html)
    ]
    pages_df = pages(spark, [*rows, rows[2], (None, "", "x")])
    output_dir = str(tmp_path / "crawl 100%")
    written_df = write_warc(pages_df, output_dir, min_revisit_bytes)
    assert sum(row.records for row in written_df.collect()) == len(rows)

    payloads = [(text or "").encode() for text in html]
    expected = []
    for n, payload in enumerate(payloads):
        first_index = (
            payloads.index(payload) if len(payload) >= min_revisit_bytes else n
        )
        type_fields = (
            ("response", None, payload)
            if first_index == n
            else ("revisit", first_index - 1, None)
        )
        expected.append((n - 1, len(payload), sha1_base32(payload), *type_fields))
    records_df = read_warc(spark, output_dir, range_bytes=700).select(
        extract_page_id("warc-record-id"),
        *("payload_bytes", "payload_digest", "record_type"),
        extract_page_id("warc-refers-to"),
        "payload",
    )
    assert rows_of(records_df) == expected
    for file in tmp_path.glob("*/*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), output_dir)


def test_empty_input_writes_no_records(spark, home):
    assert rows_of(write_warc(pages(spark, []), home)) == []
    assert rows_of(read_warc(spark, home)) == []
