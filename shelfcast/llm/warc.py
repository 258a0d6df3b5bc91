"""Write pages as WARC archives, and read archives of any size in parallel byte ranges.

Tasks access files through ``pyarrow.fs``, so a location must be a mounted path or a ``file``,
``hdfs``, ``s3`` or ``gs`` URI.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.execution import get_shuffle_partitions, disable_broadcast
from shelfcast.llm.skew import with_group_totals
from shelfcast.llm.warc_records import (
    WarcReader,
    CorruptRecord,
    WarcRecord,
    encode_record,
    escape_uri,
    sha1_base32,
    split_message,
)
from shelfcast.sources.files import Folder
from shelfcast.sources.staging import scratch_tables, materialize

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20

# Standard WARC profile for a revisit record whose payload is identical to the referenced record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        quote(location, safe="/:@").replace("s3a://", "s3://", 1)
    )


def extract_page_id(header_name: str) -> Column:
    """Parse the page ID from a header that holds a record ID written by ``write_warc``."""
    record_id = try_element_at("headers", lit(header_name))
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _encode_page_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    is_revisit = page["first_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE_URI
        headers["WARC-Refers-To"] = f"<urn:page:{page['first_id']}>"
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return encode_record(
        headers, http_header if is_revisit else http_header + payload, compression_level
    )


def _write_partitions(
    pages: DataFrame, output_dir: str, warc_date: str, compression_level: int
) -> DataFrame:
    """Write one archive per partition, renaming it on completion so task retries are idempotent."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filesystem, path = _resolve_filesystem(output_dir)
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for batch in itertools.chain([first_batch], batches):
                for page in batch.to_pylist():
                    file.write(_encode_page_record(page, warc_date, compression_level))
                record_count += len(batch)
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "records": [record_count]}
        )

    return pages.mapInArrow(write_partition, "path string, records long")


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC archives; return ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page ID is
    written as a response record and the others as revisit records that refer to it. Each archive
    holds about ``archive_bytes`` of payload, gzipped at ``compression_level``. Raises
    ``FileExistsError`` if ``location`` already contains archives.

    Null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and payloads are
    never truncated. Rows with a null ``page_id`` are dropped, and rows with the same ``page_id``
    are deduplicated, keeping the greatest SHA-256 digest, then URL. Empty input creates a
    directory with no archives.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.last_name("*.warc.gz"):
        raise FileExistsError(f"{location} already holds archives")
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.where(col("page_id").isNotNull()).select("page_id", "url", payload)
    pages = pages.withColumn("digest", sha2("payload", 256))
    content = F.max(struct("digest", length("payload").alias("size"))).alias("content")
    with scratch_tables(spark, "warc-digests") as stage:
        digests = stage(
            pages.groupBy("page_id").agg(content).select("page_id", "content.*")
        )
        total_bytes = digests.agg(F.sum("size")).first()[0] or 0
        first_ids = with_group_totals(
            digests, ["digest"], "page_id", first_id=(F.min, "page_id")
        )
        first_id = when(col("size") >= min_revisit_bytes, col("first_id"))
        first_ids = first_ids.select(
            "page_id", first_id.otherwise(col("page_id")).alias("first_id")
        )
        num_archives = max(
            math.ceil(total_bytes / archive_bytes), get_shuffle_partitions(pages)
        )
        deduplicated = pages.repartition(num_archives, "page_id").groupBy("page_id")
        deduplicated = deduplicated.agg(
            F.max(struct("digest", "url", "payload")).alias("page")
        )
        records = deduplicated.join(disable_broadcast(first_ids), "page_id")
        records = records.select("page_id", "first_id", "page.url", "page.payload")
        return materialize(
            _write_partitions(records, folder.create(), warc_date, compression_level),
            "warc-archives",
        )


def _record_to_row(path: str, record: WarcRecord | CorruptRecord) -> dict:
    row = {"path": path, "offset": record.offset}
    if isinstance(record, CorruptRecord):
        return row | {"record_type": "damaged"}
    record_type = record.headers["warc-type"]
    http_headers = {}
    payload = record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_message(record.block)
    row |= {"record_type": record_type, "headers": record.headers}
    if record_type != "revisit":
        digest = sha1_base32(payload)
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    content_length = http_headers.get("content-length", "")
    digest = record.headers.get("warc-payload-digest", "").removeprefix("sha1:")
    is_valid_length = content_length.isdecimal() and len(content_length) < 19
    return row | {
        "payload_bytes": int(content_length) if is_valid_length else None,
        "payload_digest": digest or None,
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        filesystem, path = _resolve_filesystem(byte_range["path"])
        with filesystem.open_input_file(path) as file:
            for record in WarcReader(file).records(
                byte_range["start"], byte_range["stop"]
            ):
                rows.append(_record_to_row(byte_range["path"], record))
                buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``location`` (one gzip member per record).

    Files are split into byte ranges without an index. Each task scans its range for the gzip magic
    bytes, validates candidates by decoding them, and reads every record that starts in the range,
    even if it extends past the end. The result does not depend on ``range_bytes``.

    Returns ``path``, ``offset``, ``record_type``, ``headers``, the raw ``payload``, and its
    ``payload_bytes`` and base32 SHA-1 ``payload_digest``. A revisit record has a null payload and
    reports the size and digest from its headers. Each corrupt region yields one ``damaged`` row.
    """
    files = spark.read.format("binaryFile").load(
        location, recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    start_offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    ranges = files.where("length > 0").select(
        "path", "length", explode(start_offsets).alias("start")
    )
    stop = least(col("start") + range_bytes, col("length")).alias("stop")
    ranges = ranges.select("path", "start", stop)
    ranges = ranges.repartition(get_shuffle_partitions(ranges), "path", "start")
    return ranges.mapInArrow(_read_ranges, from_arrow_schema(_RECORDS_SCHEMA))
