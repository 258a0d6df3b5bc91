"""Ingest store order exports: CSV with a header, by default fixed-layout with day-first times."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    from_csv,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_date,
    transform,
    when,
)

from shelfcast.execution import (
    empty_dataframe,
    limit_codegen_method_size,
    concurrent_partition_writes,
)
from shelfcast.functions.dates import month_start, parse_day_first, parse_formatted
from shelfcast.functions.numbers import parse_integer, parse_number
from shelfcast.sources.files import scratch_folder
from shelfcast.sources.tables import TEXT_LINES_SCHEMA
from shelfcast.sources.text_lines import get_file_fingerprints, read_lines
from shelfcast.sources.versioned import Partitioning, VersionedTable

FIELDS = ("timestamp", "sku_id", "sku", "price", "qty")
ORDER_COLUMNS = ("file_name", "line_no", *FIELDS)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")
MAX_BROADCAST_HEADERS = 500_000

# Spark's parser silently pads short lines and closes open quotes, so validate the structure first.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_FIVE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{4}}\z"
_ANY_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Special partitions of the ingest table, stored alongside the monthly order partitions.
_QUARANTINE, _FILES = "quarantine", "files"


@dataclass(frozen=True)
class OrderLayout:
    """Parsing options for order exports.

    With ``by_header``, the ``FIELDS`` are located by each file's header, and other columns are
    ignored. ``timestamp_formats`` are Spark datetime patterns that replace the day-first defaults.
    """

    by_header: bool = False
    timestamp_formats: tuple[str, ...] = ()


class OrderIngestResult(NamedTuple):
    """Valid orders and quarantined lines. Every data line appears in exactly one of the two."""

    orders: DataFrame
    quarantine: DataFrame


def _split_by_position(lines_df: DataFrame) -> DataFrame:
    fields = from_csv(
        "line", ", ".join(f"{name} string" for name in FIELDS), {"escape": '"'}
    )
    return lines_df.filter(col("line_no") > 1).withColumns(
        {
            "text": when(col("line").rlike(_FIVE_FIELDS_PATTERN), fields),
            "refused": lit(False),
        }
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def _split_by_header(lines_df: DataFrame) -> DataFrame:
    """Split lines into fields using the column positions in each file's header.

    Unless the header lists each of the ``FIELDS`` exactly once, every line of the file, including
    the header, is marked ``refused``.
    """
    regex_fields = regexp_extract_all(
        concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = when(~col("line").contains('"'), split("line", ","))
    lines_df = lines_df.withColumn(
        "fields",
        plain_fields.when(col("line").rlike(_ANY_FIELDS_PATTERN), regex_fields),
    )
    matched_names = sort_array(F.filter("names", lambda name: name.isin(*FIELDS)))
    headers_df = (
        lines_df.filter(col("line_no") == 1)
        .withColumn("names", transform("fields", _unquote))
        .select(
            "file_name",
            size("names").alias("width"),
            (~matched_names.eqNullSafe(lit(sorted(FIELDS)))).alias("refused"),
            *(
                array_position("names", name).cast("int").alias(f"{name}_at")
                for name in FIELDS
            ),
        )
    )
    if headers_df.count() <= MAX_BROADCAST_HEADERS:
        headers_df = broadcast(headers_df)
    fields = (
        _unquote(get("fields", col(f"{name}_at") - 1)).alias(name) for name in FIELDS
    )
    return (
        lines_df.join(headers_df, "file_name", "left")
        .fillna({"refused": True})
        .filter((col("line_no") > 1) | col("refused"))
        .withColumn("text", when(size("fields") == col("width"), struct(*fields)))
    )


def parse_order_lines(
    lines_df: DataFrame, layout: OrderLayout = OrderLayout()
) -> DataFrame:
    """Parse numbered lines into typed columns. Invalid lines get a ``reason`` and keep their text.

    Fields are split as strings and then cast, so the rejection reason can name the invalid field.
    """
    split_df = (
        _split_by_header(lines_df) if layout.by_header else _split_by_position(lines_df)
    )
    raw_timestamp = col("text.timestamp")
    formats = layout.timestamp_formats
    typed_df = split_df.withColumns(
        {
            "timestamp": (
                parse_formatted(raw_timestamp, formats)
                if formats
                else parse_day_first(raw_timestamp)
            ),
            "sku_id": parse_integer(col("text.sku_id")),
            "sku": col("text.sku"),
            "price": parse_number(col("text.price")),
            "qty": parse_integer(col("text.qty")),
        }
    )
    reason = (
        when(col("refused"), "header")
        .when(isnull("text"), "field_count")
        .when(isnull("timestamp"), "timestamp")
        .when(isnull("sku_id"), "sku_id")
        .when(isnull("price") & isnotnull("text.price"), "price")
        .when(isnull("qty") & isnotnull("text.qty"), "qty")
    )
    return typed_df.withColumn("reason", reason).select(
        *ORDER_COLUMNS,
        when(isnotnull("reason"), col("line")).alias("line"),
        "reason",
        *lines_df.drop("file_name", "line_no", "line").columns,
    )


def split_valid_and_rejected(parsed_df: DataFrame) -> OrderIngestResult:
    """Split the output of ``parse_order_lines`` into valid orders and rejected lines."""
    return OrderIngestResult(
        parsed_df.filter(isnull("reason")).select(*ORDER_COLUMNS),
        parsed_df.filter(isnotnull("reason")).select(*QUARANTINE_COLUMNS),
    )


def ingest_orders(
    spark: SparkSession,
    orders_location: str,
    table_location: str,
    layout: OrderLayout = OrderLayout(),
) -> OrderIngestResult:
    """Incrementally ingest order exports into monthly partitions and a quarantine partition.

    Only new and changed files are parsed, and only partitions with rows from changed or deleted
    files are rewritten. The file manifest is a partition too, so it commits with the data.
    """
    month = month_start(to_date("timestamp")).cast("string")
    special_partition = when(isnull("file_name"), _FILES).when(
        isnotnull("reason"), _QUARANTINE
    )
    table = VersionedTable(
        spark, table_location, Partitioning(special_partition.otherwise(month))
    )
    version = table.version()
    source_files = get_file_fingerprints(spark, orders_location)
    is_same_layout = version.properties.get("layout") == repr(layout)
    ingested_files = (
        {row.file_stamp for row in table.read([_FILES]).collect()}
        if is_same_layout
        else set()
    )
    if source_files != ingested_files or not is_same_layout:
        with scratch_folder(
            spark, "text-lines"
        ) as staging_dir, limit_codegen_method_size(spark):
            df = _parse_files(
                spark,
                orders_location,
                staging_dir,
                source_files - ingested_files,
                layout,
            )
            stale_partitions = set() if is_same_layout else set(version.folders)
            if ingested_files - source_files:
                is_stale = col("file_stamp").isin(ingested_files - source_files)
                stale_partitions = table.partitions_of(table.read().filter(is_stale))
                df = df.unionByName(table.read(stale_partitions).filter(~is_stale))
            with concurrent_partition_writes(spark):
                table.replace_partitions(stale_partitions, df, layout=repr(layout))
    month_partitions = set(table.version().folders) - {_QUARANTINE, _FILES}
    return OrderIngestResult(
        table.read(month_partitions).select(*ORDER_COLUMNS),
        table.read([_QUARANTINE]).select(*QUARANTINE_COLUMNS),
    )


def _parse_files(
    spark: SparkSession,
    location: str,
    staging_dir: str,
    fingerprints: set[int],
    layout: OrderLayout,
) -> DataFrame:
    """Parse the files with the given fingerprints and add one manifest row per file."""
    if not fingerprints:
        return parse_order_lines(
            empty_dataframe(spark, f"{TEXT_LINES_SCHEMA}, file_stamp bigint")
        )
    parsed_df = parse_order_lines(
        read_lines(spark, location, staging_dir, fingerprints), layout
    )
    manifest_df = spark.createDataFrame(
        pa.table({"file_stamp": sorted(fingerprints)})
    ).coalesce(1)
    return parsed_df.unionByName(manifest_df, allowMissingColumns=True)


def ingest_exports(
    spark: SparkSession,
    exports_location: str,
    timestamp_formats: Sequence[str],
    table_location: str,
) -> OrderIngestResult:
    """Run ``ingest_orders`` on export directories with differing columns and timestamp formats.

    Columns are resolved from each file's header, and a missing required column quarantines the
    whole file. ``export_name`` is the file's directory relative to ``exports_location``.
    """
    layout = OrderLayout(by_header=True, timestamp_formats=tuple(timestamp_formats))
    orders_df, quarantine_df = ingest_orders(
        spark, exports_location, table_location, layout
    )
    export_name = regexp_extract("file_name", "^(.*)/", 1).alias("export_name")
    return OrderIngestResult(orders_df.select(export_name, *FIELDS), quarantine_df)
