"""Tests for ingesting store CSV exports and for reading and writing staged CSV files."""

import gzip
import itertools
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from shelfcast.sources import staged_csv, text_lines
from shelfcast.sources.order_csv import (
    parse_order_lines,
    split_valid_and_rejected,
    ingest_exports,
    ingest_orders,
)
from shelfcast.sources.staged_csv import SALES_SCHEMA, read_staged, write_staged
from shelfcast.sources.tables import TEXT_LINES_SCHEMA
from shelfcast.sources.versioned import VersionedTable
from tests.support import rows_of

# All lines are synthetic; the invalid ones are deliberately malformed.
VALID_LINES = {
    "31.01.2021 09:05:07,1,a,2.5,3": (datetime(2021, 1, 31, 9, 5, 7), 1, "a", 2.5, 3),
    "2/1/2021 9:05,-1, a ,1e1,+3": (datetime(2021, 1, 2, 9, 5), -1, " a ", 10.0, 3),
    "29-02-2020,1,,,": (datetime(2020, 2, 29), 1, None, None, None),
    "2021-03-28 02:30:00,1,#,.5,-1": (datetime(2021, 3, 28, 2, 30), 1, "#", 0.5, -1),
    '"2021-01-02","7","a,""b"" \\","2",""': (
        datetime(2021, 1, 2),
        7,
        'a,"b" \\',
        2.0,
        None,
    ),
    '2021-01-02,7,"""",2,1': (datetime(2021, 1, 2), 7, '"', 2.0, 1),
    '2021-01-02,7,27" wide,2,1': (datetime(2021, 1, 2), 7, '27" wide', 2.0, 1),
    '2021-01-02,7,"'
    + 'x,""' * 9000
    + '",2,1': (datetime(2021, 1, 2), 7, 'x,"' * 9000, 2.0, 1),
}
INVALID_LINES = {
    "": "field_count",
    "01.01.2021,1,a,2": "field_count",
    "01.01.2021,1,a,2,3,": "field_count",
    '01.01.2021,1,a,2,"3': "field_count",
    '01.01.2021,1,"a"b,2,3': "field_count",
    ",,,,": "timestamp",
    "timestamp,sku_id,sku,price,qty": "timestamp",
    "01/31/2021,1,a,2,3": "timestamp",
    "29.02.2021,x,a,x,x": "timestamp",
    "01.01.21,1,a,2,3": "timestamp",
    "2021-1-1,1,a,2,3": "timestamp",
    "01.01.2021 24:00,1,a,2,3": "timestamp",
    "01.01.2021 10:00:60,1,a,2,3": "timestamp",
    "2021-01-01 10:00:00Z,1,a,2,3": "timestamp",
    "01.01.2021,,a,2,3": "sku_id",
    "01.01.2021, 1,a,2,3": "sku_id",
    "01.01.2021,9223372036854775808,a,2,3": "sku_id",
    '01.01.2021,1,a,"2,5",x': "price",
    "01.01.2021,1,a,NaN,3": "price",
    "01.01.2021,1,a,2d,3": "price",
    "01.01.2021,1,a,2,3.0": "qty",
    "01.01.2021,1,a,2, ": "qty",
}


def test_data_lines_are_parsed_or_quarantined_with_first_error(spark):
    texts = [
        "01.01.2021,1,a header that looks like an order,2,3",
        *VALID_LINES,
        *INVALID_LINES,
    ]
    lines = spark.createDataFrame(
        [("f", n, text) for n, text in enumerate(texts, 1)], TEXT_LINES_SCHEMA
    )
    orders, quarantine = split_valid_and_rejected(parse_order_lines(lines))
    assert [row[2:] for row in rows_of(orders)] == list(VALID_LINES.values())
    assert dict(rows_of(quarantine, "line", "reason")) == INVALID_LINES


@pytest.mark.parametrize("broadcast_limit", [text_lines.MAX_BROADCAST_SPLITS, 0])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, home, setting, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(text_lines, "MAX_BROADCAST_SPLITS", broadcast_limit)
    setting("spark.sql.files.maxPartitionBytes", "1000")
    texts = ["" if n % 7 == 3 else f"línea {n}" for n in range(1, 1001)]
    (tmp_path / "a b+c.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(texts).encode()))
    assert rows_of(text_lines.read_lines(spark, str(tmp_path), home)) == [
        (name, n, text)
        for name in ("a b+c.csv", "packed.csv.gz")
        for n, text in enumerate(texts, 1)
    ]


def test_valid_export_leaves_quarantine_empty(spark, tmp_path, home):
    export = tmp_path / "orders.csv"
    export.write_text("timestamp,sku_id,sku,price,qty\n01.02.2021,1,a,2,3\n")
    orders, quarantine = ingest_orders(spark, str(export), home)
    assert rows_of(orders) == [("orders.csv", 2, datetime(2021, 2, 1), 1, "a", 2.0, 3)]
    assert quarantine.isEmpty()


def write_export(export_dir, name, *lines):
    (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (export_dir / name).write_text("".join(f"{line}\n" for line in lines))


def test_incremental_ingest_processes_only_new_modified_and_deleted_files(
    spark, tmp_path, home
):
    exports = tmp_path / "all exports"
    table = VersionedTable(spark, home)

    def ingest():
        orders, quarantine = ingest_orders(spark, str(exports), home)
        return rows_of(orders, "file_name", "line_no", "qty"), rows_of(
            quarantine, "file_name"
        )

    write_export(exports, "a/orders.csv", "header", "01.01.2021,1,a,2,1")
    assert ingest() == ([("a/orders.csv", 2, 1)], [])
    january_paths = table.paths(["2021-01-01"])

    # Change the content but preserve size and mtime, so any re-read would show up in the results.
    original_stat = (exports / "a/orders.csv").stat()
    write_export(exports, "a/orders.csv", "header", "01.01.2021,1,a,2,9")
    os.utime(
        exports / "a/orders.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )

    write_export(exports, "b/orders.csv", "header", "01.02.2021,1,a,2,2", "broken")
    assert ingest() == (
        [("a/orders.csv", 2, 1), ("b/orders.csv", 2, 2)],
        [("b/orders.csv",)],
    )
    write_export(exports, "b/orders.csv", "header", "01.03.2021,1,a,2,3")
    assert ingest() == ([("a/orders.csv", 2, 1), ("b/orders.csv", 2, 3)], [])
    (exports / "b/orders.csv").unlink()
    assert ingest() == ingest() == ([("a/orders.csv", 2, 1)], [])
    assert (table.version().number, table.paths(["2021-01-01"])) == (4, january_paths)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("text-lines-*"))


def test_columns_are_mapped_by_header_per_file(spark, tmp_path, home):
    exports = tmp_path / "exports"
    iso_lines = [
        "order_id,timestamp,sku_id,sku,qty,price",
        '9,2021-03-28T02:30:00.000001,1," a,""b",3,2',
    ]
    write_export(exports, "north/1.csv", *iso_lines, "9,28.03.2021,1,a,3,2", "9,,1,a,3")
    day_first_lines = [",,,2,01.02.2021 09:05", "a,1,1,,01.02.2021 09:05"]
    write_export(
        exports, "south/1.csv", '"sku",price,qty,sku_id,timestamp', *day_first_lines
    )
    write_export(
        exports, "south/2.csv", "sku,price,sku_id,timestamp", "a,1,2,01.02.2021 09:05"
    )
    formats = ["yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dd.MM.yyyy HH:mm"]
    orders, quarantine = ingest_exports(spark, str(exports), formats, home)
    assert rows_of(orders) == [
        ("north", datetime(2021, 3, 28, 2, 30, 0, 1), 1, ' a,"b', 2.0, 3),
        ("south", datetime(2021, 2, 1, 9, 5), 2, None, None, None),
    ]
    assert rows_of(quarantine, "file_name", "line_no", "reason") == [
        ("north/1.csv", 3, "timestamp"),
        ("north/1.csv", 4, "field_count"),
        ("south/1.csv", 3, "sku_id"),
        ("south/2.csv", 1, "header"),
        ("south/2.csv", 2, "header"),
    ]
    assert ingest_orders(spark, str(exports), home).orders.isEmpty()


@pytest.mark.parametrize("name", ['a "b", c', "two\nlines"])
def test_large_staged_file_is_split_unless_it_has_multiline_values(
    spark, home, setting, monkeypatch, name
):
    monkeypatch.setattr(staged_csv, "LARGE_FILE_BYTES", 1000)
    setting("spark.sql.files.maxPartitionBytes", "1000")
    rows = [(date(2024, 1, 1), n, [name, "", None][n % 3], 1.5, 1) for n in range(200)]
    files = write_staged(spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1), home)
    staged_df = read_staged(spark, files, SALES_SCHEMA)
    assert rows_of(staged_df) == rows
    assert (staged_df.selectExpr("spark_partition_id()").distinct().count() == 1) == (
        "\n" in name
    )


def test_staged_file_round_trips_strings_and_numbers_exactly(spark, home):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é",
        "é",
        "\U0001f33f",
        "null",
    ]
    names = [None, *map("".join, itertools.product(fragments, repeat=3))]
    prices = itertools.cycle([None, 0.1 + 0.2, 1e-300, -1.2345678901234567e22])
    rows = [
        (date(2024, 1, 1), n, name, next(prices), 2**62) for n, name in enumerate(names)
    ]
    files = write_staged(spark.createDataFrame(rows, SALES_SCHEMA), home)
    assert rows_of(read_staged(spark, files, SALES_SCHEMA)) == rows


def test_staged_file_with_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "day,qty,sku,price,sku_id\n2024-01-01,5,a,1.0,1\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_staged(spark, str(tmp_path), SALES_SCHEMA).collect()
