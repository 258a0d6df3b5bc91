"""Test that export parsing fast paths match the general parser. Malformed input is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_csv, lit, struct

from shelfcast.functions.dates import parse_formatted
from shelfcast.sources.order_csv import ingest_exports
from shelfcast.sources.versioned import VersionedTable
from tests.support import rows_of

DAY_FIRST = "dd.MM.yyyy HH:mm:ss.SSSSSS"
ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DAYS = [
    "2021-03-28",
    "2021-02-29",
    "2020-02-29",
    "0000-01-01",
    "1582-10-10",
    "2021-13-01",
]
TIME_STRINGS = [
    "02:30:00.000001",
    "02:30:00.5",
    "24:00:00.000000",
    "23:59:60.000000",
    "09:05",
    "9:05",
]


@pytest.mark.parametrize(
    "formats",
    [
        [DAY_FIRST, ISO],
        ["MM.dd.yyyy HH:mm", "dd.MM.yyyy HH:mm"],
        ["d.M.yyyy H:mm[:ss.SSSSSS]"],
    ],
)
def test_timestamps_are_parsed_with_first_matching_format(spark, formats):
    texts = [
        f"{day}{sep}{time}" for day in DAYS for time in TIME_STRINGS for sep in "Tt "
    ]
    texts += [
        f"{'.'.join(day.split('-')[::-1])} {time}"
        for day in DAYS
        for time in TIME_STRINGS
    ]
    df = spark.createDataFrame([(text,) for text in [*texts, "", None]], "text string")
    csv_exprs = (
        from_csv("text", "t timestamp_ntz", {"timestampNTZFormat": f}).t
        for f in formats
    )
    expected = rows_of(df.withColumn("t", coalesce(*csv_exprs).cast("string")))
    parsed = parse_formatted(df.text, formats).cast("string")
    assert rows_of(df.withColumn("t", parsed)) == expected


def test_simple_timestamps_bypass_csv_parser(spark):
    texts = [("31.01.2021 09:05:00.000007",), ("2021-01-31T09:05:00.000007",)]
    null_struct = struct(lit(None).cast("timestamp_ntz").alias("moment"))
    with patch.object(F, "from_csv", return_value=null_struct):
        parsed = parse_formatted(col("text"), [DAY_FIRST, ISO]).cast("string")
    result_df = spark.createDataFrame(texts, "text string").select(parsed)
    assert rows_of(result_df) == [("2021-01-31 09:05:00.000007",)] * 2


def test_ingestion_lowers_and_restores_codegen_method_limit(
    spark, tmp_path, home, setting
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    seen_limits = []
    original_write = VersionedTable.replace_partitions

    def record_limit_and_write(*args, **kwargs):
        seen_limits.append(spark.conf.get(conf_key))
        original_write(*args, **kwargs)

    setting(conf_key, "65535")
    export_path = tmp_path / "orders.csv"
    export_path.write_text(
        "sku,price,qty,sku_id,timestamp\na,2,3,1,31.01.2021 09:05:00.000000\n"
    )
    with patch.object(VersionedTable, "replace_partitions", record_limit_and_write):
        assert (
            ingest_exports(spark, str(export_path), [DAY_FIRST], home).orders.count()
            == 1
        )
    assert (seen_limits, spark.conf.get(conf_key)) == (["8000"], "65535")
