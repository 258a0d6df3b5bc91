"""Test that orders are partitioned by month without buffering in a task. All data is synthetic."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.execution import MAX_OPEN_FILES
from shelfcast.sources.order_csv import ingest_exports
from shelfcast.sources.versioned import VersionedTable
from tests.support import rows_of


def ingest_lines(spark, export_dir, table_dir, lines):
    export_path = export_dir / "orders.csv"
    export_path.write_text(
        "".join(f"{line}\n" for line in ["sku,price,qty,sku_id,timestamp", *lines])
    )
    return ingest_exports(spark, str(export_path), ["dd.MM.yyyy HH:mm"], table_dir)


def test_partitioned_write_avoids_sort(spark, tmp_path, home):
    plans, original_save = [], DataFrameWriter.save

    def explain_partitioned_write():
        return (
            spark.sql("EXPLAIN INSERT INTO filed SELECT id, id % 3 FROM range(9)")
            .first()
            .plan
        )

    def record_plan_and_save(*args, **kwargs):
        plans.append(explain_partitioned_write())
        original_save(*args, **kwargs)

    spark.sql(
        "CREATE TABLE filed (id bigint, month bigint) USING parquet PARTITIONED BY (month)"
    )
    with patch.object(DataFrameWriter, "save", record_plan_and_save):
        ingest_lines(spark, tmp_path, home, ["a,2,3,1,01.02.2021 09:05"])
    assert ["Sort" in plan for plan in plans] == [False]
    assert "Sort" in explain_partitioned_write()


@pytest.mark.parametrize("months", [0, 3, MAX_OPEN_FILES + 5])
def test_keeps_duplicates_and_quarantines_malformed_lines_for_any_month_count(
    spark, tmp_path, home, months
):
    timestamps = [datetime(2015 + n // 12, n % 12 + 1, 1) for n in range(months)]
    lines = [*(f",,,1,{ts:%d.%m.%Y %H:%M}" for ts in timestamps), "", "a,2,3,1,"]
    orders_df, quarantine_df = ingest_lines(spark, tmp_path, home, lines * 2)
    assert rows_of(orders_df) == [
        ("", ts, 1, None, None, None) for ts in sorted(timestamps * 2)
    ]
    assert (
        rows_of(quarantine_df, "reason")
        == [("field_count",)] * 2 + [("timestamp",)] * 2
    )
    for ts in timestamps[:1] + timestamps[-1:]:
        partition_df = VersionedTable(spark, home).read([f"{ts:%Y-%m-%d}"])
        assert rows_of(partition_df, "timestamp") == [(ts,)] * 2
