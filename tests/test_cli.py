"""Test that CLI commands persist their state to the given paths."""

import shutil

import pytest

from shelfcast.cli import main
from shelfcast.plans.nightly_loads import DailyTotals
from shelfcast.queries import inventory_sql, sales_sql
from shelfcast.sources.tables import table_path
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.stock import LatestStock
from tests.awkward_data import FORECAST_HEADER
from tests.support import assert_same_table, rows_of, run_sql


def run(*args, **options):
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_purchase_uses_latest_valid_upload(spark, data_dir, tmp_path, home):
    upload = tmp_path / "forecasts.csv"
    store = tmp_path / "store"
    upload.write_text(f"{FORECAST_HEADER}\n2,2022-08-31{',50.5' * 9}\n")
    run("upload", files=upload, store=store)
    upload.write_text(f"{FORECAST_HEADER}\n2,2022-08-31,999\n")
    with pytest.raises(SystemExit, match="line 2: wrong number of fields"):
        run("upload", files=upload, store=store)

    settings, readings = (
        table_path(data_dir, name) for name in ("sku_settings", "stock_readings")
    )
    run(
        "purchase",
        settings=settings,
        readings=readings,
        store=store,
        home=home,
        cycle="monday",
    )
    assert rows_of(VersionedTable(spark, home).read()) == [(None, 2, 11, "monday")]


def test_report_does_not_overwrite_existing_output(spark, data_dir, home):
    run("report", "order_calendar", data=data_dir, output=home)
    with pytest.raises(Exception, match="already exists"):
        run("report", "sku_catalog", data=data_dir, output=home)
    assert_same_table(
        spark.read.parquet(home), run_sql(data_dir, sales_sql.ORDER_CALENDAR)
    )


def test_merge_load_upserts_daily_totals(spark, data_dir, home):
    run("merge-load", lines=table_path(data_dir, "order_lines"), home=home)
    totals = DailyTotals(spark, f"{home}/totals").read()
    assert_same_table(totals, run_sql(data_dir, sales_sql.DAILY_SALES_UPSERT))


def test_stream_without_trigger_interval_stops_after_available_data(
    spark, data_dir, tmp_path, home
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(table_path(data_dir, "stock_readings"), input_dir)
    run("stream-stock", readings=input_dir, home=home)
    expected = run_sql(data_dir, inventory_sql.LATEST_STOCK_STREAM)
    assert_same_table(LatestStock(spark, home).result(), expected)
