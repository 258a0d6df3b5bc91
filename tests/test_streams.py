"""Tests that streaming jobs converge to the batch result despite out-of-order rows and crashes."""

from datetime import datetime
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.plans.forecast_store import ForecastStore
from shelfcast.queries import inventory_sql, models_sql, sales_sql, service_sql
from shelfcast.queries.inputs import current_forecasts
from shelfcast.sources.tables import SCHEMAS, read_table, stream_table, table_path
from shelfcast.sources.text_lines import stream_lines
from shelfcast.sources.versioned import VersionedTable, partition_by_hash
from shelfcast.streaming import stock
from shelfcast.streaming.orders import (
    AcceptedSales,
    ForecastRefresh,
    OrderFileTotals,
    read_order_history,
)
from shelfcast.streaming.requests import RequestService
from shelfcast.streaming.stock import (
    LatestStock,
    LowStockAlerts,
    ReplenishmentRecommendations,
)
from tests.awkward_data import FORECAST_HEADER
from tests.support import (
    assert_same_table,
    physical_plan,
    rows_of,
    run_sql,
    stopping_before_commit,
    read_stored_table,
    write_text_files,
)


def write_file_atomically(input_dir, table_name, table):
    """Write a Parquet file and rename it into place so readers never see a partial file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / "arriving")
    (input_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture
def deliver_roughly(spark, data_dir, tmp_path):
    """Run a job on its input split into three random batches, injecting a crash in the second."""

    def run_with_crash(job, table_names, crash_at):
        rng = np.random.default_rng(0)
        input_dir = tmp_path / "inbox"
        tables = {name: read_stored_table(data_dir, name) for name in table_names}
        batch_ids = {
            name: rng.integers(0, 3, table.num_rows) for name, table in tables.items()
        }
        for batch_id in range(3):
            for name, table in tables.items():
                write_file_atomically(
                    input_dir, name, table.filter(batch_ids[name] == batch_id)
                )
            streams = [
                stream_table(spark, str(input_dir), name) for name in table_names
            ]
            if batch_id == 1:
                with stopping_before_commit(crash_at):
                    job.run(*streams)
            else:
                job.run(*streams)
        return job.result()

    return run_with_crash


def test_accepted_sales(spark, data_dir, home, deliver_roughly):
    job = AcceptedSales(spark, home)
    result = deliver_roughly(
        job, ["order_lines", "order_statuses"], crash_at="status_counts"
    )
    assert_same_table(result, run_sql(data_dir, sales_sql.ACCEPTED_SALES_STREAM))


def test_forecast_refresh(spark, data_dir, home, deliver_roughly):
    job = ForecastRefresh(spark, home, table_path(data_dir, "saved_models"))
    result = deliver_roughly(job, ["order_lines"], crash_at="forecasts")
    assert_same_table(result, run_sql(data_dir, models_sql.FORECAST_REFRESH_STREAM))


def test_latest_stock(spark, data_dir, home, deliver_roughly):
    result = deliver_roughly(
        LatestStock(spark, home), ["stock_readings"], crash_at="stock"
    )
    assert_same_table(result, run_sql(data_dir, inventory_sql.LATEST_STOCK_STREAM))


def test_replenishment_recommendations(spark, data_dir, home, deliver_roughly):
    job = ReplenishmentRecommendations(
        spark, home, lambda: current_forecasts(spark, data_dir)
    )
    result = deliver_roughly(job, ["stock_readings"], crash_at="answers")
    assert_same_table(result, run_sql(data_dir, inventory_sql.REPLENISHMENT_STREAM))


def test_low_stock_alerts(spark, data_dir, home, deliver_roughly):
    job = LowStockAlerts(spark, home, lambda: current_forecasts(spark, data_dir))
    result = deliver_roughly(job, ["stock_readings"], crash_at="alerts")
    assert_same_table(result, run_sql(data_dir, inventory_sql.LOW_STOCK_ALERT_STREAM))


def test_alerts_resume_from_last_alert_when_readings_arrive_in_order(
    spark, data_dir, tmp_path, home
):
    readings = read_stored_table(data_dir, "stock_readings").sort_by("checked_at")
    job = LowStockAlerts(spark, home, lambda: current_forecasts(spark, data_dir))
    for indices in np.split(np.arange(readings.num_rows), [500, 1500]):
        write_file_atomically(
            tmp_path / "inbox", "stock_readings", readings.take(indices)
        )
    result = job.catch_up(
        stream_table(spark, tmp_path / "inbox", "stock_readings", files_per_batch=1)
    )
    assert_same_table(result, run_sql(data_dir, inventory_sql.LOW_STOCK_ALERT_STREAM))


def test_late_reading_replays_only_affected_sku_from_its_timestamp(spark, home):
    def make_batch(*readings):
        rows = [
            (sku_id, datetime(2024, month, 1), units)
            for sku_id, month, units in readings
        ]
        return spark.createDataFrame(rows, SCHEMAS["stock_readings"])

    forecasts = spark.createDataFrame([(1, 5.0), (2, 5.0)], ["sku_id", "pred_21d_q10"])
    job = LowStockAlerts(spark, home, lambda: forecasts)
    for batch_id, (month, units) in enumerate([(1, 0), (2, 0), (4, 9), (5, 0)]):
        job.apply(make_batch((1, month, units), (2, month, units)), batch_id)
    with patch.object(
        stock, "low_stock_alerts", wraps=stock.low_stock_alerts
    ) as alerts_spy:
        job.apply(make_batch((1, 3, 8)), 4)
    replayed = rows_of(
        alerts_spy.call_args.args[0].selectExpr("sku_id", "month(checked_at)")
    )
    assert replayed == [(1, 1), (1, 3), (1, 4), (1, 5)]
    alerts = rows_of(job.result().selectExpr("sku_id", "month(checked_at)"))
    assert alerts == [(1, 1), (1, 3), (1, 5), (2, 1), (2, 4), (2, 5)]


def test_late_status_lookup_prunes_partitions_without_shuffling_history(
    spark, home, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = VersionedTable(spark, home, partition_by_hash("order_id"))
    history.append(spark.range(5000).selectExpr("id DIV 2 AS order_id"))
    matched_df = read_order_history(
        history, spark.createDataFrame([(3,), (2499,)], ["order_id"])
    )
    assert rows_of(matched_df) == [(3,), (3,), (2499,), (2499,)]
    assert len(matched_df.inputFiles()) == 2
    assert "BroadcastHashJoin LeftSemi" in physical_plan(matched_df)


def test_request_service(spark, data_dir, home, deliver_roughly):
    store = ForecastStore(spark, f"{home}/store")
    store.ingest(read_table(spark, data_dir, "forecast_upload_lines"))
    result = deliver_roughly(
        RequestService(spark, home, store), ["stock_requests"], crash_at="replies"
    )
    assert_same_table(result, run_sql(data_dir, service_sql.REQUEST_SERVICE_STREAM))


def test_requests_before_first_upload_return_no_forecasts_status(spark, data_dir, home):
    job = RequestService(spark, home, ForecastStore(spark, f"{home}/store"))
    responses = job.catch_up(stream_table(spark, data_dir, "stock_requests"))
    assert set(rows_of(responses, "status")) == {("invalid",), ("no_forecasts",)}


def test_order_file_totals(spark, data_dir, tmp_path, home):
    lines = read_stored_table(data_dir, "order_csv_lines")
    is_recent = pc.greater(lines["file_name"], "orders_2022")
    job = OrderFileTotals(spark, home)
    input_dir = write_text_files(lines.filter(is_recent), tmp_path / "inbox")
    job.run(stream_lines(spark, input_dir))
    write_text_files(lines.filter(pc.invert(is_recent)), tmp_path / "inbox")
    with stopping_before_commit("totals"):
        job.run(stream_lines(spark, input_dir))
    result = job.catch_up(stream_lines(spark, input_dir))
    assert_same_table(result, run_sql(data_dir, sales_sql.ORDER_FILE_STREAM))
    assert_same_table(
        job.quarantine(), run_sql(data_dir, sales_sql.REJECTED_ORDER_LINES)
    )


def test_running_stream_uses_new_forecasts_for_new_readings_only(spark, tmp_path, home):
    store = ForecastStore(spark, f"{home}/store")
    input_dir = tmp_path / "inbox"

    def upload_forecast_and_write_readings(hour, forecast):
        csv_lines = [FORECAST_HEADER, "1,2024-01-01" + f",{forecast}" * 9]
        rows = [
            ("f", n, line, datetime(2024, 1, 1, hour))
            for n, line in enumerate(csv_lines, 1)
        ]
        store.ingest(spark.createDataFrame(rows, SCHEMAS["forecast_upload_lines"]))
        timestamps = [
            datetime(2024, 1, 1, reading_hour, 30) for reading_hour in range(hour + 1)
        ]
        readings = [{"sku_id": 1, "checked_at": ts, "stock": 10} for ts in timestamps]
        write_file_atomically(
            input_dir, "stock_readings", pa.Table.from_pylist(readings)
        )

    upload_forecast_and_write_readings(0, forecast=12)
    job = ReplenishmentRecommendations(spark, home, store.current)
    query = job.start(
        stream_table(spark, input_dir, "stock_readings"), every="1 second"
    )
    try:
        query.processAllAvailable()
        upload_forecast_and_write_readings(1, forecast=50)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        quantity for _, quantity in rows_of(job.result(), "checked_at", "quantity")
    ] == [2, 40]
