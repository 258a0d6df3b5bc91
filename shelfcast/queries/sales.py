"""Queries for daily sales aggregations and order feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import order_status, sales
from shelfcast.plans.nightly_loads import DailyTotals, split_latest_load
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.order_csv import OrderIngestResult, ingest_orders
from shelfcast.sources.tables import read_table, stream_table, table_path
from shelfcast.sources.text_lines import stream_lines
from shelfcast.streaming.orders import AcceptedSales, OrderFileTotals


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _ingest_exports(spark: SparkSession, data_dir: str) -> OrderIngestResult:
    exports_path = table_path(data_dir, "order_csv_lines")
    return ingest_orders(spark, exports_path, new_run_folder(spark, "order-intake"))


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the stores' CSV exports, parsed into typed columns."""
    return _ingest_exports(spark, data_dir).orders


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined export lines, each with its first validation failure."""
    return _ingest_exports(spark, data_dir).quarantine


def daily_sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units from accepted orders per catalog variant, with 0 on days without sales."""
    statuses = read_table(spark, data_dir, "order_statuses")
    return order_status.daily_sales_by_status(_lines(spark, data_dir), statuses)


def daily_accepted_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum accepted units per product and day, without zero-filling or per-variant rows."""
    statuses = read_table(spark, data_dir, "order_statuses")
    return order_status.daily_accepted_qty(_lines(spark, data_dir), statuses)


def order_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's ordered units with its accepted sales."""
    statuses = read_table(spark, data_dir, "order_statuses")
    return order_status.reconcile_statuses(_lines(spark, data_dir), statuses)


def daily_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-day panel used for all features, forward/back-filling name and price."""
    return sales.daily_sales_panel(_lines(spark, data_dir))


def daily_sales_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense daily sales by name and price, filling gaps from every catalog variant."""
    return sales.daily_sales_dense(_lines(spark, data_dir))


def daily_sales_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense daily sales with each day's first non-null name and price, if any."""
    return sales.daily_sales_first_price(_lines(spark, data_dir))


def daily_qty_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per day, product, name and price."""
    return sales.daily_qty_by_variant(_lines(spark, data_dir))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per calendar day to reveal gaps that training would treat as no demand."""
    return sales.order_calendar(_lines(spark, data_dir))


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct name and price combinations ordered for each product."""
    return sales.sku_catalog(_lines(spark, data_dir))


def sku_head(
    spark: SparkSession, data_dir: str, rows: int = 10, sku_id: int | None = None
) -> DataFrame:
    """Preview the first rows of daily sales, ordered by product and day."""
    return sales.preview_daily_sales(_lines(spark, data_dir), rows, sku_id)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's constant-price periods and the units sold in each."""
    return sales.price_history(sales.daily_totals(_lines(spark, data_dir)))


def approx_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly order volume, with approximate distinct counts of orders and products."""
    return sales.aggregate_weekly_activity(_lines(spark, data_dir))


def daily_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily totals for all earlier loads, upsert the latest load and return the table."""
    totals_table = DailyTotals(spark, new_run_folder(spark, "daily-totals"))
    for batch_df in split_latest_load(_lines(spark, data_dir)):
        totals_table.merge(batch_df)
    return totals_table.read()


def order_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stores' CSV exports as a stream and return the daily totals."""
    job = OrderFileTotals(spark, new_run_folder(spark, "order-files"))
    return job.catch_up(stream_lines(spark, table_path(data_dir, "order_csv_lines")))


def accepted_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines and statuses as two streams and return accepted daily sales."""
    job = AcceptedSales(spark, new_run_folder(spark, "accepted-sales"))
    return job.catch_up(
        stream_table(spark, data_dir, "order_lines"),
        stream_table(spark, data_dir, "order_statuses"),
    )
