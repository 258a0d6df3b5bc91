"""Automated replenishment and inventory reports."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import replenishment, stock
from shelfcast.operators.demand import impute_stockout_demand
from shelfcast.operators.sales import aggregate_daily_qty
from shelfcast.plans.service import place_orders
from shelfcast.queries.inputs import current_forecasts, load_current_stock, daily_sales
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.streaming.stock import (
    LatestStock,
    LowStockAlerts,
    ReplenishmentRecommendations,
)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_readings")


def _load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sku_settings")


def _load_stock_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_current_stock(spark, data_dir), current_forecasts(spark, data_dir)


def _build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    settings_df = _load_settings(spark, data_dir)
    return replenishment.service_level_orders(
        settings_df, *_load_stock_and_forecasts(spark, data_dir)
    )


def reorder_to_optimistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder recommendations for low-stock products.

    The reorder point is the pessimistic three-week forecast, and the order-up-to level is the
    optimistic one.
    """
    recommendations_df = replenishment.apply_reorder_rule(
        *_load_stock_and_forecasts(spark, data_dir)
    )
    return recommendations_df.filter("is_low").drop(
        "status", "is_low", "stock_forecast"
    )


def service_level_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order quantity at its configured horizon and service level."""
    return _build_orders(spark, data_dir).select(
        "sku_id",
        "horizon_days",
        "confidence_level",
        "stock",
        "status",
        "forecast",
        "quantity",
    )


def supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place today's recommended orders and return one purchase order per supplier."""
    lines_df = replenishment.filter_purchase_lines(_build_orders(spark, data_dir))
    location = new_run_folder(spark, "purchase-orders")
    placed_df = place_orders(
        lines_df, location, cycle=datetime.date.today().isoformat()
    )
    return replenishment.group_orders_by_supplier(placed_df)


def lead_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products at risk of a stockout within their delivery lead time."""
    settings_df = _load_settings(spark, data_dir)
    return replenishment.lead_time_risk(
        settings_df, *_load_stock_and_forecasts(spark, data_dir)
    )


def sku_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products lack the orders, models, forecasts or stock data needed to reorder."""
    return replenishment.check_sku_readiness(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "saved_models"),
        current_forecasts(spark, data_dir),
        _load_readings(spark, data_dir),
    )


def out_of_stock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of out-of-stock products per category."""
    return stock.out_of_stock_rate(
        _load_readings(spark, data_dir), _load_settings(spark, data_dir)
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods and their durations."""
    return stock.stockout_spells(_load_readings(spark, data_dir))


def stockout_corrected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand from sales, raising stockout days to the product's baseline level."""
    daily_df = aggregate_daily_qty(read_table(spark, data_dir, "order_lines"))
    return impute_stockout_demand(daily_df, _load_readings(spark, data_dir))


def overstock_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose stock exceeds 60 days of sales, with the capital tied up in them."""
    return stock.find_overstocked_products(
        _load_readings(spark, data_dir), daily_sales(spark, data_dir)
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover and days in inventory per product and month."""
    return stock.turnover(_load_readings(spark, data_dir), daily_sales(spark, data_dir))


def latest_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process stock readings as a stream and return each product's current stock."""
    job = LatestStock(spark, new_run_folder(spark, "latest-stock"))
    return job.catch_up(stream_table(spark, data_dir, "stock_readings"))


def replenishment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reorder rule to each streamed stock reading and return the recommendations."""
    location = new_run_folder(spark, "replenishment")
    job = ReplenishmentRecommendations(
        spark, location, lambda: current_forecasts(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "stock_readings"))


def low_stock_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock and recovery alerts raised by the streamed stock readings."""
    location = new_run_folder(spark, "low-stock-alerts")
    job = LowStockAlerts(spark, location, lambda: current_forecasts(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "stock_readings"))
