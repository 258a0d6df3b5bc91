"""Demand estimation: impute what a product would have sold without stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    last,
    least,
    lit,
    row_number,
    to_date,
    when,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.operators.calendar import DateRange, fill_calendar
from shelfcast.operators.sales import PRODUCT_DAY_KEY
from shelfcast.operators.stock import filter_successful_readings

BASELINE_DAYS = 60


def with_stock_status(daily_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return gap-filled daily ``qty`` with a ``stock_state`` of 'out', 'in' or 'unknown'.

    A day is 'out' if any reading found no stock. Sales and readings are aggregated by product and
    day and combined before gap filling, so the dense result is never shuffled.
    """
    grouped_readings = filter_successful_readings(readings_df).groupBy(
        "sku_id", to_date("checked_at").alias("day")
    )
    combined_df = daily_df.select(*PRODUCT_DAY_KEY, "qty").unionByName(
        grouped_readings.agg(F.min("stock").alias("lowest")), allowMissingColumns=True
    )
    sparse_df = (
        repartition_by_keys(combined_df, "sku_id")
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.sum("qty").alias("qty"), F.min("lowest").alias("lowest"))
        .withColumn("sales_days", count("qty").over(Window.partitionBy("sku_id")))
        .filter("sales_days > 0")
        .drop("sales_days")
    )
    stock_state = (
        when(col("lowest") <= 0, "out")
        .when(col("lowest") > 0, "in")
        .otherwise("unknown")
    )
    dense_df = fill_calendar(sparse_df, DateRange.of(daily_df), carry=False)
    return dense_df.select(*PRODUCT_DAY_KEY, "qty", stock_state.alias("stock_state"))


def impute_stockout_demand(
    daily_df: DataFrame, readings_df: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Add ``demand``: units sold, with ``usual_qty`` as a lower bound on stockout days.

    ``usual_qty`` is the mean over the product's previous ``days`` non-stockout days, regardless of
    their age. No value depends on future data.
    """
    is_stockout = col("stock_state") == "out"
    product_window = Window.partitionBy("sku_id").orderBy("day")
    status_window = Window.partitionBy("sku_id", "is_out").orderBy("day")
    rolling_sum = col("total") - lag("total", days, 0).over(status_window)
    rolling_mean = rolling_sum / least(row_number().over(status_window), lit(days))
    return (
        with_stock_status(daily_df, readings_df)
        .withColumn("is_out", is_stockout)
        .withColumn("total", F.sum("qty").over(status_window))
        .withColumn("level", when(~is_stockout, rolling_mean))
        .withColumn(
            "usual_qty", when(is_stockout, last("level", True).over(product_window))
        )
        .withColumn("demand", greatest("qty", "usual_qty"))
        .drop("is_out", "total", "level")
    )
