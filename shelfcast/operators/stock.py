"""Inventory metrics from stock readings: current levels, stock-outs, overstock and turnover.

A reading with null stock is a failed check and is ignored everywhere. Readings with the same
product and timestamp are duplicate deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    to_date,
    try_divide,
    when,
)

from shelfcast.functions.dates import hours_between, month_start
from shelfcast.functions.numbers import clip_at_zero, null_to_zero, total
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.market import with_category
from shelfcast.operators.sales import PRODUCT_DAY_KEY

READING_KEY = ["sku_id", "checked_at"]


def filter_successful_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``stock``."""
    return readings.filter(isnotnull("stock"))


def latest_stock(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each product. Also supports streaming DataFrames."""
    return (
        filter_successful_readings(readings)
        .groupBy("sku_id")
        .agg(
            F.max("checked_at").alias("checked_at"),
            max_by("stock", "checked_at").alias("stock"),
        )
    )


def get_closing_stock(readings: DataFrame) -> DataFrame:
    """Return each product's last ``stock`` value for every day that has a reading."""
    return (
        filter_successful_readings(readings)
        .groupBy("sku_id", to_date("checked_at").alias("day"))
        .agg(max_by("stock", "checked_at").alias("stock"))
    )


def out_of_stock_rate(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the share of checked products with no closing stock, per day and category."""
    return (
        with_category(get_closing_stock(readings), settings)
        .groupBy("day", "category")
        .agg(
            count("*").alias("products"),
            count_if(col("stock") <= 0).alias("out_of_stock"),
        )
        .withColumn("rate", col("out_of_stock") / col("products"))
    )


def find_state_runs(readings: DataFrame, state: Column) -> DataFrame:
    """Return the first reading of each run of consecutive readings with equal ``state``, per product.

    Adds ``state``, ``readings`` (the run length), ``ended_at`` (the start of the next run) and
    ``is_first`` (true for a product's first run).

    A product can have any number of readings, so they are never sorted in a single task. Runs are
    first detected within each hour. Only an hour's first and last run can cross an hour boundary,
    so only those are shuffled by product and merged.
    """
    hour_window = Window.partitionBy("sku_id", "day", "hour")
    ordered_window = hour_window.orderBy("checked_at")
    next_position = coalesce(lead("position").over(ordered_window), col("size") + 1)
    hourly_runs = (
        readings.dropDuplicates(READING_KEY)
        .withColumns(
            {"state": state, "day": to_date("checked_at"), "hour": hour("checked_at")}
        )
        .withColumns(
            {
                "position": row_number().over(ordered_window),
                "previous": lag("state").over(ordered_window),
                "size": count("*").over(
                    ordered_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter(~col("state").eqNullSafe(col("previous")))
        .select(
            *readings.columns,
            "state",
            (next_position - col("position")).alias("readings"),
            lead("checked_at").over(ordered_window).alias("ended_at"),
            (col("position") == 1).alias("opens_hour"),
        )
    )
    is_boundary = col("opens_hour") | isnull("ended_at")
    interior_runs = (
        hourly_runs.filter(~is_boundary)
        .drop("opens_hour")
        .withColumn("is_first", lit(False))
    )
    return _merge_adjacent_runs(hourly_runs.filter(is_boundary)).unionByName(
        interior_runs
    )


def _merge_adjacent_runs(boundary_runs: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("sku_id").orderBy("checked_at")
    is_continuation = col("opens_hour") & col("state").eqNullSafe(
        lag("state").over(product_window)
    )
    ended_at = coalesce("ended_at", lead("checked_at").over(product_window))
    first_value_cols = boundary_runs.drop(
        "sku_id", "readings", "ended_at", "opens_hour"
    ).columns
    return (
        boundary_runs.withColumns({"starts": ~is_continuation, "ended_at": ended_at})
        .withColumn("run", count_if("starts").over(product_window))
        .groupBy("sku_id", "run")
        .agg(
            *(min_by(name, "checked_at").alias(name) for name in first_value_cols),
            F.sum("readings").alias("readings"),
            max_by("ended_at", "checked_at").alias("ended_at"),
        )
        .withColumn("is_first", col("run") == 1)
        .drop("run")
    )


def stockout_spells(readings: DataFrame) -> DataFrame:
    """Return each stock-out period and its duration in hours, which is null while it is ongoing."""
    stockouts = find_state_runs(
        filter_successful_readings(readings), col("stock") <= 0
    ).filter("state")
    return stockouts.select(
        "sku_id",
        col("checked_at").alias("started_at"),
        col("ended_at").alias("restocked_at"),
        "readings",
        hours_between(col("checked_at"), col("ended_at")).alias("hours"),
    )


def low_stock_alerts(checks: DataFrame) -> DataFrame:
    """Return a 'low' or 'recovered' alert whenever a product's stock crosses its ``threshold``."""
    runs = find_state_runs(checks, col("stock") <= col("threshold"))
    return runs.filter(col("state") | ~col("is_first")).select(
        *READING_KEY,
        when(col("state"), "low").otherwise("recovered").alias("alert"),
        "stock",
        "threshold",
    )


def find_overstocked_products(
    readings: DataFrame, daily_sales: DataFrame, days: int = 60
) -> DataFrame:
    """Find products whose stock exceeds the last ``days`` days of sales, valued at the latest price."""
    units_sold_col = f"sold_{days}d"
    is_recent = col("day") > date_sub(DateRange.of(daily_sales).last, days)
    sales_summary = (
        daily_sales.withColumn("recent_qty", when(is_recent, col("qty")))
        .groupBy("sku_id")
        .agg(
            F.sum("recent_qty").alias(units_sold_col),
            F.max(when(col("qty") > 0, col("day"))).alias("last_sale_day"),
            max_by("price", when(isnotnull("price"), col("day"))).alias("price"),
        )
    )
    return (
        latest_stock(readings)
        .filter(col("stock") > 0)
        .join(sales_summary, "sku_id", "left")
        .withColumns(
            {
                units_sold_col: null_to_zero(units_sold_col),
                "frozen_value": col("stock") * col("price"),
            }
        )
        .filter(col("stock") > col(units_sold_col))
        .select("sku_id", "stock", units_sold_col, "last_sale_day", "frozen_value")
    )


def turnover(readings: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute inventory turnover and days on hand per product and month, over days with readings."""
    monthly_stats = (
        get_closing_stock(readings)
        .join(daily_sales, PRODUCT_DAY_KEY, "left")
        .groupBy("sku_id", month_start("day").alias("month"))
        .agg(
            count("*").cast("int").alias("days"),
            avg(clip_at_zero(col("stock"))).alias("avg_stock"),
            total("qty").alias("units"),
        )
    )
    units = col("units")
    return monthly_stats.withColumns(
        {
            "turnover": try_divide(units, "avg_stock"),
            "days_on_hand": when(units > 0, col("avg_stock") * col("days") / units),
        }
    )
