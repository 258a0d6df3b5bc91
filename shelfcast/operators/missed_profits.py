"""Estimate missed profit where sales fell short of the median forecast.

This is a rough estimate: it assumes that demand was at least the forecast, and measures lost
revenue without subtracting costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    to_date,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_start, week_ending
from shelfcast.functions.numbers import clip_at_zero, nan_to_null, total
from shelfcast.operators.calendar import fill_missing_weeks
from shelfcast.operators.evaluation import with_actuals
from shelfcast.operators.joins import day_range_window, with_window_aggregates
from shelfcast.operators.market import with_category
from shelfcast.specs import Output

WEEKLY_MEDIAN = Output(horizon=7, quantile=0.5)


def missed_profit(sales: str, forecast: str, price: str) -> Column:
    """Return the sales shortfall against the forecast, clipped at zero and multiplied by the price."""
    return clip_at_zero(nan_to_null(col(forecast) - col(sales))) * nan_to_null(price)


def get_forecasts_with_weekly_actuals(
    history_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return deduplicated published forecasts that have a full week of actuals in ``next_7d``."""
    actuals_df = with_actuals(history_df, daily_df, [WEEKLY_MEDIAN.horizon])
    return actuals_df.filter(isnotnull(WEEKLY_MEDIAN.target))


def row_missed_profit(history_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute sales, revenue and missed profit for each product and forecast week."""
    weekly_df = get_forecasts_with_weekly_actuals(history_df, daily_df).select(
        "sku_id",
        "day",
        "price",
        col(WEEKLY_MEDIAN.target).alias("sales"),
        col(WEEKLY_MEDIAN.label).alias("forecast"),
    )
    return weekly_df.withColumns(
        {
            "revenue": col("sales") * col("price"),
            "missed_profit": missed_profit("sales", "forecast", "price"),
        }
    )


def weekly_missed_profits(
    df: DataFrame,
    sales: str = "sales",
    forecast: str = "forecast",
    day: str = "day",
    price: str = "price",
) -> DataFrame:
    """Sum revenue and missed profits across products by week ending Sunday, zero-filling gaps.

    Revenue is truncated to whole currency units. It is summed as a decimal because floating-point
    summation order could change the truncated result.
    """
    units = col(sales).cast("decimal(21,4)")
    revenue = units * nan_to_null(price).cast("decimal(16,2)")
    weekly_df = (
        df.filter(isnotnull(day))
        .groupBy(week_ending(day).alias("day"))
        .agg(
            total(revenue).cast("bigint").alias("revenue"),
            total(missed_profit(sales, forecast, price)).alias("missed_profits"),
        )
    )
    return fill_missing_weeks(weekly_df)


def aggregate_by_category(df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Aggregate ``row_missed_profit`` results by month and category, with each category's monthly share."""
    product_totals_df = df.groupBy("sku_id", month_start("day").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("missed_profit").alias("missed_profit")
    )
    category_totals_df = (
        with_category(product_totals_df, settings_df)
        .groupBy("month", "category")
        .agg(
            count("*").alias("products"),
            total("revenue").alias("revenue"),
            total("missed_profit").alias("missed_profits"),
        )
    )
    monthly_total = F.sum("missed_profits").over(Window.partitionBy("month"))
    return category_totals_df.withColumn(
        "missed_share", try_divide("missed_profits", monthly_total)
    )


def aggregate_by_stock_state(df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Aggregate ``row_missed_profit`` results by week and stock state over the forecast horizon."""
    daily_min_stock_df = readings_df.groupBy(
        "sku_id", to_date("checked_at").alias("day")
    ).agg(F.min("stock").alias("stock"))
    with_stock_df = with_window_aggregates(
        df.select("sku_id", "day", "missed_profit"),
        daily_min_stock_df,
        lowest=F.min("stock").over(day_range_window(1, WEEKLY_MEDIAN.horizon)),
    )
    stock_state = (
        when(isnull("lowest"), "unknown").when(col("lowest") > 0, "in").otherwise("out")
    )
    return with_stock_df.groupBy(
        week_ending("day").alias("week"), stock_state.alias("stock_state")
    ).agg(
        count("*").alias("observations"), total("missed_profit").alias("missed_profits")
    )
