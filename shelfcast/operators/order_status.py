"""Sales aggregations restricted to accepted orders.

A line counts once per accepted status record of its order. Status records are pre-aggregated per
order and the line's quantity is multiplied by the count, which avoids join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, rand, to_date, when

from shelfcast.functions.dates import format_iso_date
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import observed_calendar
from shelfcast.operators.joins import salted_lookup_join
from shelfcast.operators.sales import (
    PRODUCT_DAY_KEY,
    VARIANT_KEY,
    filter_dated_lines,
    variants,
)
from shelfcast.operators.variant_grid import build_variant_grid
from shelfcast.sources.staging import materialize

# Status codes for which an order counts as a sale.
ACCEPTED_STATUSES = (1, 3, 4, 5, 6)

# Fraction of lines sampled to detect very large orders (skewed join keys).
ORDER_SAMPLE_FRACTION = 0.001


def status_counts(
    statuses: DataFrame, accepted: Collection[int] = ACCEPTED_STATUSES
) -> DataFrame:
    """Count each order's status ``records`` and how many of them are ``accepted``."""
    return statuses.groupBy("order_id").agg(
        count("*").alias("records"),
        count_if(col("status_id").isin(*accepted)).alias("accepted"),
    )


def aggregate_matched_lines(
    lines: DataFrame,
    counts: DataFrame,
    order_sizes: DataFrame | None = None,
    line_count: int = 0,
) -> DataFrame:
    """Join dated lines to status counts; sum ``matches`` and accepted units per product and day."""
    return (
        salted_lookup_join(
            lines, counts, "order_id", "inner", PRODUCT_DAY_KEY, order_sizes, line_count
        )
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            F.sum("records").alias("matches"),
            total(col("qty") * col("accepted")).alias("qty"),
        )
    )


def daily_accepted_qty(
    lines: DataFrame, statuses: DataFrame, accepted: Collection[int] = ACCEPTED_STATUSES
) -> DataFrame:
    """Sum accepted units per product and day; 0 if status records exist but none is accepted."""
    counts = status_counts(statuses, accepted)
    return aggregate_matched_lines(
        filter_dated_lines(lines), counts, line_count=lines.count()
    )


def _summarize_lines(lines: DataFrame) -> DataFrame:
    """Count lines per variant, per day and per sampled order in a single pass."""
    sampled_order_id = when(rand(0) < ORDER_SAMPLE_FRACTION, col("order_id"))
    keyed_lines = lines.withColumns(
        {"day": to_date("timestamp"), "order_id": sampled_order_id}
    )
    return keyed_lines.groupingSets(
        [VARIANT_KEY, ["day"], ["order_id"]], *VARIANT_KEY, "day", "order_id"
    ).count()


def daily_sales_by_status(
    lines: DataFrame, statuses: DataFrame, accepted: Collection[int] = ACCEPTED_STATUSES
) -> DataFrame:
    """Return accepted units for every catalog variant on every day with at least one order.

    The lines are scanned twice: once for the status join, and once for a materialized summary
    that provides the catalog, the calendar and a sample of the orders.
    """
    summary = materialize(_summarize_lines(lines), "order-summary")
    counts = status_counts(statuses.filter(col("status_id").isin(*accepted)), accepted)
    order_sizes = summary.dropna(subset="order_id")
    daily_sales = aggregate_matched_lines(
        filter_dated_lines(lines), counts, order_sizes, lines.count()
    )
    product_level_sales = daily_sales.selectExpr(
        "*", "string(NULL) AS sku", "double(NULL) AS price"
    )
    catalog = variants(summary).withColumn("sales_per_day", lit(1))
    grid = build_variant_grid(catalog, observed_calendar(summary), product_level_sales)
    return grid.withColumn("day", format_iso_date(col("day")))


def reconcile_statuses(
    lines: DataFrame, statuses: DataFrame, accepted: Collection[int] = ACCEPTED_STATUSES
) -> DataFrame:
    """Break down each product's ordered units into accepted, refused and missing status."""
    qty = col("qty")
    counts = status_counts(statuses, accepted)
    return (
        salted_lookup_join(
            filter_dated_lines(lines),
            counts,
            "order_id",
            "left",
            PRODUCT_DAY_KEY,
            fact_rows=lines.count(),
        )
        .groupBy("sku_id")
        .agg(
            total(qty).alias("ordered_qty"),
            total(when(col("accepted") > 0, qty)).alias("accepted_qty"),
            total(when(col("accepted") == 0, qty)).alias("refused_qty"),
            total(when(isnull("accepted"), qty)).alias("no_status_qty"),
            total(qty * col("accepted")).alias("counted_qty"),
        )
    )
