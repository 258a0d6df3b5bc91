"""Aggregate order lines into daily sales.

Order lines are always aggregated to product-days before any grouping by product. This limits skew:
even a bestseller then has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    isnotnull,
    lag,
    last,
    lead,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
)

from shelfcast.functions.dates import week_ending
from shelfcast.functions.numbers import nan_to_null, total
from shelfcast.operators.calendar import DateRange, contiguous_calendar, fill_calendar
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.variant_grid import build_variant_grid
from shelfcast.sources.staging import materialize

PRODUCT_DAY_KEY = ["sku_id", "day"]
VARIANT_KEY = ["sku_id", "sku", "price"]


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a timestamp and ``sku_id``, add ``day``, and convert NaN prices to null."""
    valid_lines = lines.filter(isnotnull("timestamp") & isnotnull("sku_id"))
    return valid_lines.withColumns(
        {"day": to_date("timestamp"), "price": nan_to_null("price")}
    )


def first_non_null_by(
    col_name: str, order_by: Sequence[str] = ("timestamp",)
) -> Column:
    """Aggregate to a struct of the first non-null ``col_name`` and its ``order_by`` fields.

    Ties resolve to the smallest value.
    """
    return F.min(when(isnotnull(col_name), struct(*order_by, col_name)))


def daily_totals(
    lines: DataFrame, order_by: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Aggregate order lines to total ``qty`` and the first name and price per product and day.

    Name and price are chosen independently, each as the first non-null value by ``order_by``.
    Spark uses a sort-based aggregation here. Grouping by day first is fastest, because lines
    mostly arrive in that order.
    """
    return (
        filter_dated_lines(lines)
        .groupBy("day", "sku_id")
        .agg(
            first_non_null_by("sku", order_by)["sku"].alias("sku"),
            first_non_null_by("price", order_by)["price"].alias("price"),
            total("qty").alias("qty"),
        )
    )


def aggregate_recent_totals(
    lines: DataFrame, date_range: DateRange, order_by: Sequence[str] = ("timestamp",)
) -> DataFrame:
    """Compute ``daily_totals`` from the start of ``date_range``, when no forward fill is needed.

    A product's earlier lines collapse into one placeholder row, so the product stays in the result.
    Only their ``sku_id`` and ``timestamp`` are read, and the full history is never shuffled.
    """
    is_recent = col("timestamp") >= date_range.first.cast("timestamp_ntz")
    placeholders = (
        filter_dated_lines(lines.filter(~is_recent))
        .groupBy("sku_id")
        .agg(F.max("day").alias("day"))
    )
    recent_totals = daily_totals(lines.filter(is_recent), order_by)
    return recent_totals.unionByName(placeholders, allowMissingColumns=True)


def mask_product_names(lines: DataFrame) -> DataFrame:
    """Replace non-null product names with an empty string.

    Training only checks whether a name is null, and names account for most of the data size.
    """
    return lines.withColumn("sku", when(isnotnull("sku"), ""))


def aggregate_daily_qty(lines: DataFrame) -> DataFrame:
    """Sum ``qty`` per product and day, for days that have order lines."""
    return (
        filter_dated_lines(lines)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(total("qty").alias("qty"))
    )


def daily_qty_by_variant(lines: DataFrame) -> DataFrame:
    """Sum ``qty`` per day, product, name and price, dropping lines where any of these is null."""
    complete_lines = filter_dated_lines(lines).dropna(subset=["sku", "price"])
    return complete_lines.groupBy("day", *VARIANT_KEY).agg(total("qty").alias("qty"))


def daily_sales_panel(lines: DataFrame) -> DataFrame:
    """Return one row per product and calendar day, with name and price filled across gaps."""
    return fill_calendar(daily_totals(lines))


def daily_sales_first_price(lines: DataFrame) -> DataFrame:
    """Return one row per product and calendar day; name and price are null on days without lines."""
    return fill_calendar(daily_totals(lines), carry=False)


def _clean_product_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("sku_id")).withColumn("price", nan_to_null("price"))


def variants(lines: DataFrame) -> DataFrame:
    """Return each product's distinct name and price pairs, treating null as a distinct value."""
    return _clean_product_lines(lines).select(*VARIANT_KEY).distinct()


def variant_days(lines: DataFrame) -> DataFrame:
    """Sum ``qty`` per day, product, name and price, keeping groups with null keys.

    Catalogs, calendars and totals can all be derived from this without rescanning the lines.
    """
    normalized = lines.withColumns(
        {"day": to_date("timestamp"), "price": nan_to_null("price")}
    )
    return normalized.groupBy("day", *VARIANT_KEY).agg(total("qty").alias("qty"))


def sku_catalog(lines: DataFrame) -> DataFrame:
    """Return each variant's line count, first and last day, and its product's variant count."""
    catalog = (
        _clean_product_lines(lines)
        .groupBy(*VARIANT_KEY)
        .agg(
            count("*").alias("lines"),
            to_date(F.min("timestamp")).alias("first_day"),
            to_date(F.max("timestamp")).alias("last_day"),
        )
    )
    variant_counts = catalog.groupBy("sku_id").agg(count("*").alias("variants"))
    return lookup_join(catalog, variant_counts, ["sku_id"])


def daily_sales_dense(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily sales by name and price, repeated for each variant of the product.

    Days without sales use the variant's name and price; days with sales keep their own. Products
    with several variants therefore fan out, so features are built on ``daily_sales_panel``.
    """
    summary = materialize(variant_days(lines), "variant-days")
    sales = summary.dropna()
    daily_counts = sales.groupBy(*PRODUCT_DAY_KEY).count()
    max_daily_counts = daily_counts.groupBy("sku_id").agg(
        F.max("count").alias("sales_per_day")
    )
    product_variants = lookup_join(
        variants(summary), max_daily_counts, ["sku_id"], "inner"
    )
    return build_variant_grid(product_variants, contiguous_calendar(sales), sales)


def sort_panel(sales: DataFrame) -> DataFrame:
    """Sort by product, then day. Needed only for output: no operator depends on row order."""
    return sales.orderBy(*PRODUCT_DAY_KEY)


def head(sales: DataFrame, rows: int = 10, sku_id: int | None = None) -> DataFrame:
    """Return the first rows by product and day with their ``position``, optionally for one product."""
    if sku_id is not None:
        sales = sales.filter(col("sku_id") == sku_id)
    row_struct = struct(
        *PRODUCT_DAY_KEY,
        *(name for name in sales.columns if name not in PRODUCT_DAY_KEY),
    )
    first_rows = (
        sort_panel(sales)
        .limit(rows)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    numbered = first_rows.select(posexplode("rows").alias("index", "row"))
    return numbered.select((col("index") + 1).alias("position"), "row.*")


def preview_daily_sales(
    lines: DataFrame, rows: int = 10, sku_id: int | None = None
) -> DataFrame:
    """Return the ``head`` of gap-filled daily units, filling only the products and days it needs."""
    dated_lines = filter_dated_lines(lines)
    date_range = DateRange.of(dated_lines)
    if sku_id is None:
        first_products = (
            dated_lines.select("sku_id").distinct().orderBy("sku_id").limit(rows)
        )
        sku_filter = col("sku_id") <= first_products.agg(F.max("sku_id")).scalar()
    else:
        sku_filter = col("sku_id") == sku_id
    return head(
        fill_calendar(
            aggregate_daily_qty(lines.filter(sku_filter)), date_range.head(rows)
        ),
        rows,
    )


def price_history(daily_sales: DataFrame) -> DataFrame:
    """Return periods of constant daily price over the full history, with the units sold in each.

    A price can only change on a day with order lines, so no gap filling is needed.
    """
    date_range = DateRange.of(daily_sales)
    product_window = Window.partitionBy("sku_id").orderBy("day")
    previous_price = last("price", True).over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = (
        daily_sales.withColumn("changed", col("price") != previous_price)
        .withColumn("period", count_if("changed").over(product_window))
        .groupBy("sku_id", "period")
        .agg(
            F.min("day").alias("day"),
            F.max("price").alias("price"),
            F.sum("qty").alias("units"),
        )
        .filter(isnotnull("price"))
    )
    return periods.select(
        "sku_id",
        when(col("period") == 0, date_range.first)
        .otherwise(col("day"))
        .alias("valid_from"),
        coalesce(date_sub(lead("day").over(product_window), 1), date_range.last).alias(
            "valid_to"
        ),
        "price",
        lag("price").over(product_window).alias("previous_price"),
        "units",
    )


def order_calendar(lines: DataFrame) -> DataFrame:
    """Count order lines for every day of the history. A zero count may indicate a feed outage."""
    daily_counts = (
        lines.filter(isnotnull("timestamp"))
        .groupBy(to_date("timestamp").alias("day"))
        .agg(count("*").alias("lines"))
    )
    return (
        contiguous_calendar(daily_counts)
        .join(daily_counts, "day", "left")
        .fillna({"lines": 0})
    )


def aggregate_weekly_activity(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Aggregate lines and units per week, with approximate distinct order and product counts.

    For the distinct counts, tasks shuffle only HyperLogLog sketches with relative standard
    deviation ``rsd``. An estimate depends only on the sketch's registers, so duplicate rows and
    partitioning cannot change it.
    """
    return (
        lines.filter(isnotnull("timestamp"))
        .groupBy(week_ending(to_date("timestamp")).alias("week"))
        .agg(
            count("*").alias("lines"),
            total("qty").alias("units"),
            approx_count_distinct("order_id", rsd).alias("approx_orders"),
            approx_count_distinct("sku_id", rsd).alias("approx_products"),
        )
    )
