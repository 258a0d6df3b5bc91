"""Fill calendar gaps and compute window aggregates over ``qty`` in one step.

This is the most expensive step of every job, and most product-days have zero sales. Window
functions would sort and buffer all of them. Instead, each product's daily and cumulative units are
built as two calendar-length arrays, directly from the days with sales. Each output row then reads
its window frames from those arrays in generated code, which is about three times faster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    datediff,
    expr,
    inline,
    sort_array,
    struct,
)

from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.calendar import DateRange, explode_date_ranges, stretches
from shelfcast.operators.windows import add_windows, percentile_of_sorted
from shelfcast.specs import Feature, WindowSum

# Only the first and last segment of a date range can exclude their source day; qty is then 0.
_DAYS_BEFORE_SQL = "greatest(0, least(s.own_offset, s.length - 1))"
_DAILY_UNITS_SQL = f"""flatten(transform(stretches, s -> concat(
    array_repeat(0L, {_DAYS_BEFORE_SQL}), array(s.qty), array_repeat(0L, s.length - {_DAYS_BEFORE_SQL} - 1))))"""
_CUMULATIVE_UNITS_SQL = f"""concat(
    array(stretches[0].total - stretches[0].qty),
    flatten(transform(stretches, s -> concat(
        array_repeat(s.total - s.qty, {_DAYS_BEFORE_SQL}), array_repeat(s.total, s.length - {_DAYS_BEFORE_SQL})))))"""


def fill_calendar_with_windows(
    daily_sales: DataFrame,
    features: Sequence[Feature] = (),
    targets: Sequence[WindowSum] = (),
    trailing: Sequence[WindowSum] = (),
    span: DateRange | None = None,
    carry: bool = True,
) -> DataFrame:
    """Compute the equivalent of ``add_windows`` on ``fill_calendar(daily_sales, span, carry)``.

    Spark cannot prune columns through the arrays, so pass only the columns that are needed.
    """
    frame_exprs, output_exprs = {}, {}
    for feature in _filter_qty_windows(features):
        days = feature.days
        if feature.statistic == "avg":
            output_exprs[feature.name] = f"{_window_sum_sql(1 - days, 0)} / {days}"
        else:
            frame_exprs[days] = (
                f"sort_array(slice(_units, greatest(_at + {2 - days}, 1), {days}))"
            )
            percentile_sql = percentile_of_sorted(
                f"_sorted_{days}", days, feature.level
            )
            output_exprs[feature.name] = (
                f"if(_at >= {days - 1}, {percentile_sql}, NULL)"
            )
    output_exprs.update(
        {
            spec.name: _window_sum_sql(1, spec.days)
            for spec in _filter_qty_windows(targets)
        }
    )
    output_exprs.update(
        {
            spec.name: _window_sum_sql(-spec.days, -1)
            for spec in _filter_qty_windows(trailing)
        }
    )

    panel = explode_date_ranges(
        _add_series_arrays(stretches(daily_sales, span, carry)), daily_sales, carry
    )
    sales_cols = [name for name in panel.columns if name in daily_sales.columns]
    panel = (
        panel.withColumn("_at", null_to_zero(datediff("day", "_origin")))
        .selectExpr(
            "*", *(f"{frame} AS _sorted_{days}" for days, frame in frame_exprs.items())
        )
        .selectExpr(
            *(f"`{name}`" for name in sales_cols),
            *(f"{v} AS `{k}`" for k, v in output_exprs.items()),
        )
    )
    spec_groups = (features, targets, trailing)
    non_qty_groups = [
        [spec for spec in specs if spec.column != "qty"] for specs in spec_groups
    ]
    if not any(non_qty_groups):
        return panel
    output_cols = [*sales_cols, *(spec.name for specs in spec_groups for spec in specs)]
    return add_windows(add_revenue(panel), *non_qty_groups).selectExpr(
        [f"`{name}`" for name in output_cols]
    )


def add_revenue(df: DataFrame) -> DataFrame:
    """Add ``revenue`` if it is missing and ``price`` exists. Days without sales always get 0."""
    if "price" not in df.columns or "revenue" in df.columns:
        return df
    return df.withColumn("revenue", expr("if(qty = 0, 0D, qty * price)"))


def _filter_qty_windows(specs: Sequence) -> list:
    return [spec for spec in specs if spec.column == "qty"]


def _window_sum_sql(start: int, end: int) -> str:
    """Return SQL summing units from day offset ``start`` to ``end``, or null if out of bounds."""
    return f"double(get(_totals, _at + {end + 1}) - get(_totals, _at + {start}))"


def _add_series_arrays(segments: DataFrame) -> DataFrame:
    """Add per-product arrays of daily ``_units`` and cumulative ``_totals`` since ``_origin``."""
    fields = [
        "since",
        *(name for name in segments.columns if name not in ("sku_id", "since")),
    ]
    products = segments.groupBy("sku_id").agg(
        F.min("since").alias("_origin"),
        sort_array(collect_list(struct(*fields))).alias("stretches"),
    )
    series = products.selectExpr(
        "*", f"{_DAILY_UNITS_SQL} AS _units", f"{_CUMULATIVE_UNITS_SQL} AS _totals"
    )
    return series.select("sku_id", "_origin", "_units", "_totals", inline("stretches"))
