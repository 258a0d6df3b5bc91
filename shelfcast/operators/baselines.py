"""Baseline forecasts that do not require a fitted model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.market import with_category
from shelfcast.operators.series import fill_calendar_with_windows
from shelfcast.specs import HORIZONS, DEFAULT_SPEC, ModelSpec, Output

MANUAL_DAYS = 60
MANUAL_MARGIN = 0.2


def manual_forecast(
    daily_mean: Column, horizon: Column, margin: float = MANUAL_MARGIN
) -> Column:
    """Apply the category manager's rule: mean daily sales times horizon, plus a safety margin."""
    return daily_mean * horizon * (1 + margin)


def manual_baseline(
    sales: DataFrame,
    horizons: tuple[int, ...] = HORIZONS,
    lookback_days: int = MANUAL_DAYS,
    margin: float = MANUAL_MARGIN,
) -> DataFrame:
    """Compute each product's manual forecast as of the last day, or null if history is too short.

    ``sales`` has ``sku_id``, ``day`` and ``qty``, at line-item or daily granularity.
    """
    date_range = DateRange.of(sales)
    window_start = date_sub(date_range.last, lookback_days - 1)
    avg_col = f"qty_{lookback_days}d_avg"
    recent_totals = (
        sales.withColumn("recent_qty", when(col("day") >= window_start, col("qty")))
        .groupBy("sku_id")
        .agg(total("recent_qty").alias("sold"))
    )
    daily_means = recent_totals.select(
        "sku_id",
        explode(lit(list(horizons))).alias("horizon"),
        date_range.last.alias("day"),
        when(date_range.first <= window_start, col("sold") / lookback_days).alias(
            avg_col
        ),
    )
    return daily_means.withColumn(
        "forecast", manual_forecast(col(avg_col), col("horizon"), margin)
    )


def category_quantiles(
    daily: DataFrame,
    settings: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate sales quantiles per category and horizon as a cold-start baseline.

    Days before a product's first sale carry no demand signal and are excluded. The relative rank
    error is at most ``1 / accuracy``; each task shuffles one sketch per category and horizon.
    """
    first_sale = F.min("day").over(Window.partitionBy("sku_id"))
    with_first_sale = repartition_by_keys(daily, "sku_id").select(
        "sku_id", "day", "qty", first_sale.alias("first_sale")
    )
    filled = fill_calendar_with_windows(with_first_sale, targets=spec.targets).filter(
        "day >= first_sale"
    )
    categorized = with_category(filled, settings)
    horizon_structs = (
        struct(
            lit(target.days).alias("horizon"),
            col(target.name).cast("bigint").alias("sold"),
        )
        for target in spec.targets
    )
    approx_quantiles = (
        categorized.select("category", inline(array(*horizon_structs)))
        .filter(isnotnull("sold"))
        .groupBy("category", "horizon")
        .agg(
            count("*").alias("n"),
            percentile_approx("sold", list(spec.quantiles), accuracy).alias("values"),
        )
    )
    col_names = (
        f"q{Output(spec.lookahead, quantile).percent}" for quantile in spec.quantiles
    )
    quantile_cols = (
        col("values")[index].alias(name) for index, name in enumerate(col_names)
    )
    return approx_quantiles.select("category", "horizon", "n", *quantile_cols)
