"""Evaluate forecasts against actual sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    isnotnull,
    isnull,
    row_number,
    try_divide,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.labels import explode_outputs
from shelfcast.functions.numbers import null_to_zero, pinball_loss
from shelfcast.operators.baselines import MANUAL_DAYS, MANUAL_MARGIN, manual_forecast
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.forecasts import deduplicate_history
from shelfcast.operators.joins import day_range_window, with_window_aggregates
from shelfcast.operators.sales import PRODUCT_DAY_KEY
from shelfcast.specs import HORIZONS, DEFAULT_SPEC, ModelSpec, target_name

OUTPUT_KEY = ["quantile", "horizon"]


def with_actuals(
    history_df: DataFrame,
    daily_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    past_days: int | None = None,
) -> DataFrame:
    """Deduplicate published forecasts and add ``next_{h}d``, the units sold in the next h days.

    If ``past_days`` is set, also add ``past_qty``, the units sold over that many days up to and
    including the forecast day. A sum is 0 if its window has no order lines. It is null if the
    window extends past the end of the order history or, for ``past_qty``, before its start.
    """
    window_bounds = {target_name(horizon): (1, horizon) for horizon in horizons}
    span, day = DateRange.of(daily_df), col("day")
    is_complete = {
        name: date_add(day, end) <= span.last
        for name, (_, end) in window_bounds.items()
    }
    if past_days:
        window_bounds["past_qty"] = (1 - past_days, 0)
        is_complete["past_qty"] = date_sub(day, past_days - 1) >= span.first

    def cumulative_qty(offset: int) -> Column:
        return null_to_zero(
            F.sum("qty").over(day_range_window(Window.unboundedPreceding, offset))
        )

    sums = {
        name: cumulative_qty(end) - cumulative_qty(start - 1)
        for name, (start, end) in window_bounds.items()
    }
    actuals_df = with_window_aggregates(
        deduplicate_history(history_df),
        daily_df.select(*PRODUCT_DAY_KEY, "qty"),
        **sums,
    )
    return actuals_df.withColumns(
        {name: when(is_complete[name], col(name)) for name in window_bounds}
    )


def unpivot_forecast_pairs(
    df: DataFrame, spec: ModelSpec = DEFAULT_SPEC, **extra_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and output, with ``actual``, ``forecast`` and ``loss``.

    ``loss`` is null if either value is missing. ``extra_exprs`` defines additional columns in the
    format accepted by ``explode_outputs``.
    """
    outputs = explode_outputs(
        spec.outputs,
        actual="nanvl({target}, NULL)",
        forecast="nanvl({label}, NULL)",
        **extra_exprs,
    )
    loss = pinball_loss(col("actual"), col("forecast"), col("quantile"))
    return df.select("*", outputs).withColumn("loss", loss)


def aggregate_by_output(
    pairs_df: DataFrame, spec: ModelSpec, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by quantile and horizon. Outputs with no rows get zero counts and null metrics."""
    metrics_df = pairs_df.groupBy(*OUTPUT_KEY).agg(*agg_exprs)
    count_cols = [name for name, dtype in metrics_df.dtypes if dtype == "bigint"]
    outputs_df = pairs_df.sparkSession.range(1, numPartitions=1).select(
        explode_outputs(spec.outputs)
    )
    return outputs_df.join(metrics_df, OUTPUT_KEY, "left").fillna(0, subset=count_cols)


def align_forecasts(
    actuals_df: DataFrame, forecasts_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join each target to its forecast on product and day, independent of row order."""
    targets_df = actuals_df.select(
        *PRODUCT_DAY_KEY, *(target.name for target in spec.targets)
    )
    aligned_df = targets_df.join(
        forecasts_df.select(*PRODUCT_DAY_KEY, *spec.labels), PRODUCT_DAY_KEY, "left"
    )
    return unpivot_forecast_pairs(aligned_df, spec).select(
        *PRODUCT_DAY_KEY, *OUTPUT_KEY, "actual", "forecast", "loss"
    )


def mean_losses(
    pairs_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC, *extra_aggs: Column
) -> DataFrame:
    """Compute a test set's mean pinball loss per output, or null if any pair is incomplete."""
    mean_loss = when(count("loss") == count("*"), avg("loss"))
    row_count = count("*").alias("test_rows")
    return aggregate_by_output(
        pairs_df, spec, row_count, *extra_aggs, mean_loss.alias("avg_quantile_loss")
    )


def published_pairs(
    history_df: DataFrame, daily_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pair each published forecast with the actual sales over its horizon."""
    return unpivot_forecast_pairs(
        with_actuals(history_df, daily_df, spec.horizons), spec
    )


def loss_table(pairs_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute the mean pinball loss per output over complete pairs, and count the skipped pairs."""
    return aggregate_by_output(
        pairs_df,
        spec,
        count("loss").alias("pairs"),
        count_if(isnull("loss")).alias("skipped"),
        avg("loss").alias("avg_quantile_loss"),
    )


def compare_with_manual_rule(
    history_df: DataFrame,
    daily_df: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    days: int = MANUAL_DAYS,
    margin: float = MANUAL_MARGIN,
) -> DataFrame:
    """Compare the mean loss of published forecasts and the manual baseline on the same product-days."""
    pairs_df = unpivot_forecast_pairs(
        with_actuals(history_df, daily_df, spec.horizons, past_days=days), spec
    )
    baseline_forecast = manual_forecast(col("past_qty") / days, col("horizon"), margin)
    losses_df = aggregate_by_output(
        pairs_df.dropna(subset=["loss", "past_qty"]),
        spec,
        count("*").alias("pairs"),
        avg("loss").alias("model_loss"),
        avg(pinball_loss(col("actual"), baseline_forecast, col("quantile"))).alias(
            "manual_loss"
        ),
    )
    return losses_df.withColumn("loss_ratio", try_divide("model_loss", "manual_loss"))


def monthly_coverage(pairs_df: DataFrame) -> DataFrame:
    """Compute the fraction of actuals at or below the forecast, per month and output.

    For a well-calibrated forecast, this coverage matches the quantile.
    """
    return (
        pairs_df.filter(isnotnull("loss"))
        .groupBy(month_start("day").alias("month"), *OUTPUT_KEY)
        .agg(
            count("*").alias("pairs"),
            count_if(col("actual") <= col("forecast")).alias("covered"),
            count_if(col("actual") == col("forecast")).alias("ties"),
        )
        .withColumn("coverage", col("covered") / col("pairs"))
    )


def top_products_by_loss(pairs_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products with the highest total loss for each horizon.

    Spark applies the rank limit within each task, so only each task's top rows are shuffled.
    """
    totals_df = (
        pairs_df.filter(isnotnull("loss"))
        .groupBy("sku_id", "horizon")
        .agg(count("*").alias("pairs"), F.round(F.sum("loss"), 4).alias("total_loss"))
    )
    rank_window = Window.partitionBy("horizon").orderBy(desc("total_loss"), "sku_id")
    return (
        totals_df.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("horizon", "position", "sku_id", "pairs", "total_loss")
    )
