"""Compute projected stock, stockout risk and order quantities from forecasts and stock levels.

``forecasts`` always has one row per product, as returned by ``get_first_per_product``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.labels import select_by_label, forecast_label
from shelfcast.functions.numbers import clip_at_zero, shortfall, total
from shelfcast.operators.joins import lookup_join
from shelfcast.specs import HORIZONS, DEFAULT_SPEC, ModelSpec, Output

# Defaults for requests and product settings that omit the horizon or confidence level.
DEFAULT_HORIZON = 7
DEFAULT_CONFIDENCE_LEVEL = 0.1

RISK_QUANTILES = {"high": 0.1, "medium": 0.5, "low": 0.9}


class ReorderRule(NamedTuple):
    """The forecasts used as the reorder point (``trigger``) and order-up-to level (``goal``)."""

    trigger: Output
    goal: Output


def build_reorder_rule(
    spec: ModelSpec = DEFAULT_SPEC, trigger: str | None = None, goal: str | None = None
) -> ReorderRule:
    """Build a rule from labels, defaulting to the longest horizon's lowest and highest quantiles.

    Raises an error if a forecast is not an output of the model or its target is not ``qty``.
    """
    max_horizon = max(spec.horizons)
    rule = ReorderRule(
        spec.output(trigger or Output(max_horizon, min(spec.quantiles)).label),
        spec.output(goal or Output(max_horizon, max(spec.quantiles)).label),
    )
    qty_targets = {target.name for target in spec.targets if target.column == "qty"}
    if not {output.target for output in rule} <= qty_targets:
        raise ValueError("stock can only be compared with forecasts of qty")
    return rule


DEFAULT_REORDER_RULE = build_reorder_rule()


def evaluate_stock_positions(
    positions: DataFrame,
    forecasts: DataFrame,
    snapshot: Sequence[str] = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Evaluate rows of ``sku_id``, ``stock``, ``horizon_days`` and ``confidence_level``.

    The confidence level selects the forecast quantile. Adds ``label``, ``status`` and, where the
    status is 'ok', the ``forecast``, the ``quantity`` to order, ``stock_forecast`` and ``is_low``.
    """
    join_keys = [*snapshot, "sku_id"]
    forecast_lookup = forecasts.select(
        *join_keys, *spec.labels, lit(True).alias("known")
    )
    label = col("label")
    forecast = col("forecast")
    stock = col("stock")
    status = (
        when(isnull("known"), "unknown_sku")
        .when(forecast.isNotNull(), "ok")
        .when(label.isin(*spec.labels), "missing_forecast")
        .otherwise("unknown_column")
    )
    return (
        lookup_join(positions, forecast_lookup, join_keys)
        .withColumn(
            "label", forecast_label(col("horizon_days"), col("confidence_level"))
        )
        .withColumn("forecast", select_by_label("label", spec.labels))
        .select(
            *positions.columns,
            "label",
            status.alias("status"),
            "forecast",
            shortfall(forecast, stock).alias("quantity"),
            clip_at_zero(stock - forecast).alias("stock_forecast"),
            (stock <= forecast).alias("is_low"),
        )
    )


def apply_reorder_rule(
    stock_levels: DataFrame,
    forecasts: DataFrame,
    rule: ReorderRule = DEFAULT_REORDER_RULE,
) -> DataFrame:
    """Apply the reorder rule to rows of ``sku_id`` and ``stock``; a product may have many rows.

    Adds both forecasts, a ``status`` and, where the status is 'ok', ``is_low``, ``stock_forecast``
    and the ``quantity`` to order, which is 0 unless stock is low.
    """
    trigger, goal = rule
    thresholds = forecasts.select(
        "sku_id",
        col(trigger.label).alias("pessimistic"),
        col(goal.label).alias("optimistic"),
        (isnotnull(trigger.label) & isnotnull(goal.label)).alias("usable"),
    )
    is_usable = col("usable")
    stock = col("stock")
    reorder_point = col("pessimistic")
    status = (
        when(is_usable, "ok")
        .when(~is_usable, "missing_forecast")
        .otherwise("unknown_sku")
    )
    quantity = when(
        stock <= reorder_point, shortfall(col("optimistic"), stock)
    ).otherwise(0)
    return lookup_join(stock_levels, thresholds, ["sku_id"]).select(
        *stock_levels.columns,
        "pessimistic",
        "optimistic",
        status.alias("status"),
        when(is_usable, stock <= reorder_point).alias("is_low"),
        when(is_usable, clip_at_zero(stock - reorder_point)).alias("stock_forecast"),
        when(is_usable, quantity).alias("quantity"),
    )


def service_level_orders(
    settings: DataFrame,
    stock_levels: DataFrame,
    forecasts: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Evaluate each product at its configured horizon and confidence level. Missing stock is 0."""
    positions = settings.join(
        stock_levels.select("sku_id", "stock"), "sku_id", "left"
    ).fillna(
        {
            "horizon_days": DEFAULT_HORIZON,
            "confidence_level": DEFAULT_CONFIDENCE_LEVEL,
            "stock": 0,
        }
    )
    return evaluate_stock_positions(positions, forecasts, spec=spec)


def filter_purchase_lines(orders: DataFrame) -> DataFrame:
    """Return the rows of ``service_level_orders`` with a positive order quantity."""
    return orders.filter(col("quantity") > 0).select(
        "supplier_id", "sku_id", "quantity"
    )


def group_orders_by_supplier(lines: DataFrame) -> DataFrame:
    """Build one order document per supplier, with its purchase lines sorted by product.

    A document holds two values for each product ordered from that supplier. If that is too large
    for a single row, read the purchase lines directly; orders are stored in that form.
    """
    return lines.groupBy("supplier_id").agg(
        count("*").alias("products"),
        F.sum("quantity").alias("units"),
        sort_array(collect_list(struct("sku_id", "quantity"))).alias("lines"),
    )


def lead_time_risk(
    settings: DataFrame,
    stock_levels: DataFrame,
    forecasts: DataFrame,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return products at risk of a stockout within their lead time.

    The risk level is set by the lowest quantile whose forecast is at least the current stock.
    """
    covering_horizons = (
        when(col("lead_time_days") <= days, days) for days in sorted(horizons)
    )
    horizon = coalesce(*covering_horizons, lit(max(horizons)))
    risk_cases = []
    for risk, quantile in RISK_QUANTILES.items():
        forecast = coalesce(
            *(
                when(col("horizon") == h, col(Output(h, quantile).label))
                for h in horizons
            )
        )
        risk_struct = struct(lit(risk).alias("risk"), forecast.alias("forecast"))
        risk_cases.append(when(col("stock") <= forecast, risk_struct))
    return (
        settings.filter(isnotnull("lead_time_days"))
        .withColumn("horizon", horizon)
        .join(stock_levels, "sku_id")
        .join(forecasts, "sku_id")
        .withColumn("verdict", coalesce(*risk_cases))
        .filter(isnotnull("verdict"))
        .select("sku_id", "lead_time_days", "horizon", "stock", "verdict.*")
    )


def check_sku_readiness(
    lines: DataFrame,
    weights: DataFrame,
    forecasts: DataFrame,
    readings: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Check whether each product found in any input is ready for automatic ordering.

    A product is ``ready`` if it has dated order lines, all models, all forecasts and a stock
    reading.
    """
    forecast_count = sum(isnotnull(label).cast("int") for label in spec.labels)
    indicator_dfs = (
        lines.select("sku_id", isnotnull("timestamp").alias("is_line")),
        weights.select("sku_id", lit(True).alias("is_model")),
        forecasts.select("sku_id", forecast_count.alias("filled")),
        readings.select("sku_id", isnotnull("stock").alias("is_stock")),
    )
    counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            indicator_dfs,
        )
        .filter(isnotnull("sku_id"))
        .groupBy("sku_id")
        .agg(
            count_if("is_line").alias("lines"),
            count_if("is_model").cast("int").alias("models"),
            total("filled").cast("int").alias("forecasts"),
            (count_if("is_stock") > 0).alias("has_stock"),
        )
    )
    num_outputs = len(spec.outputs)
    has_all_outputs = (col("models") == num_outputs) & (col("forecasts") == num_outputs)
    return counts.withColumn(
        "ready", (col("lines") > 0) & has_all_outputs & col("has_stock")
    )
