"""Daily pipeline: retrain, forecast, activate the forecasts and recommend reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators.replenishment import (
    ReorderRule,
    apply_reorder_rule,
    build_reorder_rule,
)
from shelfcast.operators.stock import latest_stock
from shelfcast.plans.forecast_store import ForecastStore, upload_time_now
from shelfcast.plans.inference import forecast_last_day
from shelfcast.plans.training import TrainingRun
from shelfcast.sources.files import fingerprint
from shelfcast.sources.forecast_csv import open_forecast_table
from shelfcast.sources.order_csv import OrderLayout
from shelfcast.sources.tables import read_at
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec


def run_daily_cycle(
    spark: SparkSession,
    orders_path: str,
    readings_path: str,
    base_path: str,
    spec: ModelSpec = DEFAULT_SPEC,
    trigger: str | None = None,
    goal: str | None = None,
    layout: OrderLayout = OrderLayout(),
) -> DataFrame:
    """Run the pipeline and return one recommendation per product with a forecast and stock reading.

    ``training``, ``model``, ``published``, ``forecasts`` and ``advice`` persist under ``base_path``
    between runs. Each stage records its input fingerprint, so a restart resumes after the last
    completed stage. Forecasts that fail validation abort the run and leave the previous ones active.
    ``trigger`` and ``goal`` are passed to ``build_reorder_rule`` and validated before any write.
    """
    rule = build_reorder_rule(spec, trigger, goal)
    training = TrainingRun(spark, orders_path, f"{base_path}/training", spec, layout)
    model = training.save_production_model(f"{base_path}/model")

    published_table = open_forecast_table(spark, f"{base_path}/published")
    published_table.ensure(
        training.source,
        lambda: forecast_last_day(training.daily_sales(), model),
        published_at=upload_time_now(),
    )

    store = ForecastStore(spark, f"{base_path}/forecasts", spec)
    error = store.upload(
        f"{base_path}/published", published_table.version().properties["published_at"]
    )
    if error:
        raise ValueError(f"the new forecasts were refused: {error}")

    readings = read_at(spark, readings_path, "stock_readings")
    return VersionedTable(spark, f"{base_path}/advice").ensure(
        fingerprint(spark, readings_path, training.source, rule),
        lambda: _build_reorder_recommendations(
            latest_stock(readings), store.current(), model.weights, rule
        ),
    )


def _build_reorder_recommendations(
    stock_levels: DataFrame, forecasts: DataFrame, weights: DataFrame, rule: ReorderRule
) -> DataFrame:
    products_with_model = weights.select(
        "sku_id", lit(True).alias("has_model")
    ).distinct()
    products = (
        forecasts.select("sku_id", "day")
        .join(stock_levels.select("sku_id", "stock"), "sku_id")
        .join(products_with_model, "sku_id", "left")
        .fillna({"has_model": False})
    )
    recommendations = apply_reorder_rule(products, forecasts, rule)
    return recommendations.select(
        *products.columns, "pessimistic", "optimistic", "quantity"
    )
