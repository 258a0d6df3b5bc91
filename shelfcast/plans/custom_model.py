"""Train, save and score a model in one run, with user-defined features, targets and grid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.labels import explode_outputs
from shelfcast.operators.features import build_training_set
from shelfcast.operators.models import MODEL_KEY, fit_quantile_models
from shelfcast.operators.sales import mask_product_names, daily_totals
from shelfcast.plans.inference import forecast_last_day
from shelfcast.sources.forecast_csv import open_forecast_table
from shelfcast.sources.model_store import load_model, save_model
from shelfcast.sources.staging import scratch_tables
from shelfcast.specs import ModelSpec


def train_and_forecast(lines: DataFrame, spec: ModelSpec, base_path: str) -> DataFrame:
    """Train on order lines, then write the ``model`` and its ``forecasts`` under ``base_path``.

    The spec is validated before anything is written. Scoring uses only the saved model. Returns each
    product's last-day forecast per horizon and quantile, joined with its model weights. A product
    without complete training rows has no weights and gets a forecast of 0.
    """
    spec.require_columns()
    spark = lines.sparkSession
    with scratch_tables(spark, "daily-sales") as stage_table:
        daily_sales = stage_table(daily_totals(mask_product_names(lines)))
        weights = fit_quantile_models(
            build_training_set(daily_sales, spec), spec, grouped=True
        )
        save_model(weights, spec, f"{base_path}/model")
        model = load_model(spark, f"{base_path}/model")
        forecast_table = open_forecast_table(spark, f"{base_path}/forecasts")
        forecasts = forecast_table.replace(forecast_last_day(daily_sales, model))
    unpivoted = forecasts.select(
        "sku_id", "day", explode_outputs(model.spec.outputs, forecast="{label}")
    )
    return (
        unpivoted.join(model.weights, MODEL_KEY, "left")
        .fillna({"fit_rows": 0})
        .select(
            *MODEL_KEY,
            "day",
            "intercept",
            "coefficients",
            "fit_rows",
            "fit_loss",
            "forecast",
        )
    )
