"""Daily batch inference: score order exports with the saved model and publish the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import build_forward_filled_scoring_set, scoring_set
from shelfcast.operators.models import predict
from shelfcast.operators.sales import daily_totals
from shelfcast.sources.files import fingerprint
from shelfcast.sources.forecast_csv import forecast_columns, open_forecast_table
from shelfcast.sources.model_store import SavedModel, load_model
from shelfcast.sources.order_csv import OrderLayout, ingest_orders
from shelfcast.sources.text_lines import FILE_ORDER


def _build_forecast_output(scoring_df: DataFrame, model: SavedModel) -> DataFrame:
    return predict(scoring_df, model.weights, model.spec).select(
        *forecast_columns(model.spec)
    )


def forecast_last_day(daily_df: DataFrame, model: SavedModel) -> DataFrame:
    """Return each product's forecasts as of the last day of history, with forward-filled prices."""
    return _build_forecast_output(
        build_forward_filled_scoring_set(daily_df, model.spec), model
    )


def run_inference(
    spark: SparkSession,
    orders_location: str,
    model_location: str,
    output_location: str,
    carry_price: bool = False,
    layout: OrderLayout = OrderLayout(),
) -> DataFrame:
    """Publish forecasts as CSV under ``output_location`` and return the published rows.

    Features come from the spec saved with the model. Each day uses its first price in file order;
    a product with no price on the last day is scored at price 0 unless ``carry_price`` is set.
    Only new and changed exports are parsed, and rejected lines go to the ``intake`` table. A rerun
    reuses the output if the orders and model are unchanged, and otherwise fully overwrites it.
    """
    model = load_model(spark, model_location)
    source_fingerprint = fingerprint(
        spark, [orders_location, model_location], carry_price, layout
    )

    def build_forecasts() -> DataFrame:
        orders_df, _ = ingest_orders(
            spark, orders_location, f"{output_location}/intake", layout
        )
        if carry_price:
            return forecast_last_day(daily_totals(orders_df, FILE_ORDER), model)
        return _build_forecast_output(
            scoring_set(orders_df, model.spec, FILE_ORDER), model
        )

    return open_forecast_table(spark, f"{output_location}/forecasts").ensure(
        source_fingerprint, build_forecasts
    )
