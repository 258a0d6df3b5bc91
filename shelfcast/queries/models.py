"""Queries that train, score and deploy the forecast models."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from shelfcast.execution import scaled_shuffle_partitions
from shelfcast.operators import baselines, models
from shelfcast.operators.backtest import backtest_weekly_forecasts
from shelfcast.operators.bootstrap import missed_profits_interval
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.evaluation import mean_losses
from shelfcast.operators.features import (
    build_feature_table,
    holdout_split,
    build_training_set,
)
from shelfcast.operators.market import (
    MARKET_INPUTS,
    PRODUCTS_PER_TASK,
    add_market_features,
)
from shelfcast.operators.missed_profits import WEEKLY_MEDIAN, weekly_missed_profits
from shelfcast.operators.pooled import fit_pooled_model
from shelfcast.operators.sales import (
    mask_product_names,
    daily_totals,
    filter_dated_lines,
)
from shelfcast.plans.custom_model import train_and_forecast
from shelfcast.plans.daily_cycle import run_daily_cycle
from shelfcast.plans.deployment import deploy_if_better, refit_products
from shelfcast.plans.feature_files import forecast_from_date
from shelfcast.plans.inference import forecast_last_day, run_inference
from shelfcast.plans.nightly_loads import split_latest_load
from shelfcast.plans.training import evaluate_holdout, run_training
from shelfcast.queries.inputs import load_sales_for_models, stage_features
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.forecast_csv import forecast_columns
from shelfcast.sources.model_store import SavedModel, load_model
from shelfcast.sources.order_csv import ingest_orders
from shelfcast.sources.staging import materialize
from shelfcast.sources.tables import read_table, stream_table, table_path
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import (
    DEFAULT_SPEC,
    ModelSpec,
    rolling_mean,
    rolling_quantile,
    parse_window_sums,
)
from shelfcast.streaming.orders import ForecastRefresh

EXPERIMENT_SPLIT_DATE = datetime.date(2022, 6, 1)

REVENUE_MODEL = ModelSpec(
    features=(
        rolling_mean("revenue", 7),
        rolling_mean("revenue", 30),
        rolling_quantile("qty", 30, 75),
    ),
    targets=parse_window_sums({"next_7d": ("revenue", 7), "next_28d": ("revenue", 28)}),
    horizons=(7, 28),
    quantiles=(0.5, 0.75),
)


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the order CSV exports, save the model and return training and holdout losses."""
    exports_path = table_path(data_dir, "order_csv_lines")
    return run_training(spark, exports_path, new_run_folder(spark, "model"))


def inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the order CSV exports with the saved model and publish nine forecasts per product."""
    return run_inference(
        spark,
        table_path(data_dir, "order_csv_lines"),
        table_path(data_dir, "saved_models"),
        new_run_folder(spark, "inference"),
    )


def daily_replenishment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, generate and activate forecasts, and recommend orders based on the latest stock."""
    return run_daily_cycle(
        spark,
        table_path(data_dir, "order_csv_lines"),
        table_path(data_dir, "stock_readings"),
        new_run_folder(spark, "daily-cycle"),
    )


def revenue_forecast_job(
    spark: SparkSession, data_dir: str, spec: ModelSpec = REVENUE_MODEL
) -> DataFrame:
    """Train, save and score a model for ``spec``, which defaults to 7- and 28-day revenue."""
    order_lines = read_table(spark, data_dir, "order_lines")
    return train_and_forecast(order_lines, spec, new_run_folder(spark, "custom-model"))


def fixed_date_forecast_job(
    spark: SparkSession,
    data_dir: str,
    split_date: datetime.date = EXPERIMENT_SPLIT_DATE,
) -> DataFrame:
    """Train on staged features up to ``split_date`` and forecast each product-day from then on."""
    return forecast_from_date(spark, stage_features(spark, data_dir), split_date)


def fit_quantile_models(
    spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit a linear quantile regression for each product, horizon and quantile."""
    training_df = build_training_set(load_sales_for_models(spark, data_dir), spec)
    return models.fit_quantile_models(training_df, spec, grouped=True)


def constant_quantile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an intercept-only baseline: each product's best constant forecasts and their loss."""
    return models.fit_constant_models(
        build_training_set(load_sales_for_models(spark, data_dir))
    )


def pooled_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model across all products, as a fallback for products without their own model."""
    return fit_pooled_model(build_training_set(load_sales_for_models(spark, data_dir)))


def cold_start_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the last day, falling back to the pooled model where no saved model exists."""
    saved_weights, spec = load_model(spark, table_path(data_dir, "saved_models"))
    daily_sales = materialize(load_sales_for_models(spark, data_dir), "daily-sales")
    weights = models.apply_fallback_weights(
        saved_weights,
        fit_pooled_model(build_training_set(daily_sales, spec), spec),
        daily_sales,
    )
    return forecast_last_day(daily_sales, SavedModel(weights, spec))


def market_quantile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 7-day models with promotion and competitor features; also report loss without them."""
    spec = replace(
        DEFAULT_SPEC, horizons=(7,), inputs=(*DEFAULT_SPEC.inputs, *MARKET_INPUTS)
    )
    daily_sales = load_sales_for_models(spark, data_dir)
    with scaled_shuffle_partitions(daily_sales, "sku_id", PRODUCTS_PER_TASK):
        training_df = add_market_features(
            build_training_set(daily_sales),
            read_table(spark, data_dir, "promotions"),
            read_table(spark, data_dir, "competitor_prices"),
            DateRange.of(daily_sales),
        )
        imputed_df = training_df.fillna({"price_ratio": 1.0})
        return models.fit_quantile_models(
            imputed_df, spec, DEFAULT_SPEC.inputs, grouped=True
        ).drop("horizon")


def predict_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's forecasts for every product-day in the sales history."""
    weights, spec = load_model(spark, table_path(data_dir, "saved_models"))
    features_df = build_feature_table(
        load_sales_for_models(spark, data_dir).drop("sku"), spec
    )
    return models.predict(features_df, weights, spec).select(*forecast_columns(spec))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last days from training and return their forecasts, actuals and losses."""
    split = holdout_split(load_sales_for_models(spark, data_dir))
    holdout = evaluate_holdout(split, new_run_folder(spark, "holdout"), grouped=True)
    return holdout.forecasts.drop("has_model")


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's mean losses on the most recent days with known targets."""
    weights, spec = load_model(spark, table_path(data_dir, "saved_models"))
    test_df = holdout_split(load_sales_for_models(spark, data_dir), spec).test
    cold_start_count = count_if(~col("has_model")).alias("cold_rows")
    return mean_losses(models.score(test_df, weights, spec), spec, cold_start_count)


def refit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the products in the latest load, merge with the saved model and save the result."""
    _, latest_load = split_latest_load(read_table(spark, data_dir, "order_lines"))
    daily_sales = load_sales_for_models(spark, data_dir)
    model_path = table_path(data_dir, "saved_models")
    merged_weights = refit_products(
        daily_sales, latest_load, model_path, new_run_folder(spark, "model")
    )
    return merged_weights.select(*models.WEIGHT_COLUMNS, "source", "fit_loss")


def model_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy new models only for products where they beat the saved ones on the holdout set."""
    daily_sales = load_sales_for_models(spark, data_dir)
    model_path = table_path(data_dir, "saved_models")
    return deploy_if_better(daily_sales, model_path, new_run_folder(spark, "model"))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as of every past Sunday and store the median forecasts as a forecast history."""
    run_folder = new_run_folder(spark, "backtest")
    ingest_result = ingest_orders(
        spark, table_path(data_dir, "order_csv_lines"), f"{run_folder}/intake"
    )
    history_table = VersionedTable(spark, f"{run_folder}/forecast_history")
    return history_table.replace(
        backtest_weekly_forecasts(
            daily_totals(mask_product_names(ingest_result.orders))
        )
    )


def backtest_missed_profits_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean weekly missed profits and a confidence interval from backtest forecasts."""
    weekly_df = weekly_missed_profits(
        weekly_backtest(spark, data_dir), forecast=WEEKLY_MEDIAN.label
    )
    return missed_profits_interval(weekly_df)


def manual_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product from the last day with the category manager's moving-average rule."""
    return baselines.manual_baseline(
        filter_dated_lines(read_table(spark, data_dir, "order_lines"))
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sales quantiles per category and horizon as a cold-start baseline."""
    sku_settings = read_table(spark, data_dir, "sku_settings")
    return baselines.category_quantiles(
        load_sales_for_models(spark, data_dir), sku_settings
    )


def forecast_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order lines as a stream and return the published forecasts."""
    model_path = table_path(data_dir, "saved_models")
    job = ForecastRefresh(spark, new_run_folder(spark, "forecast-refresh"), model_path)
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))
