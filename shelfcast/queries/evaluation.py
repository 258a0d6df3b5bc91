"""Reports on the accuracy of published forecasts and the associated missed profits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import bootstrap, evaluation, forecasts, missed_profits
from shelfcast.operators.backtest import simulate_weekly_purchases
from shelfcast.queries.inputs import daily_sales
from shelfcast.sources.tables import read_table


def _load_history_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_history"), daily_sales(spark, data_dir)


def _load_forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.published_pairs(*_load_history_and_sales(spark, data_dir))


def align_actuals_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published forecast with its actual and loss, as used by the loss reports."""
    pairs_df = _load_forecast_actual_pairs(spark, data_dir).filter("loss IS NOT NULL")
    return pairs_df.select(
        "sku_id", "day", "horizon", "quantile", "actual", "forecast", "loss"
    )


def loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pinball loss of the published forecasts per quantile and horizon."""
    return evaluation.loss_table(_load_forecast_actual_pairs(spark, data_dir))


def baseline_loss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loss of the published forecasts with the manual 60-day baseline."""
    return evaluation.compare_with_manual_rule(
        *_load_history_and_sales(spark, data_dir)
    )


def quantile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly coverage: the share of actuals at or below each quantile forecast."""
    return evaluation.monthly_coverage(_load_forecast_actual_pairs(spark, data_dir))


def worst_forecast_skus(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the products with the highest total forecast loss at each horizon."""
    return evaluation.top_products_by_loss(
        _load_forecast_actual_pairs(spark, data_dir), count
    )


def forecast_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, negative, quantile-crossing and all-zero forecasts in each published run."""
    return forecasts.audit_forecasts(read_table(spark, data_dir, "forecast_history"))


def row_missed_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and missed profit per product and forecast week."""
    return missed_profits.row_missed_profit(*_load_history_and_sales(spark, data_dir))


def weekly_missed_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and missed profits by week across all products."""
    return missed_profits.weekly_missed_profits(row_missed_profit(spark, data_dir))


def missed_profits_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missed profits by month and category."""
    settings_df = read_table(spark, data_dir, "sku_settings")
    return missed_profits.aggregate_by_category(
        row_missed_profit(spark, data_dir), settings_df
    )


def stockout_missed_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missed profits by week and observed stockout status."""
    readings_df = read_table(spark, data_dir, "stock_readings")
    return missed_profits.aggregate_by_stock_state(
        row_missed_profit(spark, data_dir), readings_df
    )


def bootstrap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bootstrap distribution of mean weekly missed profits."""
    return bootstrap.bootstrap_means(weekly_missed_profits(spark, data_dir))


def missed_profits_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean weekly missed profits with a 95% CI, both absolute and relative to revenue."""
    return bootstrap.missed_profits_interval(weekly_missed_profits(spark, data_dir))


def sku_missed_profits_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's mean weekly missed profit with a 95% confidence interval."""
    return bootstrap.product_intervals(row_missed_profit(spark, data_dir))


def weekly_purchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly purchasing: units bought, sold and lost per product and service level."""
    return simulate_weekly_purchases(
        missed_profits.get_forecasts_with_weekly_actuals(
            *_load_history_and_sales(spark, data_dir)
        )
    )
