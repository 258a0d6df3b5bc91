"""Input datasets shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.forecasts import get_first_per_product
from shelfcast.operators.sales import mask_product_names, daily_totals
from shelfcast.operators.stock import latest_stock
from shelfcast.plans.feature_files import write_features_file, write_sales_file
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.tables import read_table


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product-day that has order lines. Spark prunes unused columns."""
    return daily_totals(read_table(spark, data_dir, "order_lines"))


def load_sales_for_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``daily_sales`` with product names masked."""
    return daily_totals(mask_product_names(read_table(spark, data_dir, "order_lines")))


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts used for replenishment, deduplicated to one row per product."""
    return get_first_per_product(read_table(spark, data_dir, "current_forecasts"))


def load_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful stock reading for each product."""
    return latest_stock(read_table(spark, data_dir, "stock_readings"))


def stage_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the sales file, build the features file from it, and return the features paths."""
    run_dir = new_run_folder(spark, "feature-files")
    sales_files = write_sales_file(
        read_table(spark, data_dir, "order_lines"), f"{run_dir}/sales"
    )
    return write_features_file(spark, sales_files, f"{run_dir}/features")
