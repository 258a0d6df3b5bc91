"""Queries for features, targets and the training and scoring sets built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features
from shelfcast.operators.calendar import DateRange, fill_calendar
from shelfcast.operators.market import with_category, add_market_features
from shelfcast.operators.sales import PRODUCT_DAY_KEY, aggregate_daily_qty
from shelfcast.operators.series import fill_calendar_with_windows
from shelfcast.plans.feature_files import read_features_file
from shelfcast.plans.nightly_loads import FeatureStore, split_latest_load
from shelfcast.queries.inputs import daily_sales, stage_features
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.tables import read_table
from shelfcast.specs import (
    TEST_DAYS,
    Feature,
    WindowSum,
    rolling_mean,
    rolling_quantile,
)

LONG_RANGE_FEATURES = (
    rolling_mean("qty", 30),
    rolling_mean("qty", 60),
    rolling_quantile("qty", 30, 75),
    rolling_quantile("qty", 60, 25),
    rolling_mean("price", 30),
    rolling_quantile("price", 14, 50),
)
NEXT_WEEKS = tuple(WindowSum(f"next_{days}d", "qty", days) for days in (7, 14, 21, 28))
PREVIOUS_WEEKS = tuple(WindowSum(f"prev_{days}d", "qty", days) for days in (7, 14, 21))


def _load_daily_sales(
    spark: SparkSession, data_dir: str, wanted: Sequence[Feature | WindowSum]
) -> DataFrame:
    """Load daily sales, including prices only if a requested window needs them."""
    if all(window.column == "qty" for window in wanted):
        return aggregate_daily_qty(read_table(spark, data_dir, "order_lines"))
    return daily_sales(spark, data_dir).drop("sku")


def rolling_features(
    spark: SparkSession, data_dir: str, wanted: Sequence[Feature] = LONG_RANGE_FEATURES
) -> DataFrame:
    """Compute rolling means and quantiles of any sales column per product and day."""
    panel_df = fill_calendar_with_windows(
        _load_daily_sales(spark, data_dir, wanted), wanted
    )
    return panel_df.select(*PRODUCT_DAY_KEY, *(feature.name for feature in wanted))


def forward_targets(
    spark: SparkSession, data_dir: str, wanted: Sequence[WindowSum] = NEXT_WEEKS
) -> DataFrame:
    """Compute forward sums of any sales column per product-day (default: units over 1-4 weeks)."""
    panel_df = fill_calendar_with_windows(
        _load_daily_sales(spark, data_dir, wanted), targets=wanted
    )
    return panel_df.select(*PRODUCT_DAY_KEY, "qty", *(window.name for window in wanted))


def trailing_sum(
    spark: SparkSession, data_dir: str, wanted: Sequence[WindowSum] = PREVIOUS_WEEKS
) -> DataFrame:
    """Sum any sales column over the days before each product-day (default: units over 1-3 weeks)."""
    panel_df = fill_calendar_with_windows(
        _load_daily_sales(spark, data_dir, wanted), trailing=wanted
    )
    return panel_df.select(*PRODUCT_DAY_KEY, "qty", *(window.name for window in wanted))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: sales, twelve features and three targets, with no nulls."""
    return features.build_training_set(daily_sales(spark, data_dir))


def split_last_days(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Label each row of the training set as train or test.

    Use ``features.holdout_split`` to get the two DataFrames with all their columns.
    """
    split = features.holdout_split(daily_sales(spark, data_dir), test_days=test_days)
    return split.labelled().select(*PRODUCT_DAY_KEY, "qty", "cutoff", "split")


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's model inputs on the last day, with missing values filled with 0."""
    return features.scoring_set(read_table(spark, data_dir, "order_lines"))


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, promotions and lowest competitor price per product and day."""
    daily_df = daily_sales(spark, data_dir)
    prices_df = fill_calendar(daily_df).select(*PRODUCT_DAY_KEY, "price")
    return add_market_features(
        with_category(prices_df, read_table(spark, data_dir, "sku_settings")),
        read_table(spark, data_dir, "promotions"),
        read_table(spark, data_dir, "competitor_prices"),
        DateRange.of(daily_df),
    )


def feature_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage daily sales as CSV, build a features file from them, and return its contents."""
    return read_features_file(spark, stage_features(spark, data_dir))


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store from earlier loads and return the rows the latest load upserts."""
    earlier_df, latest_df = split_latest_load(
        read_table(spark, data_dir, "order_lines")
    )
    store = FeatureStore(spark, new_run_folder(spark, "feature-store"))
    store.refresh(earlier_df)
    return store.refresh(latest_df)
