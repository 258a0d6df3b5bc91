"""File-based experiment workflow: write sales and feature CSVs, then train up to a cutoff date."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.execution import repartition_by_keys
from shelfcast.operators.features import split_at_date
from shelfcast.operators.models import fit_quantile_models, predict
from shelfcast.operators.sales import daily_sales_panel
from shelfcast.operators.windows import add_windows
from shelfcast.sources.staged_csv import (
    GZIPPED_CSV,
    SALES_SCHEMA,
    features_schema,
    read_staged,
    write_staged,
)
from shelfcast.specs import DEFAULT_SPEC, ModelSpec


def write_sales_file(lines: DataFrame, output_path: str) -> list[str]:
    """Stage the daily sales panel as gzipped CSV and return the file paths."""
    return write_staged(daily_sales_panel(lines), output_path, GZIPPED_CSV)


def write_features_file(
    spark: SparkSession,
    sales_files: str | Sequence[str],
    output_path: str,
    spec: ModelSpec = DEFAULT_SPEC,
) -> list[str]:
    """Add features and targets to staged sales, write them as gzipped CSV and return the paths."""
    sales = repartition_by_keys(read_staged(spark, sales_files, SALES_SCHEMA), "sku_id")
    return write_staged(
        add_windows(sales, spec.features, spec.targets), output_path, GZIPPED_CSV
    )


def read_features_file(
    spark: SparkSession, files: str | Sequence[str], spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Read a features file back exactly as it was written."""
    return read_staged(spark, files, features_schema(spec))


def forecast_from_date(
    spark: SparkSession,
    features_files: str | Sequence[str],
    split_date: datetime.date | str,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train on feature rows before ``split_date`` and forecast all rows on or after it."""
    split = split_at_date(read_features_file(spark, features_files, spec), split_date)
    forecasts = predict(
        split.test, fit_quantile_models(split.train, spec, pack=True), spec
    )
    return forecasts.select("sku_id", "day", "fit_rows", *spec.labels)
