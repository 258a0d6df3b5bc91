"""Schemas and batch and streaming readers for the retailer's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.specs import DEFAULT_SPEC

_FORECASTS = ", ".join(f"{label} double" for label in DEFAULT_SPEC.labels)

TEXT_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "order_lines": (
        "order_id bigint, timestamp timestamp_ntz, sku_id bigint, sku string, price double, "
        "qty bigint, loaded_at timestamp_ntz"
    ),
    "order_statuses": "order_id bigint, status_id int, loaded_at timestamp_ntz",
    "order_csv_lines": TEXT_LINES_SCHEMA,
    "saved_models": (
        "sku_id bigint, horizon int, quantile double, intercept double, coefficients array<double>"
    ),
    "current_forecasts": f"row_no bigint, sku_id bigint, day date, {_FORECASTS}",
    "forecast_history": f"sku_id bigint, day date, price double, {_FORECASTS}",
    "forecast_upload_lines": f"{TEXT_LINES_SCHEMA}, uploaded_at timestamp_ntz",
    "stock_requests": "request_id bigint, received_at timestamp_ntz, endpoint string, body string",
    "stock_readings": "sku_id bigint, checked_at timestamp_ntz, stock bigint",
    "sku_settings": (
        "sku_id bigint, category string, supplier_id bigint, lead_time_days int, "
        "horizon_days int, confidence_level double"
    ),
    "promotions": "promo_id bigint, sku_id bigint, start_day date, end_day date, discount_pct int",
    "competitor_prices": "sku_id bigint, competitor string, seen_at timestamp_ntz, price double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``: a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_at(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``location`` using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_at(spark, table_path(data_dir, table_name), table_name)


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``location``, which may also be a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a directory unless the path is a glob pattern.
    parent, separator, base_name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{base_name}}}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name], files_per_batch
    )
