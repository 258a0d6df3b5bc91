"""Queries for the replenishment service: forecast uploads and request handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import forecasts, requests
from shelfcast.operators.replenishment import evaluate_stock_positions
from shelfcast.operators.uploads import validate_uploads, add_active_upload
from shelfcast.plans.forecast_store import ForecastStore
from shelfcast.plans.service import serve_endpoint
from shelfcast.queries.inputs import current_forecasts
from shelfcast.sources.files import new_run_folder
from shelfcast.sources.forecast_csv import parse_forecast_lines
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.requests import RequestService


def _load_decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.decode_requests(read_table(spark, data_dir, "stock_requests"))


def _serve(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "stock_requests")
    output_path = new_run_folder(spark, "replies")
    return serve_endpoint(
        raw_requests, current_forecasts(spark, data_dir), endpoint, output_path
    ).answered


def _build_forecast_store(spark: SparkSession, data_dir: str) -> ForecastStore:
    store = ForecastStore(spark, new_run_folder(spark, "forecast-store"))
    store.ingest(read_table(spark, data_dir, "forecast_upload_lines"))
    return store


def forecast_upload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and return the active snapshot, which is the latest valid upload."""
    return _build_forecast_store(spark, data_dir).snapshot()


def forecast_upload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and the upload that was active after it."""
    parsed_lines = parse_forecast_lines(
        read_table(spark, data_dir, "forecast_upload_lines")
    )
    log_table = VersionedTable(spark, new_run_folder(spark, "upload-log"))
    return add_active_upload(log_table.replace(validate_uploads(parsed_lines))).drop(
        "error", "content"
    )


def first_forecast_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the current forecasts into a lookup table keyed by product, horizon and percent."""
    return forecasts.to_lookup_table(current_forecasts(spark, data_dir))


def union_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and current forecasts, keeping duplicates."""
    return forecasts.union_forecasts(
        {
            "history": read_table(spark, data_dir, "forecast_history"),
            "current": read_table(spark, data_dir, "current_forecasts"),
        }
    )


def flatten_stock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests to one row per product entry, with defaults applied."""
    return requests.flatten_request_entries(_load_decoded_requests(spark, data_dir))


def lookup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each request entry separately, so an unknown product does not fail a whole list."""
    entries = flatten_stock_requests(spark, data_dir)
    evaluated_entries = evaluate_stock_positions(
        entries, current_forecasts(spark, data_dir)
    )
    return evaluated_entries.drop("endpoint", "horizon_days", "confidence_level")


def order_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole units needed to cover the selected forecast, per order-quantity request."""
    return _serve(spark, data_dir, requests.ORDER_QUANTITY)


def projected_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock remaining after the selected forecast's demand, per stock-level request."""
    return _serve(spark, data_dir, requests.PROJECTED_STOCK)


def low_stock_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products forecast to run out of stock within the horizon, per list request."""
    return _serve(spark, data_dir, requests.LOW_STOCK_LIST)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected request with its rejection reason."""
    active_forecasts = current_forecasts(spark, data_dir)
    return requests.filter_rejected_requests(
        requests.build_responses(
            _load_decoded_requests(spark, data_dir), active_forecasts
        )
    )


def request_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each streamed request using the upload that was active when it was received."""
    store = _build_forecast_store(spark, data_dir)
    job = RequestService(spark, new_run_folder(spark, "request-service"), store)
    return job.catch_up(stream_table(spark, data_dir, "stock_requests"))
