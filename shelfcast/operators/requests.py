"""Decode the replenishment service's three request types and build their responses in batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    collect_set,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions.json_fields import (
    as_integer,
    as_list,
    as_number,
    as_object,
    get_field,
    parse_json_object,
)
from shelfcast.operators.replenishment import (
    DEFAULT_HORIZON,
    DEFAULT_CONFIDENCE_LEVEL,
    evaluate_stock_positions,
)
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

# Endpoint names as they appear in incoming requests.
ORDER_QUANTITY = "how_much_to_order"
PROJECTED_STOCK = "stock_level_forecast"
LOW_STOCK_LIST = "low_stock_sku_list"

RESPONSE_COLUMNS = {
    ORDER_QUANTITY: ("request_id", "sku_id", "stock", "forecast", "quantity"),
    PROJECTED_STOCK: ("request_id", "sku_id", "stock", "forecast", "stock_forecast"),
    LOW_STOCK_LIST: ("request_id", "entries", "sku_list"),
}


def _parse_entry(item: Column) -> Column:
    stock = get_field(item, "stock")
    return struct(
        as_integer(get_field(item, "sku_id")).alias("sku_id"),
        when(stock.isNull(), 0).otherwise(as_integer(stock)).alias("stock"),
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and replace each JSON ``body`` with its fields, applying defaults.

    ``entries`` lists the products and their stock. It is null for an invalid request: an unknown
    endpoint, malformed JSON, a missing field, an explicit null or a wrong type. If an object has
    duplicate keys, the last value is used.
    """
    is_single_sku = col("endpoint").isin(ORDER_QUANTITY, PROJECTED_STOCK)
    document = col("document")
    horizon = get_field(document, "horizon_days")
    confidence = get_field(document, "confidence_level")
    items = when(is_single_sku, array(get_field(document, "sku"))).when(
        col("endpoint") == LOW_STOCK_LIST, as_list(get_field(document, "sku_stock"))
    )
    fields = struct(
        when(is_single_sku & horizon.isNull(), DEFAULT_HORIZON)
        .otherwise(as_integer(horizon, "int"))
        .alias("horizon_days"),
        when(is_single_sku & confidence.isNull(), DEFAULT_CONFIDENCE_LEVEL)
        .otherwise(as_number(confidence))
        .alias("confidence_level"),
        transform(transform(items, as_object), _parse_entry).alias("entries"),
    )
    is_valid = (
        isnotnull("horizon_days")
        & isnotnull("confidence_level")
        & forall(
            "entries",
            lambda item: item["sku_id"].isNotNull() & item["stock"].isNotNull(),
        )
    )
    # The inline generator blocks predicate pushdown, so the JSON is not re-parsed for each filter.
    return (
        requests.distinct()
        .withColumn("document", parse_json_object(col("body")))
        .select(
            *(name for name in requests.columns if name != "body"),
            inline(array(fields)),
        )
        .withColumn("entries", when(is_valid, col("entries")))
    )


def _explode_entries(decoded: DataFrame) -> DataFrame:
    """Explode to one row per entry. A request without entries keeps a row with null ``position``."""
    other_columns = [name for name in decoded.columns if name != "entries"]
    with_size = decoded.withColumn("size", array_size("entries"))
    exploded = with_size.select(
        *other_columns, "size", posexplode_outer("entries").alias("position", "item")
    )
    return exploded.select(
        *other_columns, col("size").alias("entries"), "position", "item.*"
    )


def flatten_request_entries(decoded: DataFrame) -> DataFrame:
    """Return one row per entry of each valid request, with its zero-based ``position``."""
    entries = _explode_entries(decoded).filter(isnotnull("position"))
    return entries.select(
        "request_id",
        "position",
        "endpoint",
        "sku_id",
        "stock",
        "horizon_days",
        "confidence_level",
    )


def build_responses(
    decoded: DataFrame,
    forecasts: DataFrame,
    snapshot: Sequence[str] = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return one row per request with its ``status`` and, if 'ok', its endpoint's response fields.

    ``forecasts`` has one row per product and ``snapshot``; a request with a null snapshot gets
    status 'no_forecasts'. One unknown product or column fails an entire list request, whereas an
    entry with a missing forecast is only omitted from the list.
    """
    is_list = col("endpoint") == LOW_STOCK_LIST
    list_entries, single_entries = (
        evaluate_stock_positions(
            _explode_entries(decoded.filter(condition)), forecasts, snapshot, spec
        )
        for condition in (is_list, ~is_list | is_list.isNull())
    )
    request_columns = ("request_id", "endpoint", "received_at", *snapshot, "entries")
    low_stock_entries = collect_list(when(col("is_low"), struct("position", "sku_id")))
    list_responses = list_entries.groupBy(*request_columns).agg(
        collect_set("status").alias("statuses"),
        sort_array(low_stock_entries)["sku_id"].alias("sku_list"),
    )
    entry_columns = ("sku_id", "stock", "forecast", "quantity", "stock_forecast")
    single_responses = single_entries.select(
        *request_columns, array("status").alias("statuses"), *entry_columns
    )
    responses = list_responses.unionByName(single_responses, allowMissingColumns=True)

    status = when(isnull("entries"), "invalid")
    for name in snapshot:
        status = status.when(isnull(name), "no_forecasts")
    status = (
        status.when(col("entries") == 0, "ok")
        .when(array_contains("statuses", "unknown_sku"), "unknown_sku")
        .when(array_contains("statuses", "unknown_column"), "unknown_column")
        .when(col("endpoint") == LOW_STOCK_LIST, "ok")
        .otherwise(get("statuses", 0))
    )

    def mask_response_column(name: str) -> Column:
        endpoints = [
            endpoint
            for endpoint, columns in RESPONSE_COLUMNS.items()
            if name in columns
        ]
        return when(
            (col("status") == "ok") & col("endpoint").isin(endpoints), col(name)
        )

    return (
        responses.withColumn("status", status)
        .withColumns(
            {name: mask_response_column(name) for name in (*entry_columns, "sku_list")}
        )
        .drop("statuses")
    )


def answers(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the successful responses for one endpoint, selecting its response columns."""
    successful = responses.filter(
        (col("status") == "ok") & (col("endpoint") == endpoint)
    )
    return successful.select(*RESPONSE_COLUMNS[endpoint])


def filter_rejected_requests(responses: DataFrame) -> DataFrame:
    """Return the rejected requests, each with its status as the ``reason``."""
    rejected = responses.filter(col("status") != "ok")
    return rejected.select("request_id", "endpoint", col("status").alias("reason"))
