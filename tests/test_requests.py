"""Tests for request decoding, request handling and order placement."""

import json
from datetime import datetime

from shelfcast.operators import requests
from shelfcast.operators.replenishment import evaluate_stock_positions
from shelfcast.plans.service import place_orders, serve_endpoint
from shelfcast.sources.tables import SCHEMAS
from shelfcast.specs import DEFAULT_SPEC
from tests.support import rows_of, stopping_before_commit

SINGLE = requests.ORDER_QUANTITY
LIST = requests.LOW_STOCK_LIST
FORECAST_PARAMS_JSON = '"horizon_days": 7, "confidence_level": 0.5'

# Synthetic request bodies. Valid ones map to (horizon_days, confidence_level, entries).
REQUEST_BODY_CASES = {
    (SINGLE, '{"sku": {"sku_id": 1}}'): (7, 0.1, [(1, 0)]),
    (SINGLE, ' {\n"x": null, "sku": {"stock": -3, "sku_id": 1, "y": []}} '): (
        7,
        0.1,
        [(1, -3)],
    ),
    (SINGLE, '{"sku": {"sku_id": 1}, "confidence_level": 1}'): (7, 1.0, [(1, 0)]),
    (SINGLE, '{"sku": {"sku_id": 1}, "Horizon_days": 9}'): (7, 0.1, [(1, 0)]),
    (SINGLE, '{"sku": {"sku_id": 9223372036854775807}}'): (7, 0.1, [(2**63 - 1, 0)]),
    (SINGLE, '{"sku": {"sku_id": 1}, "sku_stock": "ignored"}'): (7, 0.1, [(1, 0)]),
    (SINGLE, '{"sku": {"sku_id": 1}, "tag": 1, "tag": {"a": 1, "a": 1}}'): (
        7,
        0.1,
        [(1, 0)],
    ),
    (SINGLE, '{"sku": 5, "sku": {"sku_id": null, "sku_id": 2}}'): (7, 0.1, [(2, 0)]),
    (SINGLE, r'{"\u0073ku": {"sku_id": 1}, "note": "\"sku\": \\"}'): (7, 0.1, [(1, 0)]),
    (SINGLE, '{"sku": {"sku_id": 1, "sku_id": null}}'): None,
    (SINGLE, r'{"sku": "{\"sku_id\": 1}"}'): None,
    (SINGLE, '{"sku": {"sku_id": 9223372036854775808}}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}, "horizon_days": 2147483648}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}, "horizon_days": 7.0}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}, "horizon_days": null}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}, "confidence_level": "0.5"}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}, "confidence_level": NaN}'): None,
    (SINGLE, '{"sku": {"sku_id": "1"}}'): None,
    (SINGLE, '{"sku": {"sku_id": 1e2}}'): None,
    (SINGLE, '{"sku": {"sku_id": 1, "stock": true}}'): None,
    (SINGLE, '{"sku": {"sku_id": 1, "stock": null}}'): None,
    (SINGLE, '{"sku": {"SKU_ID": 1}}'): None,
    (SINGLE, '{"sku": [{"sku_id": 1}]}'): None,
    (SINGLE, '[{"sku": {"sku_id": 1}}]'): None,
    (SINGLE, '{"sku": {"sku_id": 1}}}'): None,
    (SINGLE, '{"sku": {"sku_id": 1}}]'): None,
    (SINGLE, '{"sku": {"sku_id": 1}}, 2'): None,
    (SINGLE, '{"sku": {"sku_id": 1}'): None,
    (SINGLE, "{'sku': {'sku_id': 1}}"): None,
    (SINGLE, ""): None,
    (SINGLE, None): None,
    ("other", '{"sku": {"sku_id": 1}, %s}' % FORECAST_PARAMS_JSON): None,
    (LIST, '{"sku_stock": [], %s}' % FORECAST_PARAMS_JSON): (7, 0.5, []),
    (
        LIST,
        '{"sku_stock": [{"sku_id": 2}, {"sku_id": 2}], %s}' % FORECAST_PARAMS_JSON,
    ): (7, 0.5, [(2, 0), (2, 0)]),
    (LIST, '{"sku_stock": [{"sku_id": 2}, null], %s}' % FORECAST_PARAMS_JSON): None,
    (LIST, '{"sku_stock": [{"sku_id": 2}, 3], %s}' % FORECAST_PARAMS_JSON): None,
    (
        LIST,
        '{"sku_stock": [{"sku_id": 2, "stock": null}], %s}' % FORECAST_PARAMS_JSON,
    ): None,
    (LIST, '{"sku_stock": {"sku_id": 2}, %s}' % FORECAST_PARAMS_JSON): None,
    (LIST, '{"sku_stock": "[]", %s}' % FORECAST_PARAMS_JSON): None,
    (LIST, '{"sku_stock": null, %s}' % FORECAST_PARAMS_JSON): None,
    (LIST, '{"sku_stock": [], "horizon_days": 7}'): None,
}


def make_requests_df(spark, calls):
    rows = [
        (request_id, datetime(2024, 1, 1), *call)
        for request_id, call in enumerate(calls)
    ]
    return spark.createDataFrame(rows * 2, SCHEMAS["stock_requests"])


def make_forecasts_df(spark, *values):
    """Build forecasts where SKU n has the n-th value in every forecast column."""
    rows = [
        (0, sku_id, None, *[value] * len(DEFAULT_SPEC.labels))
        for sku_id, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, SCHEMAS["current_forecasts"])


def test_decodes_bodies_strictly_and_deduplicates_requests(spark):
    decoded = (
        requests.decode_requests(make_requests_df(spark, REQUEST_BODY_CASES))
        .orderBy("request_id")
        .collect()
    )
    for row, (call, expected) in zip(decoded, REQUEST_BODY_CASES.items(), strict=True):
        fields = (
            None
            if row.entries is None
            else (row.horizon_days, row.confidence_level, row.entries)
        )
        assert fields == expected, call


def test_computes_order_quantity_projected_stock_and_low_stock_flag(spark):
    cases = [
        (657.0, 82, 575, 0.0, True),
        (10.2, 10, 1, 0.0, True),
        (10.0, 10, 0, 0.0, True),
        (7.5, 10, 0, 2.5, False),
        (-2.0, 0, 0, 2.0, False),
        (0.0, -3, 3, 0.0, True),
        (None, 0, None, None, None),
    ]
    positions = spark.createDataFrame(
        [(sku_id, case[1], 7, 0.1) for sku_id, case in enumerate(cases)],
        "sku_id long, stock long, horizon_days int, confidence_level double",
    )
    result = evaluate_stock_positions(
        positions, make_forecasts_df(spark, *(case[0] for case in cases))
    )
    columns = ("sku_id", "forecast", "stock", "quantity", "stock_forecast", "is_low")
    assert [row[1:] for row in rows_of(result, *columns)] == cases


def test_list_request_preserves_order_and_fails_atomically(spark, home):
    def make_call(sku_ids, confidence_level=0.5):
        entries = [{"sku_id": sku_id, "stock": 5} for sku_id in sku_ids]
        return LIST, json.dumps(
            {
                "sku_stock": entries,
                "horizon_days": 7,
                "confidence_level": confidence_level,
            }
        )

    calls = [
        make_call([3, 2, 1, 0, 3]),
        make_call([0, 9], 0.75),
        make_call([0], 0.75),
        make_call([], 0.75),
        (LIST, "{"),
    ]
    forecasts = make_forecasts_df(spark, 5.0, 4.9, None, 8.0)
    responses, rejected = serve_endpoint(
        make_requests_df(spark, calls), forecasts, LIST, home
    )
    assert rows_of(responses) == [(0, 5, [3, 0, 3]), (3, 0, [])]
    assert rows_of(rejected, "request_id", "reason") == [
        (1, "unknown_sku"),
        (2, "unknown_column"),
        (4, "invalid"),
    ]


def test_place_orders_is_idempotent_per_cycle(spark, home):
    def place_order(quantity, cycle):
        lines = spark.createDataFrame(
            [(7, 1, quantity)], "supplier_id long, sku_id long, quantity long"
        )
        return rows_of(place_orders(lines, home, cycle), "quantity")

    with stopping_before_commit("home"):
        place_order(4, "2024/01/01 06:00")
    assert (
        place_order(5, "2024/01/01 06:00")
        == place_order(6, "2024/01/01 06:00")
        == [(5,)]
    )
    assert place_order(6, "2024/01/02 06:00") == [(6,)]
