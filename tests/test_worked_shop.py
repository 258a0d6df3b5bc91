"""Test reports against hand-calculated results for a small synthetic shop dataset.

From January to March 2024, SKU 1 sells one unit per day. SKU 2 sells four units on 5 March and
has one return on 20 March. SKU 3 has stock but no sales.
"""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.cli import REPORTS
from shelfcast.sources.tables import table_path
from shelfcast.specs import DEFAULT_SPEC
from tests.support import rows_of, sample_data_dir


def march_date(day, *time_parts):
    return datetime(2024, 3, day, *time_parts) if time_parts else date(2024, 3, day)


NOON = datetime(2024, 1, 1, 12)
NAN = math.nan
MARCH = march_date(1)

# Forecast columns are ordered by quantile (0.1, 0.5, 0.9), then by horizon (7, 14, 21 days).
SHOP_TABLES = {
    "order_lines": [
        *(
            (n, NOON + timedelta(n), 1, "tea", 10 if n < 60 else 12, 1, NOON)
            for n in range(91)
        ),
        (100, march_date(5, 9), 2, "mug", 5, 4, NOON),
        (101, march_date(20, 9), 2, "mug", 5, -1, NOON),
    ],
    "order_statuses": [(0, 1), (0, 3), (1, 2), (100, 4), (101, None), (999, 1)],
    "forecast_history": [
        *[(1, march_date(3), 12, 5, 10, 15, 9, 14, 20, 10, 20, 30)] * 2,
        (2, march_date(3), 5, 0, 0, 0, 2, None, 3, 4, 3, 8),
        (1, march_date(24), 12, 8, -1, NAN, 6, 6, 6, 6, 6, 6),
    ],
    "current_forecasts": [
        (9, 1, march_date(1), *[1] * 9),
        (5, 1, march_date(31), 40, 70, 106, 60, 90.5, 300, 80, 200, 657),
        (2, 2, None, 2.2, NAN, None, 3, 4, 5, 6, 7, 8),
        (3, None, march_date(31), *[0] * 9),
    ],
    "stock_readings": [
        (1, march_date(4, 8), 5),
        *[(1, march_date(4, 20), 0)] * 2,
        (1, march_date(5, 8), None),
        (1, march_date(5, 20), -2),
        (1, march_date(6, 8, 30), 82),
        (2, march_date(31, 9), 0),
        (3, march_date(4, 10), 9),
    ],
    "sku_settings": [
        (1, "tea", 7, 10, 14, 0.5),
        (2, None, 7, 30),
        (3, "tea", None, None, 7, 0.9),
    ],
    "saved_models": [
        *((1, o.horizon, o.quantile) for o in DEFAULT_SPEC.outputs),
        (2, 7, 0.5),
    ],
    "promotions": [
        (1, 1, march_date(2), march_date(4), 10),
        (2, 1, march_date(4), march_date(5), 25),
    ],
    "competitor_prices": [
        (1, "a", datetime(2024, 2, 3, 9), 8),
        (1, "b", march_date(3, 12), 16),
    ],
}

# Report name -> (filter condition, columns to select (all if empty), expected rows).
EXPECTED_REPORTS = {
    "loss_table": (
        "true",
        "",
        [
            (0.1, 7, 3, 0, 0.5),
            (0.1, 14, 2, 1, 0.4),
            (0.1, 21, 2, 1, 0.45),
            (0.5, 7, 3, 0, 2.5 / 3),
            (0.5, 14, 1, 2, 0),
            (0.5, 21, 2, 1, 0.25),
            (0.9, 7, 3, 0, 0.4),
            (0.9, 14, 2, 1, 0.75),
            (0.9, 21, 2, 1, 0.7),
        ],
    ),
    "align_actuals_forecasts": (
        "sku_id = 2 AND horizon = 21",
        "quantile actual forecast loss",
        [
            (0.1, 3, 0, 0.3),
            (0.5, 3, 3, 0),
            (0.9, 3, 8, 0.5),
        ],
    ),
    "quantile_coverage": (
        "quantile > 0.1",
        "",
        [
            (MARCH, 0.5, 7, 3, 1, 0, 1 / 3),
            (MARCH, 0.5, 14, 1, 1, 1, 1),
            (MARCH, 0.5, 21, 2, 1, 1, 0.5),
            (MARCH, 0.9, 7, 3, 2, 1, 2 / 3),
            (MARCH, 0.9, 14, 2, 1, 0, 0.5),
            (MARCH, 0.9, 21, 2, 2, 0, 1),
        ],
    ),
    "worst_forecast_skus": (
        "true",
        "",
        [
            (7, 1, 1, 6, 3.8),
            (7, 2, 2, 3, 1.4),
            (14, 1, 2, 2, 1.3),
            (14, 2, 1, 3, 1),
            (21, 1, 1, 3, 2),
            (21, 2, 2, 3, 0.8),
        ],
    ),
    "baseline_loss_comparison": (
        "horizon = 7",
        "",
        [
            (0.1, 7, 3, 1.5 / 3, 2.92 / 3, 1.5 / 2.92),
            (0.5, 7, 3, 2.5 / 3, 3.4 / 3, 2.5 / 3.4),
            (0.9, 7, 3, 1.2 / 3, 3.88 / 3, 1.2 / 3.88),
        ],
    ),
    "forecast_quality_audit": (
        "true",
        "",
        [
            (march_date(3), 2, 1, 0, 0, 1, 0),
            (march_date(24), 1, 1, 1, 1, 1, 0),
        ],
    ),
    "row_missed_profit": (
        "true",
        "",
        [
            (1, march_date(3), 12, 7, 9, 84, 24),
            (1, march_date(24), 12, 7, 6, 84, 0),
            (2, march_date(3), 5, 4, 2, 20, 0),
        ],
    ),
    "missed_profits_by_category": (
        "true",
        "",
        [
            (MARCH, None, 1, 20, 0, 0),
            (MARCH, "tea", 1, 168, 24, 1),
        ],
    ),
    "stockout_missed_profits": (
        "true",
        "",
        [
            (march_date(3), "out", 1, 24),
            (march_date(3), "unknown", 1, 0),
            (march_date(24), "unknown", 1, 0),
        ],
    ),
    "weekly_purchase_backtest": (
        "true",
        "",
        [
            (1, 0.1, 2, 13, 12, 2, 1, 1),
            (1, 0.5, 2, 13, 13, 1, 1, 0),
            (1, 0.9, 2, 13, 13, 1, 1, 0),
            (2, 0.1, 1, 0, 0, 4, 1, 0),
            (2, 0.5, 1, 2, 2, 2, 1, 0),
            (2, 0.9, 1, 4, 4, 0, 0, 0),
        ],
    ),
    "first_forecast_per_sku": (
        "percent = 10 AND horizon < 21",
        "",
        [
            (1, 7, 10, "pred_7d_q10", march_date(31), 40, 2),
            (1, 14, 10, "pred_14d_q10", march_date(31), 70, 2),
            (2, 7, 10, "pred_7d_q10", None, 2.2, 1),
            (2, 14, 10, "pred_14d_q10", None, None, 1),
        ],
    ),
    "union_forecasts": (
        "true",
        "batch sku_id pred_21d_q10",
        [
            ("current", None, 0),
            ("current", 1, 1),
            ("current", 1, 106),
            ("current", 2, None),
            ("history", 1, None),
            ("history", 1, 15),
            ("history", 1, 15),
            ("history", 2, 0),
        ],
    ),
    "reorder_to_optimistic": (
        "true",
        "",
        [(1, march_date(6, 8, 30), 82, 106, 657, 575)],
    ),
    "supplier_orders": ("true", "", [(7, 2, 12, [(1, 9), (2, 3)])]),
    "lead_time_risk": (
        "true",
        "",
        [(1, 10, 14, 82, "medium", 90.5), (2, 30, 21, 0, "medium", 5)],
    ),
    "sku_readiness": (
        "true",
        "",
        [
            (1, 91, 9, 9, True, True),
            (2, 2, 1, 7, True, False),
            (3, 0, 0, 0, True, False),
        ],
    ),
    "out_of_stock_rate": (
        "true",
        "",
        [
            (march_date(4), "tea", 2, 1, 0.5),
            (march_date(5), "tea", 1, 1, 1),
            (march_date(6), "tea", 1, 0, 0),
            (march_date(31), None, 1, 1, 1),
        ],
    ),
    "stockout_spells": (
        "true",
        "",
        [
            (1, march_date(4, 20), march_date(6, 8, 30), 2, 36.5),
            (2, march_date(31, 9), None, 1, None),
        ],
    ),
    "stockout_corrected_demand": (
        "stock_state != 'unknown'",
        "",
        [
            (1, march_date(4), 1, "out", 1, 1),
            (1, march_date(5), 1, "out", 1, 1),
            (1, march_date(6), 1, "in", None, 1),
            (2, march_date(31), 0, "out", 0.05, 0.05),
        ],
    ),
    "overstock_skus": (
        "true",
        "",
        [(1, 82, 60, march_date(31), 984), (3, 9, 0, None, None)],
    ),
    "inventory_turnover": (
        "true",
        "",
        [
            (1, MARCH, 3, 82 / 3, 3, 9 / 82, 82 / 3),
            (2, MARCH, 1, 0, 0, None, None),
            (3, MARCH, 1, 9, 0, 0, None),
        ],
    ),
    "constant_quantile_models": (
        "sku_id = 2 AND horizon = 7",
        "",
        [
            (2, 7, 0.1, 50, 0, 0.056),
            (2, 7, 0.5, 50, 0, 0.28),
            (2, 7, 0.9, 50, 4, 0.344),
        ],
    ),
    "manual_baseline_forecast": (
        "horizon = 14",
        "",
        [
            (1, 14, march_date(31), 1, 16.8),
            (2, 14, march_date(31), 0.05, 0.84),
        ],
    ),
    "market_features": (
        "sku_id = 1 AND day BETWEEN '2024-03-01' AND '2024-03-04'",
        "",
        [
            (1, march_date(1), 12, "tea", 0, 4, 8, 1.5),
            (1, march_date(2), 12, "tea", 10, 3, 8, 1.5),
            (1, march_date(3), 12, "tea", 10, 2, 8, 1.5),
            (1, march_date(4), 12, "tea", 25, 1, 16, 0.75),
        ],
    ),
    "price_history": (
        "true",
        "",
        [
            (1, NOON.date(), date(2024, 2, 29), 10, None, 60),
            (1, march_date(1), march_date(31), 12, 10, 31),
            (2, NOON.date(), march_date(31), 5, None, 3),
        ],
    ),
    "daily_qty_by_variant": (
        "sku_id = 2",
        "",
        [
            (march_date(5), 2, "mug", 5, 4),
            (march_date(20), 2, "mug", 5, -1),
        ],
    ),
    "order_status_reconciliation": (
        "true",
        "",
        [(1, 91, 1, 1, 89, 2), (2, 3, 4, -1, 0, 4)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write the tables as Parquet and return the directory. Omitted trailing values are null."""
    data_dir = str(tmp_path_factory.mktemp("shop"))
    for table_name, rows in SHOP_TABLES.items():
        schema = pq.read_schema(table_path(sample_data_dir("sf0.001"), table_name))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, table_name)
        )
    return data_dir


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(spark, shop, name):
    condition, columns, expected = EXPECTED_REPORTS[name]
    actual = rows_of(REPORTS[name](spark, shop).filter(condition), *columns.split())
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
