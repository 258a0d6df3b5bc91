"""Sample tables extended with edge-case rows. All added rows are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import SCHEMAS, table_path
from shelfcast.specs import DEFAULT_SPEC
from tests.support import sample_data_dir

NAN = math.nan
at = datetime.fromisoformat
parse_date = date.fromisoformat

LOAD = at("2022-08-21 02:00")
LAST_LOAD = at("2022-09-01 02:00")
FORECAST_HEADER = ",".join(["sku_id", "day", *DEFAULT_SPEC.labels])
INCREASING_FORECASTS = (1.0, 2.0, 3.0, 4.0, 5.5, 6.0, 7.0, 8.0, 9.5)

# Product 1 has ties, 2 has no price, 3 has no name, 4 has no timestamp, and 5 has no prior sales.
ORDER_LINES = [
    (-1, at("2022-08-20 10:00"), 1, "b", 3.5, 2, LOAD),
    (-1, at("2022-08-20 10:00"), 1, "b", 3.5, 2, LOAD),
    (-1, at("2022-08-20 10:00"), 1, "a", 4.5, None, LOAD),
    (-2, at("2022-08-20 09:00"), 1, None, NAN, -7, LOAD),
    (-2, at("2021-03-28 02:30"), 1, ' "x",\\\r\n y ', None, 1, LAST_LOAD),
    (-3, at("2022-08-31 23:59:59.999999"), 1, "", NAN, 4, LAST_LOAD),
    (-3, at("2022-01-10 08:00"), 1, "～", 1.005, 0, LAST_LOAD),
    (-3, at("2022-01-10 08:00"), 1, "\U0001f33f", 1.005, 0, LAST_LOAD),
    (-4, at("2021-10-31 02:30"), 2, "no price", NAN, 5, LOAD),
    (-4, at("2021-05-05 12:00"), 3, None, 2.0, 5, LOAD),
    (-5, None, 4, "no time", 9.0, 5, LAST_LOAD),
    (-5, at("2022-09-03 12:00"), None, "no product", 9.0, 5, LOAD),
    (-6, at("2022-08-31 12:00"), 5, "new", 7.0, 3, LAST_LOAD),
]
ORDER_STATUSES = [
    (-1, 1, LOAD),
    (-1, 1, LOAD),
    (-1, 2, LOAD),
    (-2, None, LOAD),
    (-5, 3, LOAD),
]

EXPORT_LINES = [
    "timestamp,sku_id,sku,price,qty",
    "31.08.2022 18:00:00,1,first in the file,5.5,1",
    "31.08.2022 06:00:00,1,first of the day,4.5,2",
    '28/3/2021 2:30,1," a ""b"", \\c ",,',
    "2021-05-05,2,no price,,3",
    '05.05.2021,3,"",2,3',
    '05.05.2021,3,"open,2,3',
    "29.02.2021,3,x,2,3",
    "",
]

# Stock flaps within an hour, across hour boundaries and across a daylight saving time transition.
FLAPPING_STOCK_LEVELS = [
    0,
    0,
    5,
    -1,
    0,
    None,
    0,
    2,
    9,
    0,
    9,
    0,
    0,
    0,
    0,
    0,
    0,
    0,
    0,
    0,
    0,
    3,
    4,
    4,
    0,
]
STOCK_READINGS = [
    (1, at("2022-03-27 00:10") + timedelta(minutes=11 * step), stock)
    for step, stock in enumerate(FLAPPING_STOCK_LEVELS)
] * 2 + [(2, LOAD, 40), (3, LOAD, None), (6, LOAD, 8)]

REQUESTS = [
    (
        "how_much_to_order",
        '{"sku": {"sku_id": 1, "stock": -2}, "confidence_level": 0.909}',
    ),
    ("how_much_to_order", '{"sku": {"sku_id": 2}}'),
    ("stock_level_forecast", '{"sku": {"sku_id": 1}, "confidence_level": 0.29}'),
    ("stock_level_forecast", '{"sku": {"sku_id": 1}} and more'),
    (
        "low_stock_sku_list",
        '{"sku_stock": [], "horizon_days": 30, "confidence_level": 1}',
    ),
    (
        "low_stock_sku_list",
        '{"sku_stock": [{"sku_id": 1, "stock": 1}, {"sku_id": 2}, {"sku_id": 1}],'
        ' "horizon_days": 7, "confidence_level": 1e-1}',
    ),
]
UPLOAD_TIME = at("2022-08-30 12:00")
UPLOAD_LINES = [
    FORECAST_HEADER,
    "1,2022-08-30,1,2,3,4,5,6,7,8,9",
    "1,2022-08-30,,,,,,,,,",
]

EDGE_CASE_ROWS = {
    "order_lines": ORDER_LINES,
    "order_statuses": ORDER_STATUSES,
    "order_csv_lines": [
        ("extra.csv", n, line) for n, line in enumerate(EXPORT_LINES, 1)
    ],
    "saved_models": [(sku_id, 7, 0.5, 1.0, [0.5] * 14) for sku_id in (1, 2, 7)],
    "current_forecasts": [
        (-4, 1, None, *INCREASING_FORECASTS),
        (-3, 1, parse_date("2022-08-01"), *[99.0] * 9),
        (-2, 2, parse_date("2022-08-31"), NAN, *INCREASING_FORECASTS[1:8], None),
        (-1, None, parse_date("2022-08-31"), *INCREASING_FORECASTS),
    ],
    "forecast_history": [
        (1, parse_date("2022-08-14"), 3.5, *INCREASING_FORECASTS),
        (1, parse_date("2022-08-14"), 3.5, *INCREASING_FORECASTS),
        (1, parse_date("2022-08-24"), NAN, *reversed(INCREASING_FORECASTS)),
        (2, parse_date("2020-08-03"), 2.0, 3.0, None, 1.0, NAN, *[0.0] * 5),
        (8, parse_date("2021-06-06"), 1.0, *[-1.0] * 9),
    ],
    "forecast_upload_lines": [
        ("extra.csv", n, line, UPLOAD_TIME) for n, line in enumerate(UPLOAD_LINES, 1)
    ],
    "stock_requests": [
        (-2 * n - offset_us, UPLOAD_TIME - timedelta(microseconds=offset_us), *request)
        for n, request in enumerate(REQUESTS, 1)
        for offset_us in (0, 0, 1)
    ],
    "stock_readings": STOCK_READINGS,
    "sku_settings": [(1, None, None, 22, None, None), (2, "X", None, 0, 21, 0.9)],
    "promotions": [
        (-1, 1, parse_date("2019-01-01"), parse_date("2020-09-03"), None),
        (-2, 1, parse_date("2020-09-02"), parse_date("2020-09-20"), 15),
        (-3, 1, parse_date("2021-02-02"), parse_date("2021-02-01"), 50),
        (-4, 1, parse_date("2022-09-03"), None, 20),
    ],
    "competitor_prices": [
        (1, "a", at("2020-08-20 10:00"), 2.0),
        (1, "a", at("2020-09-05 10:00"), 6.0),
        (1, "a", at("2020-09-05 10:00"), 5.0),
        (1, "a", at("2020-09-05 09:00"), 1.0),
        (1, "b", at("2020-09-10 10:00"), 5.5),
        (1, "b", at("2020-09-11 10:00"), NAN),
        (1, "b", at("2020-09-12 10:00"), 0.0),
    ],
}


def write_edge_case_tables(output_dir: Path) -> str:
    for name in SCHEMAS:
        sample = pq.read_table(table_path(sample_data_dir("sf0.001"), name))
        rows = [
            dict(zip(sample.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS[name]
        ]
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(output_dir, name)
        )
    return str(output_dir)
