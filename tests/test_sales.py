"""Tests for the daily sales definitions, using hand-computed results for five order lines."""

from collections import Counter
from datetime import date, datetime

import pytest

from shelfcast.operators import order_status, sales
from shelfcast.operators.variant_grid import build_variant_grid
from shelfcast.queries import sales as reports
from shelfcast.queries.sales_sql import EXACT_WEEKLY_ACTIVITY
from shelfcast.sources.tables import SCHEMAS
from tests.support import rows_of, run_sql


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, datetime(2024, 3, 1, 9), 1, "A", 10.0, 2),
        (2, datetime(2024, 3, 1, 18), 1, "A", 10.0, 3),
        (3, datetime(2024, 3, 2, 12), 2, "B", 5.0, 1),
        (4, datetime(2024, 3, 4, 8), 1, "A", 12.0, 4),
        (5, datetime(2024, 3, 4, 10), 2, "B", 5.0, 7),
    ]
    return spark.createDataFrame([(*row, None) for row in rows], SCHEMAS["order_lines"])


@pytest.fixture(scope="module")
def statuses(spark):
    rows = [(1, 1), (2, 2), (3, 3), (3, 4), (4, 6)]
    return spark.createDataFrame(rows, "order_id long, status_id int")


def format_sales_by_sku(df):
    """Return one string per SKU, with each row formatted as 'day of month:qty@price'."""
    entries_by_sku = {}
    for sku_id, day, price, qty in rows_of(df, "sku_id", "day", "price", "qty"):
        entries_by_sku.setdefault(sku_id, []).append(
            f"{str(day)[-1]}:{qty}@{int(price) if price else '-'}"
        )
    return [" ".join(entries) for entries in entries_by_sku.values()]


def test_sales_by_status_count_each_accepted_record_on_observed_days(lines, statuses):
    assert format_sales_by_sku(order_status.daily_sales_by_status(lines, statuses)) == [
        "1:2@10 1:2@12 2:0@10 2:0@12 4:4@10 4:4@12",
        "1:0@5 2:2@5 4:0@5",
    ]


def test_accepted_statuses_are_configurable(lines, statuses):
    sales_df = order_status.daily_accepted_qty(lines, statuses, accepted=[2]).filter(
        "qty > 0"
    )
    assert rows_of(sales_df, "sku_id", "day", "qty") == [(1, date(2024, 3, 1), 3)]


def test_dense_sales_repeat_every_row_per_variant(lines):
    assert format_sales_by_sku(sales.daily_sales_dense(lines)) == [
        "1:5@10 1:5@10 2:0@10 2:0@12 3:0@10 3:0@12 4:4@12 4:4@12",
        "1:0@5 2:1@5 3:0@5 4:7@5",
    ]


def test_missing_prices_are_null_in_first_price_and_filled_in_panel(lines):
    assert format_sales_by_sku(sales.daily_sales_first_price(lines)) == [
        "1:5@10 2:0@- 3:0@- 4:4@12",
        "1:0@- 2:1@5 3:0@- 4:7@5",
    ]
    assert format_sales_by_sku(sales.daily_sales_panel(lines)) == [
        "1:5@10 2:0@10 3:0@10 4:4@12",
        "1:0@5 2:1@5 3:0@5 4:7@5",
    ]


def test_preview_applies_row_limit_and_sku_filter(lines):
    preview = sales.head(sales.daily_sales_panel(lines), rows=2, sku_id=2)
    assert rows_of(preview, "position", "sku_id", "qty") == [(1, 2, 0), (2, 2, 1)]


@pytest.mark.parametrize(
    ("rows", "sku_id", "units"),
    [(1, None, [5]), (6, None, [5, 0, 0, 4, 0, 1]), (9, 2, [0, 1, 0, 7])],
)
def test_preview_from_order_lines_matches_panel_rows(lines, rows, sku_id, units):
    actual = rows_of(sales.preview_daily_sales(lines, rows, sku_id), "position", "qty")
    assert actual == list(enumerate(units, 1))


@pytest.mark.parametrize(
    "report", [reports.daily_sales_by_status, reports.daily_sales_dense]
)
def test_output_is_sorted_by_sku_and_day(spark, data_dir, report):
    result = report(spark, data_dir).toArrow().select(["sku_id", "day"])
    assert result.equals(
        result.sort_by([("sku_id", "ascending"), ("day", "ascending")])
    )


@pytest.mark.parametrize("packet_rows", [3, 50])
def test_splitting_sku_into_chunks_preserves_rows_and_order(spark, packet_rows):
    days = [date(2024, 3, day) for day in (1, 2, 4, 5, 9)]
    variants = [(1, f"v{n}", 1.0, 2) for n in range(12)] + [
        (2, None, None, 1),
        (0, "z", 2.0, 1),
    ]
    sale_rows = [
        (1, days[2], 5, "a", 3.0),
        (1, days[2], 6, "b", 3.0),
        (2, days[4], 7, None, None),
    ]
    grid = build_variant_grid(
        spark.createDataFrame(
            variants, "sku_id long, sku string, price double, sales_per_day int"
        ),
        spark.createDataFrame([(day,) for day in days], "day date"),
        spark.createDataFrame(
            sale_rows, "sku_id long, day date, qty long, sku string, price double"
        ),
        packet_rows,
    ).collect()
    expected = [
        (day, sku_id, sale_sku or sku, sale_price or price, qty)
        for sku_id, sku, price, _ in variants
        for day in days
        for qty, sale_sku, sale_price in [
            s[2:] for s in sale_rows if s[:2] == (sku_id, day)
        ]
        or [(0, "", 0)]
    ]
    assert Counter(map(tuple, grid)) == Counter(expected)
    assert grid == sorted(grid, key=lambda row: (row.sku_id, row.day))


def test_weekly_activity_has_exact_totals_and_approximate_distinct_counts(
    spark, data_dir
):
    exact_rows = run_sql(data_dir, f"{EXACT_WEEKLY_ACTIVITY} ORDER BY week").to_pylist()
    for row, exact in zip(
        rows_of(reports.approx_weekly_activity(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert row[:3] == (exact["week"], exact["lines"], exact["units"])
        assert row[3:] == pytest.approx(
            (exact["orders"], exact["products"]), rel=0.05, abs=2
        )


def test_distinct_counts_stay_within_tolerance_at_high_cardinality(spark):
    lines = spark.range(600_000).selectExpr(
        "id DIV 2 AS order_id",
        "timestamp_ntz'2024-03-01' AS timestamp",
        "id DIV 9 AS sku_id",
        "1L AS qty",
    )
    (week,) = sales.aggregate_weekly_activity(lines).collect()
    assert (week.approx_orders, week.approx_products) == pytest.approx(
        (300_000, 66_667), rel=0.05
    )


def test_duplicate_lines_across_partitions_do_not_change_distinct_counts(spark):
    lines = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS order_id",
        "timestamp_ntz'2024-03-01' + make_dt_interval(int(id % 6 * 7)) AS timestamp",
        "id DIV 9 AS sku_id",
        "1L AS qty",
    )
    baseline, with_duplicates = (
        rows_of(
            sales.aggregate_weekly_activity(df),
            "week",
            "approx_orders",
            "approx_products",
        )
        for df in (lines, lines.union(lines.repartition(3)))
    )
    assert baseline == with_duplicates
