"""Tests for rolling features, targets, and the training, holdout and scoring sets."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import features
from shelfcast.operators.calendar import DateRange, fill_calendar
from shelfcast.operators.series import fill_calendar_with_windows
from shelfcast.operators.windows import add_windows
from shelfcast.specs import Feature, WindowSum, rolling_mean, rolling_quantile
from tests.support import assert_same_table, rows_of

START_DATE = date(2024, 1, 1)


def history(spark, days):
    """Return daily totals for one SKU with sales on the first and last of ``days`` days."""
    rows = [
        (1, START_DATE, "A", 2.0, 3),
        (1, START_DATE + timedelta(days - 1), None, None, 4),
    ]
    return spark.createDataFrame(
        rows, "sku_id long, day date, sku string, price double, qty long"
    )


def test_add_windows_matches_numpy_with_missing_values(spark):
    rng = np.random.default_rng(0)
    series_by_sku = {
        sku_id: {
            "qty": rng.integers(-3, 30, size).tolist(),
            "price": rng.random(size).tolist(),
        }
        for sku_id, size in enumerate([40, 40, 3, 1])
    }
    series_by_sku[0]["qty"][0] = series_by_sku[0]["qty"][17] = series_by_sku[0][
        "price"
    ][9] = None
    series_by_sku[0]["price"][25] = math.nan
    rows = [
        (sku_id, START_DATE + timedelta(day), qty, price)
        for sku_id, values in series_by_sku.items()
        for day, (qty, price) in enumerate(zip(values["qty"], values["price"]))
    ]
    panel_df = spark.createDataFrame(
        rows[::-1], "sku_id long, day date, qty long, price double"
    )
    frames = [(column, days) for column in ("qty", "price") for days in (1, 2, 7)]
    feature_specs = [rolling_mean(*frame) for frame in frames]
    feature_specs += [
        rolling_quantile(*frame, level)
        for frame in frames
        for level in (0, 29, 50, 100)
    ]
    feature_specs.append(Feature("qty 2.5%", "qty", 4, "quantile", 2.5))
    target_specs = [
        WindowSum(f"next_{column}_{days}", column, days) for column, days in frames
    ]
    trailing_specs = [
        WindowSum(f"prev_{column}_{days}", column, days) for column, days in frames
    ]

    def assert_window_value(row, spec, offset, agg_func, *agg_args):
        start = (row.day - START_DATE).days + offset
        values = np.array(
            series_by_sku[row.sku_id][spec.column][start : start + spec.days], float
        )
        if start < 0 or len(values) < spec.days or np.isnan(values).any():
            assert row[spec.name] is None
        else:
            assert row[spec.name] == pytest.approx(
                agg_func(values, *agg_args), abs=1e-12
            )

    result = add_windows(
        panel_df, feature_specs, target_specs, trailing_specs
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        for spec in feature_specs:
            aggregation = (
                (np.mean,) if spec.statistic == "avg" else (np.percentile, spec.level)
            )
            assert_window_value(row, spec, 1 - spec.days, *aggregation)
        for spec in target_specs:
            assert_window_value(row, spec, 1, np.sum)
        for spec in trailing_specs:
            assert_window_value(row, spec, -spec.days, np.sum)


@pytest.mark.parametrize(("days", "rows"), [(41, 0), (42, 1)])
def test_training_set_requires_21_day_lookback_and_horizon(spark, days, rows):
    assert features.build_training_set(history(spark, days)).count() == rows


def test_holdout_split_has_31_test_dates_and_matches_split_last_days(spark):
    daily_df = history(spark, 73)
    labelled_table = features.holdout_split(daily_df).labelled().toArrow()
    assert sorted(labelled_table["split"].to_pylist()) == ["test"] * 31 + ["train"]
    assert_same_table(
        labelled_table,
        features.split_last_days(features.build_training_set(daily_df)).labelled(),
    )


def test_split_date_is_included_in_test_set(spark):
    split = features.split_at_date(history(spark, 10), "2024-01-10")
    assert rows_of(split.labelled(), "qty", "split") == [(3, "train"), (4, "test")]


def test_scoring_set_fills_nulls_with_zero_for_short_history(spark):
    daily_df = history(spark, 14)
    order_lines_df = daily_df.withColumn(
        "timestamp", daily_df.day.cast("timestamp_ntz")
    )
    columns = ("price", "qty", "qty_14d_avg", "qty_21d_avg")
    assert rows_of(features.scoring_set(order_lines_df), *columns) == [
        (0.0, 4, 0.5, 0.0)
    ]
    assert rows_of(features.build_forward_filled_scoring_set(daily_df), *columns) == [
        (2.0, 4, 0.5, 0.0)
    ]


@pytest.mark.parametrize("carry", [True, False])
def test_array_based_windows_match_window_functions_within_date_range(spark, carry):
    sale_days = {
        1: range(0, 60, 3),
        2: [2],
        3: [55],
        4: [10, 40],
        5: [9, 25, 41],
        6: range(60),
    }
    rows = [
        (
            sku_id,
            START_DATE + timedelta(day),
            float(day) if day % 2 else None,
            day % 7 - 1,
        )
        for sku_id, days in sale_days.items()
        for day in days
    ]
    daily_df = spark.createDataFrame(
        rows, "sku_id long, day date, price double, qty long"
    )
    date_range = DateRange(
        lit(START_DATE + timedelta(10)), lit(START_DATE + timedelta(40))
    )
    quantile_specs = [
        rolling_quantile("qty", days, level)
        for days in (1, 6, 40)
        for level in (0, 30, 100)
    ]
    window_specs = (
        [rolling_mean("price", 2), rolling_mean("qty", 5), *quantile_specs],
        [WindowSum("next", "qty", 4)],
        [WindowSum("previous", "qty", 3)],
    )
    assert_same_table(
        fill_calendar_with_windows(daily_df, *window_specs, date_range, carry),
        add_windows(fill_calendar(daily_df, date_range, carry), *window_specs),
    )
