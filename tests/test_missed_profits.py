"""Test weekly missed profits and the bootstrap confidence intervals for their mean."""

from datetime import date, timedelta

import numpy as np
import pytest

from shelfcast.operators import bootstrap
from shelfcast.operators.missed_profits import weekly_missed_profits
from shelfcast.queries import evaluation as reports
from shelfcast.queries import evaluation_sql
from tests.support import rows_of, run_sql

WEEKLY_SCHEMA = "day date, revenue long, missed_profits double"


def reference_bootstrap_means(values):
    return (
        np.random.default_rng(0)
        .choice(np.asarray(values), (50_000, len(values)))
        .mean(axis=1)
    )


def make_weekly_df(spark, values, revenue=200):
    rows = [
        (date(2024, 1, 7) + timedelta(7 * n), revenue, value)
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, WEEKLY_SCHEMA)


@pytest.fixture(scope="module")
def weekly(data_dir):
    return run_sql(data_dir, evaluation_sql.WEEKLY_MISSED_PROFITS).to_pandas()


def test_weeks_end_on_sunday_include_gaps_and_sum_revenue_exactly(spark):
    rows = [
        (date(2024, 1, 1), 10, 9.0, 1500.0),
        (date(2024, 1, 14), 100, 10.0, 0.29),
        (date(2024, 1, 15), 4, 8.0, 1500.0),
        (date(2024, 1, 29), -1, float("nan"), 1.99),
        (date(2024, 1, 29), 0, 9.0, None),
    ]
    observed_df = spark.createDataFrame(
        rows, "monday date, sold long, median double, cost double"
    )
    assert rows_of(
        weekly_missed_profits(observed_df, "sold", "median", "monday", "cost")
    ) == [
        (date(2024, 1, 7), 15000, 0.0),
        (date(2024, 1, 14), 29, 0.0),
        (date(2024, 1, 21), 6000, 6000.0),
        (date(2024, 1, 28), 0, 0.0),
        (date(2024, 2, 4), -1, 0.0),
    ]


def test_bootstrap_means_match_sample_mean_and_standard_error(spark, data_dir, weekly):
    means_pdf = reports.bootstrap_means(spark, data_dir).toPandas()
    std_error = weekly.missed_profits.std(ddof=0) / np.sqrt(len(weekly))
    assert sorted(means_pdf.replicate) == list(range(1, 1001))
    assert set(means_pdf.draws) == {len(weekly)}
    assert means_pdf.mean_missed.mean() == pytest.approx(
        weekly.missed_profits.mean(), abs=0.2 * std_error
    )
    assert means_pdf.mean_missed.std() == pytest.approx(std_error, rel=0.15)


def test_interval_approximates_reference_bootstrap(spark, data_dir, weekly):
    (row,) = reports.missed_profits_ci(spark, data_dir).collect()
    std_error = weekly.missed_profits.std(ddof=0) / np.sqrt(len(weekly))
    bounds = np.percentile(
        reference_bootstrap_means(weekly.missed_profits), [2.5, 97.5]
    )
    assert row[:2] == pytest.approx((len(weekly), weekly.revenue.mean()))
    assert row.mean_missed == pytest.approx(
        weekly.missed_profits.mean(), abs=0.2 * std_error
    )
    assert [row.ci_low, row.ci_high] == pytest.approx(bounds, abs=0.5 * std_error)
    assert row[5:] == pytest.approx([amount / row.mean_revenue for amount in row[2:5]])


def test_resampling_depends_on_seed_not_row_order(spark):
    weekly_df = make_weekly_df(spark, [1.0, 20.0, 300.0, 4000.0])
    shuffled_df = weekly_df.orderBy("missed_profits", ascending=False).repartition(3)
    baseline = rows_of(bootstrap.bootstrap_means(weekly_df, resamples=30))
    assert rows_of(bootstrap.bootstrap_means(shuffled_df, resamples=30)) == baseline
    assert (
        rows_of(bootstrap.bootstrap_means(weekly_df, resamples=30, seed=1)) != baseline
    )


@pytest.mark.parametrize(
    ("values", "revenue", "expected"),
    [
        ([50.0] * 4, 200, (4, 200, 50, 50, 50, 0.25, 0.25, 0.25)),
        ([50.0], 0, (1, 0, 50, 50, 50, None, None, None)),
        ([], 0, (0, *[None] * 7)),
    ],
)
def test_interval_handles_degenerate_inputs(spark, values, revenue, expected):
    interval_df = bootstrap.missed_profits_interval(
        make_weekly_df(spark, values, revenue)
    )
    assert rows_of(interval_df) == [expected]


def test_intervals_are_computed_per_product(spark, data_dir):
    missed_pdf = run_sql(data_dir, evaluation_sql.ROW_MISSED_PROFIT).to_pandas()
    missed_by_sku = dict(
        list(missed_pdf.dropna(subset="missed_profit").groupby("sku_id").missed_profit)
    )
    result = reports.sku_missed_profits_ci(spark, data_dir).collect()
    assert sorted(row.sku_id for row in result) == sorted(missed_by_sku)
    for row in result:
        values = missed_by_sku[row.sku_id]
        bounds = np.percentile(reference_bootstrap_means(values), [0.5, 7, 93, 99.5])
        assert (row.weeks, row.observed_mean) == pytest.approx(
            (len(values), values.mean())
        )
        assert bounds[0] - 1e-9 <= row.ci_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= row.ci_high <= bounds[3] + 1e-9
        if values.nunique() == 1:
            assert row.ci_low == row.observed_mean == row.ci_high
