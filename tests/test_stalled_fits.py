"""Tests that every model-fitting job returns the same result when the solver's fast path stalls."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from shelfcast.execution import empty_dataframe
from shelfcast.functions import regression
from shelfcast.queries import models as reports
from shelfcast.sources.tables import SCHEMAS, table_path
from tests.support import rows_of

JOBS = [
    (reports.fit_quantile_models, "fit_loss"),
    (reports.holdout_evaluation, "forecast"),
    (reports.daily_replenishment_job, "optimistic"),
    (reports.market_quantile_models, "base_loss"),
    (reports.model_quality_gate, "candidate_loss"),
    (reports.refit_models, "fit_loss"),
    (reports.training_job, "fit_loss"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Create a data directory with a single SKU that has sales every day."""
    quantities = np.random.default_rng(0).integers(1, 100, 200).tolist()
    sales = [
        (datetime(2022, 1, 1, 12) + timedelta(n), qty)
        for n, qty in enumerate(quantities)
    ]
    csv_lines = [
        "timestamp,sku_id,sku,price,qty",
        *(f"{ts},1,kettle,9.5,{qty}" for ts, qty in sales),
    ]
    tables = {
        "order_lines": [
            (n, ts, 1, "kettle", 9.5, qty, ts) for n, (ts, qty) in enumerate(sales)
        ],
        "order_csv_lines": [
            ("orders.csv", n, line) for n, line in enumerate(csv_lines, 1)
        ],
        "stock_readings": [(1, sales[-1][0], 5)],
    }
    tables_dir = str(tmp_path_factory.mktemp("shop"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(tables_dir, name)
        )
    for name in ("saved_models", "promotions", "competitor_prices"):
        empty_dataframe(spark, SCHEMAS[name]).write.parquet(
            table_path(tables_dir, name)
        )
    return tables_dir


@pytest.mark.parametrize(("job", "column"), JOBS)
def test_solver_stall_does_not_change_results(spark, shop, monkeypatch, job, column):
    expected = np.array(rows_of(job(spark, shop), column))
    assert expected.any()
    monkeypatch.setattr(regression, "STEP_MARGIN", 1e-6)
    assert np.array(rows_of(job(spark, shop), column)) == pytest.approx(
        expected, rel=1e-5
    )
