"""Test training, inference and the daily cycle on real CSV files, including failure recovery."""

import json
import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from shelfcast import cli
from shelfcast.plans.daily_cycle import run_daily_cycle
from shelfcast.plans.forecast_store import ForecastStore
from shelfcast.plans.inference import run_inference
from shelfcast.plans.training import run_training
from shelfcast.queries import inventory_sql, models_sql, sales_sql
from shelfcast.queries import models as reports
from shelfcast.sources.forecast_csv import open_forecast_table
from shelfcast.sources.model_store import load_model
from shelfcast.sources.order_csv import QUARANTINE_COLUMNS
from shelfcast.sources.tables import table_path
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC
from tests.exact_regression import mean_pinball_loss, min_loss_by_simplex
from tests.support import (
    assert_same_table,
    rows_of,
    run_sql,
    stopping_before_commit,
    read_stored_table,
    write_text_files,
)

INPUT_COLUMNS = list(DEFAULT_SPEC.inputs)


@pytest.fixture(scope="module")
def exports(data_dir, tmp_path_factory):
    return write_text_files(
        read_stored_table(data_dir, "order_csv_lines"), tmp_path_factory.mktemp("csv")
    )


@pytest.fixture(scope="module")
def features(data_dir):
    return run_sql(data_dir, models_sql.EXPORTED_FEATURES).to_pandas()


def count_commits(base_dir):
    """Return the number of commits for each versioned table under ``base_dir``."""
    return {
        str(versions_dir.parent.relative_to(base_dir)): len(
            list(versions_dir.glob("*.json"))
        )
        for versions_dir in Path(base_dir).rglob("versions")
    }


def test_training_resumes_after_failure_and_reports_correct_losses(
    spark, data_dir, exports, features, home
):
    with stopping_before_commit("home"):
        run_training(spark, exports, home)
    with pytest.raises(FileNotFoundError):
        load_model(spark, home)
    report = run_training(spark, exports, home).collect()
    assert set(count_commits(home).values()) == {1}
    assert load_model(spark, home).spec == DEFAULT_SPEC

    quarantine_df = VersionedTable(spark, f"{home}/training/intake").read(
        ["quarantine"]
    )
    expected_rejects = run_sql(data_dir, sales_sql.REJECTED_ORDER_LINES)
    assert_same_table(quarantine_df.select(*QUARANTINE_COLUMNS), expected_rejects)

    complete_pdf = features.dropna()
    is_test = complete_pdf.day >= complete_pdf.day.max() - timedelta(30)
    holdout_pdf = (
        VersionedTable(spark, f"{home}/training/holdout_forecasts").read().toPandas()
    )
    assert set(holdout_pdf.fit_rows) == {
        (~is_test).sum() / complete_pdf.sku_id.nunique()
    }
    assert len(report) == 9
    for row in report:
        min_losses = [
            min_loss_by_simplex(
                sku_pdf[INPUT_COLUMNS], sku_pdf[f"next_{row.horizon}d"], row.quantile
            )
            for _, sku_pdf in complete_pdf.groupby("sku_id")
        ]
        scored_pdf = holdout_pdf[
            (holdout_pdf.horizon == row.horizon)
            & (holdout_pdf["quantile"] == row.quantile)
        ]
        holdout_loss = mean_pinball_loss(
            scored_pdf.actual, scored_pdf.forecast, row.quantile
        )
        expected = (
            len(min_losses),
            len(complete_pdf),
            np.mean(min_losses),
            is_test.sum(),
            holdout_loss,
        )
        assert row[2:] == pytest.approx(expected)


def test_inference_is_idempotent_and_publishes_valid_upload(
    spark, data_dir, exports, home
):
    expected = run_sql(data_dir, models_sql.INFERENCE_JOB)
    for _ in range(2):
        forecasts_df = run_inference(
            spark, exports, table_path(data_dir, "saved_models"), home
        )
    assert_same_table(forecasts_df, expected)

    store = ForecastStore(spark, f"{home}/store")
    assert count_commits(home) == {"intake": 1, "forecasts": 1}
    assert store.upload(f"{home}/forecasts", "2022-09-01 06:00:00") is None
    assert_same_table(store.current().drop("source_rows"), expected)


def test_restarted_daily_cycle_matches_uninterrupted_run(
    spark, data_dir, exports, features, home
):
    readings_path = table_path(data_dir, "stock_readings")
    for stage in ("published", "log", "advice"):
        with stopping_before_commit(stage):
            run_daily_cycle(spark, exports, readings_path, home)
    advice_df = run_daily_cycle(spark, exports, readings_path, home)
    assert {name for name, count in count_commits(home).items() if count > 1} <= {
        "forecasts/snapshots"
    }
    assert_same_table(advice_df, reports.daily_replenishment_job(spark, data_dir))

    stock_pdf = run_sql(data_dir, inventory_sql.LATEST_STOCK_STREAM).to_pandas()
    latest_pdf = (
        features[features.day == features.day.max()]
        .merge(stock_pdf)
        .set_index("sku_id")
    )
    models_by_key = {
        model[:3]: model
        for model in load_model(spark, f"{home}/model").weights.collect()
    }
    assert rows_of(advice_df, "sku_id", "day", "stock") == sorted(
        latest_pdf[["day", "stock"]].itertuples()
    )
    for row in advice_df.collect():
        assert row.has_model == (row.sku_id in set(features.dropna().sku_id))
        inputs = np.nan_to_num(
            latest_pdf.loc[row.sku_id, INPUT_COLUMNS].to_numpy(float)
        )
        for quantile, forecast in ((0.1, row.pessimistic), (0.9, row.optimistic)):
            model = models_by_key.get((row.sku_id, 21, quantile))
            expected = model.intercept + inputs @ model.coefficients if model else 0
            assert forecast == pytest.approx(expected, abs=1e-9)
        reorder_qty = max(math.ceil(row.optimistic - row.stock), 0)
        assert row.quantity == (0 if row.stock > row.pessimistic else reorder_qty)


def test_cli_trains_custom_model_and_retrains_on_changed_files(spark, tmp_path, home):
    export_path = tmp_path / "orders.csv"
    spec_path = tmp_path / "spec.json"
    settings = {
        "features": {"mean": ["qty", 3, "avg"]},
        "horizons": [2],
        "quantiles": [0.75],
    }
    spec_path.write_text(json.dumps(settings))
    path_args = ["--orders", str(export_path), "--model", f"{home}/model"]
    for qty in (3, 10):
        csv_body = "".join(f"{day}.01.2024,1,A,2.5,{qty}\n" for day in range(1, 21))
        export_path.write_text(f"timestamp,sku_id,sku,price,qty\n{csv_body}")
        cli.main(["train", *path_args, "--spec", str(spec_path), "--test-days", "3"])
    cli.main(["forecast", *path_args, "--home", home])
    published_df = open_forecast_table(spark, f"{home}/forecasts").read()
    assert rows_of(published_df, "pred_2d_q75") == [(20.0,)]
