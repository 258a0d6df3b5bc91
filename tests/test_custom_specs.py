"""Test custom features, targets and horizon/quantile grids, from order lines to reorder advice."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelfcast import cli
from shelfcast.plans.custom_model import train_and_forecast
from shelfcast.plans.daily_cycle import run_daily_cycle
from shelfcast.plans.nightly_loads import FeatureStore
from shelfcast.queries import features
from shelfcast.queries.models import REVENUE_MODEL
from shelfcast.queries.sales_sql import DAILY_SALES_PANEL
from shelfcast.sources.model_store import load_model
from shelfcast.sources.tables import SCHEMAS, read_table
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec, WindowSum, rolling_mean
from tests.exact_regression import mean_pinball_loss, min_loss_by_simplex
from tests.support import rows_of, run_sql


@pytest.fixture(scope="module")
def panel(data_dir):
    sales_pdf = (
        run_sql(data_dir, DAILY_SALES_PANEL).to_pandas().sort_values(["sku_id", "day"])
    )
    return sales_pdf.assign(revenue=sales_pdf.qty * sales_pdf.price)


@pytest.mark.parametrize(
    ("report", "shift"), [(features.forward_targets, -7), (features.trailing_sum, 1)]
)
def test_window_sums_support_price_column(spark, data_dir, panel, report, shift):
    result_df = report(spark, data_dir, [WindowSum("week", "price", 7)]).orderBy(
        "sku_id", "day"
    )
    expected = panel.groupby("sku_id").price.transform(
        lambda p: p.rolling(7).sum().shift(shift)
    )
    assert result_df.toPandas().week.to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


def test_revenue_model_is_optimal_and_saved_with_its_spec(spark, data_dir, panel, home):
    order_lines_df = read_table(spark, data_dir, "order_lines")
    forecasts = train_and_forecast(order_lines_df, REVENUE_MODEL, home).collect()
    assert load_model(spark, f"{home}/model").spec == REVENUE_MODEL
    assert len(forecasts) == 4 * panel.sku_id.nunique()
    input_cols = list(REVENUE_MODEL.inputs)
    for row in forecasts:
        sku_pdf = panel[panel.sku_id == row.sku_id]
        sku_pdf = sku_pdf.assign(
            revenue_7d_avg=sku_pdf.revenue.rolling(7).mean().round(10),
            revenue_30d_avg=sku_pdf.revenue.rolling(30).mean().round(10),
            qty_30d_q75=sku_pdf.qty.rolling(30).quantile(0.75),
            **{
                f"next_{n}d": sku_pdf.revenue.rolling(n).sum().shift(-n).round(6)
                for n in (7, 28)
            },
        )
        train_pdf = sku_pdf.dropna()
        assert (row.day, row.fit_rows) == (sku_pdf.day.max(), len(train_pdf))
        if train_pdf.empty:
            assert (row.intercept, row.coefficients, row.fit_loss) == (None, None, None)
            assert row.forecast == 0
            continue
        predictions = row.intercept + sku_pdf[input_cols] @ row.coefficients
        actual = train_pdf[f"next_{row.horizon}d"]
        loss = mean_pinball_loss(actual, predictions[train_pdf.index], row.quantile)
        min_loss = min_loss_by_simplex(train_pdf[input_cols], actual, row.quantile)
        assert (row.fit_loss, loss) == pytest.approx(
            (min_loss, min_loss), rel=1e-6, abs=2e-6
        )
        assert row.forecast == pytest.approx(predictions.iloc[-1], abs=1e-6)


def test_invalid_specs_are_rejected_before_any_write(spark, data_dir, home):
    with pytest.raises(ValueError, match="margin"):
        spec = ModelSpec(features=[rolling_mean("margin", 7)])
        train_and_forecast(read_table(spark, data_dir, "order_lines"), spec, home)
    with pytest.raises(ValueError, match="horizon 14 needs one target"):
        replace(REVENUE_MODEL, horizons=(7, 14))
    with pytest.raises(ValueError, match="no forecast pred_28d_q10"):
        run_daily_cycle(
            spark, "orders", "readings", home, DEFAULT_SPEC, trigger="pred_28d_q10"
        )
    with pytest.raises(ValueError, match="forecasts of qty"):
        run_daily_cycle(spark, "orders", "readings", home, REVENUE_MODEL)
    with pytest.raises(ValueError, match="only qty"):
        FeatureStore(spark, home, REVENUE_MODEL)
    assert not Path(home).exists()


def test_daily_cycle_and_streams_accept_spec_file(spark, tmp_path, home):
    spec_path = tmp_path / "spec.json"
    export_path = tmp_path / "orders.csv"
    readings_path = tmp_path / "checks"
    settings = {"features": {"month": ["qty", 30, "avg"]}, "horizons": [7, 28]}
    targets = {"week": ["qty", 7], "four_weeks": ["qty", 28]}
    spec_path.write_text(
        json.dumps({**settings, "targets": targets, "quantiles": [0.5, 0.75]})
    )
    csv_body = "".join(
        f"{date(2024, 1, 1) + timedelta(n)},1,A,2.5,3\n" for n in range(70)
    )
    export_path.write_text(f"timestamp,sku_id,sku,price,qty\n{csv_body}")
    readings_df = spark.createDataFrame(
        [(1, datetime(2024, 3, 11), 4)], SCHEMAS["stock_readings"]
    )
    readings_df.write.parquet(str(readings_path))

    common_args = [f"--spec={spec_path}", f"--readings={readings_path}"]
    cli.main(["daily-cycle", f"--orders={export_path}", f"--home={home}", *common_args])
    for name in ("reorders", "alerts"):
        cli.main(
            [
                f"stream-{name}",
                f"--store={home}/forecasts",
                f"--home={home}/{name}",
                *common_args,
            ]
        )
    for table, column, expected in [
        ("advice", "quantity", 28 * 3 - 4),
        ("reorders/answers", "quantity", 28 * 3 - 4),
        ("alerts/alerts", "threshold", 28 * 3),
    ]:
        assert rows_of(VersionedTable(spark, f"{home}/{table}").read(), column) == [
            (expected,)
        ]
