"""Test that fitted models reach the minimum loss and are scored, merged and deployed correctly."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import models
from shelfcast.operators.backtest import backtest_weekly_forecasts
from shelfcast.operators.evaluation import align_forecasts, mean_losses
from shelfcast.operators.pooled import fit_pooled_model
from shelfcast.plans.deployment import deploy_if_better
from shelfcast.queries import features_sql, models_sql
from shelfcast.queries import models as reports
from shelfcast.queries.inputs import daily_sales
from shelfcast.sources.model_store import load_model
from shelfcast.sources.tables import SCHEMAS, table_path
from shelfcast.sources.versioned import VersionedTable
from shelfcast.specs import DEFAULT_SPEC, ModelSpec, Output
from tests.exact_regression import mean_pinball_loss, min_loss_by_simplex
from tests.support import rows_of, run_sql, read_stored_table

INPUT_COLUMNS = list(DEFAULT_SPEC.inputs)
SINGLE_INPUT_SPEC = ModelSpec(
    features=(), horizons=[7], quantiles=[0.5, 0.9], inputs=["x"]
)


@pytest.fixture(scope="module")
def training(data_dir):
    return run_sql(
        data_dir, f"{features_sql.TRAINING_SET} ORDER BY sku_id, day"
    ).to_pandas()


@pytest.fixture(scope="module")
def saved(data_dir):
    return read_stored_table(data_dir, "saved_models").to_pandas()


@pytest.fixture(scope="module")
def gate(spark, data_dir, tmp_path_factory):
    """Run the quality gate and return its decisions, candidate weights and deployed weights."""
    output_dir = str(tmp_path_factory.mktemp("gate"))
    decisions_df = deploy_if_better(
        daily_sales(spark, data_dir), table_path(data_dir, "saved_models"), output_dir
    )
    candidate_df = VersionedTable(spark, f"{output_dir}/candidate").read()
    return (
        decisions_df.toPandas(),
        candidate_df.toPandas(),
        load_model(spark, output_dir).weights.toPandas(),
    )


def predict(model, pdf, input_cols=INPUT_COLUMNS):
    return model.intercept + pdf[input_cols].to_numpy(float) @ np.asarray(
        model.coefficients
    )


def compute_pinball_loss(model, pdf, input_cols=INPUT_COLUMNS):
    return mean_pinball_loss(
        pdf[f"next_{model.horizon}d"], predict(model, pdf, input_cols), model.quantile
    )


def assert_optimal(model, pdf, input_cols=INPUT_COLUMNS, rel=1e-7):
    min_loss = min_loss_by_simplex(
        pdf[input_cols], pdf[f"next_{model.horizon}d"], model.quantile
    )
    assert model.fit_loss == pytest.approx(
        compute_pinball_loss(model, pdf, input_cols), rel=1e-9, abs=1e-6
    )
    assert model.fit_loss == pytest.approx(min_loss, rel=rel, abs=1e-6)


def to_weight_tuples(pdf):
    return sorted(
        (*row[:4], tuple(row[4])) for row in pdf[models.WEIGHT_COLUMNS].to_numpy()
    )


def test_fits_nine_optimal_models_per_product(spark, data_dir, training):
    fitted = reports.fit_quantile_models(spark, data_dir).collect()
    assert (
        len({model[:3] for model in fitted})
        == len(fitted)
        == 9 * training.sku_id.nunique()
    )
    for model in fitted:
        sku_pdf = training[training.sku_id == model.sku_id]
        assert model.fit_rows == len(sku_pdf)
        assert_optimal(model, sku_pdf)


def test_fit_drops_incomplete_rows_and_accepts_single_row(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 1.0, 2.0),
            (1, 2, 2.0, 4.0),
            (1, 3, None, 99.0),
            (1, 4, 3.0, float("nan")),
        ]
        + [(2, 1, 5.0, 3.0), (3, 1, None, 1.0), (None, 1, 1.0, 1.0)],
        "sku_id long, day int, x double, next_7d double",
    )
    fitted_df = models.fit_quantile_models(df, SINGLE_INPUT_SPEC).where(
        "quantile = 0.9"
    )
    assert rows_of(fitted_df) == [
        (1, 7, 0.9, 0.0, [2.0], 2, 0.0),
        (2, 7, 0.9, 3.0, [0.0], 1, 0.0),
    ]


def test_predicts_zero_for_missing_model_and_null_for_missing_input(spark):
    weights_df = spark.createDataFrame(
        [(1, 7, 0.5, -1.0, [0.0])], SCHEMAS["saved_models"]
    )
    df = spark.createDataFrame(
        [
            (1, 1, 3.0, 1.0),
            (1, 2, None, 1.0),
            (1, 3, float("nan"), 1.0),
            (2, 1, None, 1.0),
        ],
        "sku_id long, day int, x double, next_7d double",
    )
    forecasts_df = models.predict(df, weights_df, SINGLE_INPUT_SPEC)
    assert [
        row[2:]
        for row in rows_of(forecasts_df, "sku_id", "day", *SINGLE_INPUT_SPEC.labels)
    ] == [
        (-1.0, 0.0),
        (None, 0.0),
        (None, 0.0),
        (0.0, 0.0),
    ]
    losses_df = mean_losses(
        align_forecasts(df, forecasts_df, SINGLE_INPUT_SPEC), SINGLE_INPUT_SPEC
    )
    assert rows_of(losses_df) == [(0.5, 7, 4, None), (0.9, 7, 4, 0.9)]


def test_market_models_are_optimal_and_no_worse_than_baseline(
    spark, data_dir, training
):
    market_pdf = (
        run_sql(data_dir, features_sql.MARKET_FEATURES)
        .to_pandas()
        .drop(columns="price")
    )
    joined_pdf = training.merge(
        market_pdf.fillna({"price_ratio": 1}), on=["sku_id", "day"]
    )
    input_cols = [*INPUT_COLUMNS, "discount_pct", "promo_days_next_7d", "price_ratio"]
    market_models_df = reports.market_quantile_models(spark, data_dir)
    fitted = market_models_df.withColumn("horizon", lit(7)).collect()
    assert len(fitted) == 3 * joined_pdf.sku_id.nunique()
    for model in fitted:
        sku_pdf = joined_pdf[joined_pdf.sku_id == model.sku_id]
        assert_optimal(model, sku_pdf, input_cols)
        base_loss = min_loss_by_simplex(
            sku_pdf[INPUT_COLUMNS], sku_pdf.next_7d, model.quantile
        )
        assert model.base_loss == pytest.approx(base_loss, rel=1e-7, abs=1e-6)
    assert any(model.fit_loss < 0.99 * model.base_loss for model in fitted)


def test_pooled_model_is_within_tolerance_of_minimum_loss(spark, data_dir, training):
    fitted = reports.pooled_quantile_model(spark, data_dir).collect()
    assert [(Output(*model[:2]), model.fit_rows) for model in fitted] == [
        (output, len(training)) for output in DEFAULT_SPEC.outputs
    ]
    for model in fitted:
        assert_optimal(model, training, rel=0.005)


def test_pooled_model_handles_perfect_fit_and_empty_input(spark):
    df = spark.range(50).selectExpr("double(id) AS x", "3D * id + 1 AS next_7d")
    for model in fit_pooled_model(df, SINGLE_INPUT_SPEC).collect():
        assert [model.intercept, *model.coefficients] == pytest.approx([1, 3])
    assert fit_pooled_model(df.where("x < 0"), SINGLE_INPUT_SPEC).isEmpty()


def test_pooled_fallback_applies_only_to_missing_models(spark):
    sku_weights_df = spark.createDataFrame(
        [(1, 7, 0.5, 1.0, [0.0])], SCHEMAS["saved_models"]
    )
    pooled_df = spark.createDataFrame(
        [(0, 7, q, 5.0, [0.0]) for q in (0.5, 0.9)], sku_weights_df.schema
    )
    products_df = spark.createDataFrame([(1,), (2,), (2,)], "sku_id long")
    weights_df = models.apply_fallback_weights(
        sku_weights_df, pooled_df.drop("sku_id"), products_df
    )
    assert rows_of(weights_df, "sku_id", "quantile", "intercept") == [
        (1, 0.5, 1.0),
        (1, 0.9, 5.0),
        (2, 0.5, 5.0),
        (2, 0.9, 5.0),
    ]


def test_cold_start_forecasts_differ_from_baseline_only_for_missing_models(
    spark, data_dir, saved
):
    baseline_pdf = (
        run_sql(data_dir, models_sql.FORECAST_REFRESH_STREAM)
        .to_pandas()
        .set_index("sku_id")
    )
    features_pdf = run_sql(data_dir, features_sql.FEATURE_FILE_JOB).to_pandas()
    latest_pdf = (
        features_pdf[features_pdf.day == features_pdf.day.max()]
        .set_index("sku_id")[INPUT_COLUMNS]
        .fillna(0)
        .loc[baseline_pdf.index]
    )
    result_pdf = (
        reports.cold_start_forecasts(spark, data_dir).toPandas().set_index("sku_id")
    )
    for model in reports.pooled_quantile_model(spark, data_dir).collect():
        weights_pdf = saved[
            (saved.horizon == model.horizon) & (saved["quantile"] == model.quantile)
        ]
        label = Output(model.horizon, model.quantile).label
        expected = baseline_pdf[label].where(
            baseline_pdf.index.isin(weights_pdf.sku_id), predict(model, latest_pdf)
        )
        assert result_pdf[label].to_dict() == pytest.approx(
            expected.to_dict(), abs=1e-6
        )


def test_refit_replaces_only_models_of_products_in_latest_load(
    spark, data_dir, training, saved
):
    orders_pdf = read_stored_table(data_dir, "order_lines").to_pandas()
    refit_skus = set(
        orders_pdf[orders_pdf.loaded_at == orders_pdf.loaded_at.max()].sku_id
    ) & set(training.sku_id)
    merged_pdf = reports.refit_models(spark, data_dir).toPandas()
    refit_pdf = merged_pdf[merged_pdf.source == "refit"]
    unchanged_pdf = merged_pdf[merged_pdf.source == "kept"]
    assert refit_pdf.sku_id.value_counts().to_dict() == dict.fromkeys(refit_skus, 9)
    assert to_weight_tuples(unchanged_pdf) == to_weight_tuples(
        saved[~saved.sku_id.isin(refit_skus)]
    )
    assert unchanged_pdf.fit_loss.isna().all()
    for model in refit_pdf.itertuples():
        assert_optimal(model, training[training.sku_id == model.sku_id])


def test_quality_gate_promotes_only_candidates_with_lower_loss(gate, training, saved):
    decisions_pdf, candidate_pdf, deployed_pdf = gate
    test_pdf = training[training.day >= training.day.max() - timedelta(30)]
    assert sorted(decisions_pdf.sku_id) == sorted(test_pdf.sku_id.unique())
    for decision in decisions_pdf.itertuples():
        sku_pdf = test_pdf[test_pdf.sku_id == decision.sku_id]
        for weights_pdf, reported_loss in (
            (saved, decision.saved_loss),
            (candidate_pdf, decision.candidate_loss),
        ):
            losses = {
                out: mean_pinball_loss(sku_pdf[out.target], 0, out.quantile)
                for out in DEFAULT_SPEC.outputs
            }
            for model in weights_pdf[
                weights_pdf.sku_id == decision.sku_id
            ].itertuples():
                losses[Output(model.horizon, model.quantile)] = compute_pinball_loss(
                    model, sku_pdf
                )
            assert reported_loss == pytest.approx(np.mean(list(losses.values())))
        assert decision.test_rows == 31
        assert decision.promoted == (decision.candidate_loss < decision.saved_loss)
    promoted_skus = decisions_pdf[decisions_pdf.promoted].sku_id
    assert 0 < len(promoted_skus) < len(decisions_pdf)
    expected = [
        candidate_pdf[candidate_pdf.sku_id.isin(promoted_skus)],
        saved[~saved.sku_id.isin(promoted_skus)],
    ]
    assert to_weight_tuples(deployed_pdf) == to_weight_tuples(pd.concat(expected))


def test_holdout_forecasts_use_optimal_fits_on_train_split(
    spark, data_dir, gate, training
):
    is_test = training.day >= training.day.max() - timedelta(30)
    result_pdf = (
        reports.holdout_evaluation(spark, data_dir).toPandas().sort_values("day")
    )
    assert len(result_pdf) == 9 * is_test.sum()
    by_model = result_pdf.groupby(models.MODEL_KEY)
    for model in gate[1].itertuples():
        sku_mask = training.sku_id == model.sku_id
        assert_optimal(model, training[sku_mask & ~is_test])
        scored_pdf = by_model.get_group(tuple(model[1:4]))
        test_pdf = training[sku_mask & is_test]
        assert set(scored_pdf.fit_rows) == {(sku_mask & ~is_test).sum()}
        assert scored_pdf.actual.tolist() == test_pdf[f"next_{model.horizon}d"].tolist()
        assert scored_pdf.forecast.to_numpy() == pytest.approx(
            predict(model, test_pdf), abs=1e-9
        )
        assert scored_pdf.loss.mean() == pytest.approx(
            compute_pinball_loss(model, test_pdf)
        )


def test_fixed_date_forecast_trains_only_on_complete_rows_before_split(
    spark, data_dir, training
):
    features_pdf = run_sql(
        data_dir, f"{features_sql.FEATURE_FILE_JOB} ORDER BY sku_id, day"
    ).to_pandas()
    test_pdf = features_pdf[features_pdf.day >= reports.EXPERIMENT_SPLIT_DATE]
    train_pdf = training[training.day < reports.EXPERIMENT_SPLIT_DATE]
    result_pdf = (
        reports.fixed_date_forecast_job(spark, data_dir)
        .toPandas()
        .sort_values(["sku_id", "day"])
    )
    assert (
        result_pdf[["sku_id", "day"]].values.tolist()
        == test_pdf[["sku_id", "day"]].values.tolist()
    )
    for model in models.fit_quantile_models(spark.createDataFrame(train_pdf)).collect():
        sku_pdf = result_pdf[result_pdf.sku_id == model.sku_id]
        expected = predict(model, test_pdf[test_pdf.sku_id == model.sku_id])
        assert set(sku_pdf.fit_rows) == {model.fit_rows}
        assert sku_pdf[Output(*model[1:3]).label].to_numpy() == pytest.approx(
            expected, abs=1e-3
        )
    unpriced_pdf = result_pdf[result_pdf.sku_id == 2]
    unnamed_pdf = result_pdf[result_pdf.sku_id == 3]
    assert not unpriced_pdf[["fit_rows", *DEFAULT_SPEC.labels]].to_numpy().any()
    assert (unnamed_pdf.fit_rows > 0).all()


@pytest.fixture(scope="module")
def weeks(spark, data_dir):
    return (
        reports.weekly_backtest(spark, data_dir)
        .toPandas()
        .sort_values(["sku_id", "day"])
    )


def test_backtest_interval_contains_weekly_mean(spark, data_dir, weeks):
    totals_pdf = weeks.assign(revenue=weeks.sales * weeks.price).groupby("day").sum()
    std_error = totals_pdf.missed_profit.std(ddof=0) / np.sqrt(len(totals_pdf))
    (row,) = reports.backtest_missed_profits_ci(spark, data_dir).collect()
    assert row.weeks == len(totals_pdf)
    assert row.mean_revenue == pytest.approx(
        np.trunc(totals_pdf.revenue.round(2)).mean()
    )
    assert row.mean_missed == pytest.approx(
        totals_pdf.missed_profit.mean(), abs=0.2 * std_error
    )
    assert row.ci_low < totals_pdf.missed_profit.mean() < row.ci_high


def test_backtest_trains_on_rows_at_least_three_weeks_old(data_dir, weeks):
    features_pdf = run_sql(
        data_dir, f"{models_sql.EXPORTED_FEATURES} ORDER BY sku_id, day"
    ).to_pandas()
    sundays_pdf = features_pdf[
        (pd.to_datetime(features_pdf.day).dt.weekday == 6)
        & features_pdf.next_7d.notna()
    ]
    assert (
        weeks[["sku_id", "day"]].values.tolist()
        == sundays_pdf[["sku_id", "day"]].values.tolist()
    )
    np.testing.assert_allclose(
        weeks[["price", "sales"]], sundays_pdf[["price", "next_7d"]]
    )
    expected_missed = (weeks.pred_7d_q50 - weeks.sales).clip(lower=0) * weeks.price
    np.testing.assert_allclose(weeks.missed_profit, expected_missed)
    complete_pdf = features_pdf.dropna()
    for week in weeks.itertuples():
        history_pdf = complete_pdf[
            (complete_pdf.sku_id == week.sku_id)
            & (complete_pdf.day <= week.day - timedelta(21))
        ]
        assert week.fit_rows == len(history_pdf)
        if history_pdf.empty:
            assert week.pred_7d_q50 == 0 and np.isnan(week.fit_loss)
        else:
            min_loss = min_loss_by_simplex(
                history_pdf[INPUT_COLUMNS], history_pdf.next_7d, 0.5
            )
            assert week.fit_loss == pytest.approx(min_loss, rel=1e-7, abs=1e-6)


def test_backtest_learns_trend_without_data_leakage(spark):
    daily_df = spark.range(3 * 140).selectExpr(
        "id DIV 140 AS sku_id",
        "date_add(date'2024-01-01', int(id % 140)) AS day",
        "'A' AS sku",
        "1D AS price",
        "CASE WHEN sku_id = 0 THEN id WHEN sku_id = 2 AND id % 140 > 104 THEN 500"
        " ELSE pmod(hash(id % 140), 4) END AS qty",
    )
    backtest_pdf = backtest_weekly_forecasts(daily_df).toPandas().sort_values("day")
    trend_pdf, stable_pdf, surge_pdf = (
        backtest_pdf[backtest_pdf.sku_id == sku_id] for sku_id in range(3)
    )
    trend_pdf = trend_pdf[trend_pdf.fit_rows > 1]
    np.testing.assert_allclose(trend_pdf.pred_7d_q50, trend_pdf.sales, atol=1e-4)
    np.testing.assert_allclose(
        stable_pdf.pred_7d_q50[:15], surge_pdf.pred_7d_q50[:15], atol=1e-9
    )


def test_approx_category_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_groups = run_sql(
        data_dir, models_sql.SALES_BY_CATEGORY_AND_HORIZON
    ).to_pylist()
    sales_by_group = {
        (group["category"], group["horizon"]): group["sold"] for group in exact_groups
    }
    result = reports.approx_sales_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in result} == {
        key: len(sales) for key, sales in sales_by_group.items()
    }
    for row in result:
        sales, tolerance = sales_by_group[row[:2]], 0.01 * row.n + 1
        for quantile, value in zip(DEFAULT_SPEC.quantiles, row[3:], strict=True):
            num_below = sales.index(value)
            assert (
                num_below + 1 - tolerance
                <= quantile * row.n
                <= num_below + sales.count(value) + tolerance
            )
