"""Test that jobs reach the minimum loss on ill-conditioned data for the solver's fast path."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException

from shelfcast.functions import regression
from shelfcast.operators.backtest import backtest_weekly_forecasts
from shelfcast.operators.bootstrap import missed_profits_interval
from shelfcast.operators.features import build_training_set
from shelfcast.operators.missed_profits import WEEKLY_MEDIAN, weekly_missed_profits
from shelfcast.operators.models import fit_quantile_models
from shelfcast.sources.staged_csv import SALES_SCHEMA
from shelfcast.specs import DEFAULT_SPEC
from tests.exact_regression import min_loss_by_simplex

START_DATE = date(2020, 9, 1)


@pytest.fixture(scope="module")
def discontinued(spark):
    """Six sales, then hundreds of identical rows that make the normal equations near-singular."""
    qty_by_day = {0: 3, 28: 2, 57: 2, 64: 2, 67: 1, 78: 1, 729: 0}
    rows = [
        (START_DATE + timedelta(n), 1, "kettle", 13.49, qty)
        for n, qty in qty_by_day.items()
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


@pytest.fixture
def avx2_rounding(spark, monkeypatch):
    """Use non-AVX-512 kernels in tasks, where identical rows accumulate the most rounding error."""
    if "AVX2" in np.show_config("dicts")["SIMD Extensions"].get("found", ()):
        monkeypatch.setitem(
            spark.sparkContext.environment, "OPENBLAS_CORETYPE", "Haswell"
        )


def test_discontinued_product_has_missed_profits_interval(discontinued):
    weekly_df = weekly_missed_profits(
        backtest_weekly_forecasts(discontinued), forecast=WEEKLY_MEDIAN.label
    )
    (interval,) = missed_profits_interval(weekly_df).collect()
    assert None not in list(interval)


def test_discontinued_product_backtest_reaches_minimum_loss(discontinued):
    training_pdf = build_training_set(discontinued).toPandas().sort_values("day")
    weeks = backtest_weekly_forecasts(discontinued).where("fit_rows > 0").collect()
    assert len(weeks) == 97
    for week in weeks:
        history_pdf = training_pdf[: week.fit_rows]
        min_loss = min_loss_by_simplex(
            history_pdf[list(DEFAULT_SPEC.inputs)], history_pdf.next_7d, 0.5
        )
        assert week.fit_loss == pytest.approx(min_loss, abs=1e-8)


def test_discontinued_product_converges_without_fallback_solver(
    discontinued, avx2_rounding, monkeypatch
):
    monkeypatch.setattr(regression, "_orthogonal_directions", None)
    training_pdf = build_training_set(discontinued).toPandas().sort_values("day")
    weeks = backtest_weekly_forecasts(discontinued).where("fit_rows > 0").collect()
    assert len(weeks) == 97
    for week in weeks:
        history_pdf = training_pdf[: week.fit_rows]
        min_loss = min_loss_by_simplex(
            history_pdf[list(DEFAULT_SPEC.inputs)], history_pdf.next_7d, 0.5
        )
        assert week.fit_loss == pytest.approx(min_loss, abs=1e-8)


def test_singular_system_is_solved_without_affecting_rest_of_batch():
    basis, ones = np.eye(2)[None], np.ones((2, 2))
    regular_gram = [[2.0, 1.0], [1.0, 3.0]]
    singular_gram = [[1.0, 1 + 1e-14], [1 + 1e-14, 1.0]]

    def solve_steps(*grams):
        return regression._make_normal_equations_solver(
            basis, lambda *_: np.array(grams), ones
        )(ones)[0]

    regular_step, singular_step = solve_steps(regular_gram, singular_gram)
    assert regular_step.tolist() == solve_steps(regular_gram, regular_gram)[0].tolist()
    assert singular_gram @ singular_step == pytest.approx([1, 1], abs=1e-12)


@pytest.mark.parametrize("rows", [3, 80])
def test_fit_reaches_minimum_loss_after_svd_failure(monkeypatch, rows):
    rng = np.random.default_rng(3)
    inputs = rng.poisson(2, (rows, 3)).astype(float)[:, [0, 1, 2, 2]]
    actual = rng.poisson(5, rows).astype(float)
    min_loss = min_loss_by_simplex(inputs, actual, 0.5)
    original_svd = np.linalg.svd

    def fail_once(*_, **__):
        monkeypatch.setattr(np.linalg, "svd", original_svd)
        raise np.linalg.LinAlgError("SVD did not converge")

    monkeypatch.setattr(np.linalg, "svd", fail_once)
    _, loss = regression.fit(inputs, actual[None], np.array([0.5]))
    assert loss == pytest.approx([min_loss], abs=1e-8)


def test_convergence_error_includes_product_id(discontinued, monkeypatch):
    monkeypatch.setattr(regression, "MAX_STEPS", 1)
    with pytest.raises(
        PythonException, match="cannot fit product 1: .* did not converge"
    ):
        fit_quantile_models(build_training_set(discontinued)).collect()
