"""Tests that the in-task quantile regression solver minimizes loss, even on degenerate input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfcast.functions import regression
from tests.exact_regression import (
    mean_pinball_loss,
    min_loss_by_enumeration,
    min_loss_by_simplex,
)

QUANTILES = np.array([0.1, 0.5, 0.9])

shapes = st.tuples(st.integers(1, 9), st.integers(1, 4))
small_matrices = arrays(float, shapes, elements=st.integers(-2, 4), fill=st.nothing())


def fit_quantiles(features, target):
    return regression.fit(features, np.tile(target, (len(QUANTILES), 1)), QUANTILES)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(small_matrices)
def test_loss_matches_minimum_over_all_vertices(matrix):
    features, target = matrix[:, 1:], matrix[:, 0]
    for quantile, coefs, loss in zip(QUANTILES, *fit_quantiles(features, target)):
        min_loss = min_loss_by_enumeration(features, target, quantile)
        recomputed_loss = mean_pinball_loss(
            target, coefs[0] + features @ coefs[1:], quantile
        )
        assert (loss, recomputed_loss) == pytest.approx((min_loss, min_loss), abs=1e-8)
        assert min_loss_by_simplex(features, target, quantile) == pytest.approx(
            min_loss, abs=1e-8
        )


def test_finds_unique_optimum_with_zero_coefficient_for_constant_feature():
    features = np.column_stack([np.repeat([0.0, 1.0], 11), np.full(22, 12.99)])
    target = np.concatenate([np.arange(1.0, 12), np.arange(2.0, 24, 2)])
    coefs, loss = fit_quantiles(features, target)
    assert coefs.tolist() == [[2, 2, 0], [6, 6, 0], [10, 10, 0]]
    assert loss * 22 == pytest.approx([16.2, 45.0, 16.2])


def test_sparse_demand_is_forecast_as_exactly_zero():
    features = np.random.default_rng(1).normal(size=(300, 3))
    target = np.zeros(300)
    target[::60] = 2
    assert not fit_quantiles(features, target)[0].any()


@pytest.mark.parametrize("seed", range(5))
def test_handles_heavy_tails_and_badly_scaled_features(seed):
    rng = np.random.default_rng(seed)
    features = rng.standard_cauchy((400, 5)) * [1e-4, 1, 1e6, 1, 0] + [0, 0, 0, 1e4, 3]
    target = features @ [1e4, 2, 1e-6, 1, 0] + rng.standard_cauchy(400) * 10.0**seed
    for quantile, loss in zip(QUANTILES, fit_quantiles(features, target)[1]):
        assert loss == pytest.approx(
            min_loss_by_simplex(features, target, quantile), rel=1e-8
        )


def test_ignores_zero_weight_rows():
    rng = np.random.default_rng(2)
    features = rng.poisson(2, (60, 3)).astype(float)
    target = rng.poisson(5, 60).astype(float)
    features[:30, 0] = 1
    sample_sizes = np.array([2, 25, 60])
    weights = (np.arange(60) < sample_sizes[:, None]).astype(float)
    coefs, loss = regression.fit(
        features, np.tile(target, (3, 1)), np.full(3, 0.5), weights
    )
    expected = [
        min_loss_by_simplex(features[:size], target[:size], 0.5)
        for size in sample_sizes
    ]
    assert loss == pytest.approx(expected, abs=1e-8)
    assert not coefs[:2, 1].any()
