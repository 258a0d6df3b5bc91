"""Slow but exact reference solvers for the minimum pinball loss, independent of the library."""

from itertools import combinations

import numpy as np


def mean_pinball_loss(actual, forecast, quantile):
    error = np.asarray(actual) - forecast
    return float(np.mean(np.where(error > 0, quantile, quantile - 1) * error))


def _independent_columns(features):
    design = np.column_stack([np.ones(len(features)), features])
    left_vectors, singular_values, _ = np.linalg.svd(
        design / (np.abs(design).max(axis=0) + 1e-300), False
    )
    return left_vectors[:, singular_values > 1e-9 * singular_values[0]]


def min_loss_by_enumeration(features, actual, quantile):
    """Return the minimum pinball loss by brute force.

    At least one optimal fit interpolates as many rows as it has free parameters, so it is enough
    to enumerate all row subsets of that size.
    """
    design = _independent_columns(features)
    losses = []
    for basis in map(list, combinations(range(len(design)), design.shape[1])):
        coefficients = np.linalg.lstsq(design[basis], actual[basis], rcond=None)[0]
        losses.append(mean_pinball_loss(actual, design @ coefficients, quantile))
    return min(losses)


def min_loss_by_simplex(features, actual, quantile):
    """Return the minimum pinball loss using the simplex method, with jitter to break ties."""
    design = _independent_columns(np.asarray(features, float))
    actual = np.asarray(actual, float)
    jittered = actual + np.random.default_rng(0).uniform(-1e-7, 1e-7, len(actual))
    basis, residual_design = [], design
    for _ in range(design.shape[1]):
        basis.append(np.linalg.norm(residual_design, axis=1).argmax())
        pivot = residual_design[basis[-1]]
        residual_design = residual_design - np.outer(residual_design @ pivot, pivot) / (
            pivot @ pivot
        )
    for _ in range(10_000):
        edges = design @ np.linalg.inv(design[basis])
        error = jittered - edges @ jittered[basis]
        subgradient = np.where(error > 0, quantile, quantile - 1.0)
        subgradient[basis] = error[basis] = 0
        slopes = np.array(
            [1 - quantile - subgradient @ edges, quantile + subgradient @ edges]
        )
        negate_edge, leaving_idx = np.unravel_index(slopes.argmin(), slopes.shape)
        if slopes.min() > -1e-9:
            return mean_pinball_loss(actual, edges @ actual[basis], quantile)
        edge = -edges[:, leaving_idx] if negate_edge else edges[:, leaving_idx]
        candidates = np.flatnonzero((error * edge > 0) & (np.abs(edge) > 1e-10))
        candidates = candidates[np.argsort(error[candidates] / edge[candidates])]
        basis[leaving_idx] = candidates[
            np.argmax(slopes.min() + np.cumsum(np.abs(edge[candidates])) > -1e-9)
        ]
    raise AssertionError("the simplex method did not finish")
