"""Tests for spec validation and serialization."""

import json

import pytest

from shelfcast.specs import (
    DEFAULT_SPEC,
    ModelSpec,
    Output,
    parse_features,
    parse_window_sums,
)


@pytest.mark.parametrize(
    "values",
    [
        ("qty", 7, "median", None),
        ("qty", 7, "quantile", None),
        ("qty", 7, "quantile", 101),
        ("qty", 0, "avg"),
    ],
)
def test_rejects_invalid_features(values):
    with pytest.raises(ValueError, match="feature"):
        parse_features({"feature": values})


def test_rejects_target_with_negative_window():
    with pytest.raises(ValueError, match="days"):
        parse_window_sums({"next": ("qty", -1)})


@pytest.mark.parametrize(
    "fields",
    [
        {"quantiles": (0.28, 0.29)},
        {"quantiles": (1.0,)},
        {"horizons": ()},
        {"horizons": (0,)},
    ],
)
def test_rejects_invalid_quantiles_and_horizons(fields):
    with pytest.raises(ValueError):
        ModelSpec(**fields)


def test_labels_truncate_quantile_and_are_ordered_by_quantile_then_horizon():
    assert Output(7, 0.29).label == "pred_7d_q28"
    assert DEFAULT_SPEC.labels[:4] == (
        "pred_7d_q10",
        "pred_14d_q10",
        "pred_21d_q10",
        "pred_7d_q50",
    )


def test_spec_round_trips_through_json():
    spec = ModelSpec(
        parse_features({"p": ("price", 3, "quantile", 25)}), [2], [0.75], ["p", "qty"]
    )
    assert ModelSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec
    assert ModelSpec.from_dict({}) == DEFAULT_SPEC
