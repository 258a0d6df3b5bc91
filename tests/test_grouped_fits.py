"""Test that fitting pre-grouped rows gives the same models as sorting by product first."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.arrow import iter_contiguous_groups
from shelfcast.operators import models
from shelfcast.operators.features import build_feature_table
from shelfcast.sources.staged_csv import SALES_SCHEMA


def make_record_batches(*batch_keys):
    return [
        pa.record_batch({"sku_id": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]


def test_groups_are_merged_across_batches():
    groups = iter_contiguous_groups(
        make_record_batches([7, 7, 2], [], [2], [2, 5], [3]), "sku_id"
    )
    assert [group["sku_id"].to_pylist() for group in groups] == [
        [7, 7],
        [2, 2, 2],
        [5],
        [3],
    ]


def test_group_is_yielded_before_later_batches_are_read():
    partition = iter(make_record_batches([1], [1, 2], [2], [3]))
    next(iter_contiguous_groups(partition, "sku_id"))
    assert len(list(partition)) == 2


def test_non_contiguous_groups_are_rejected():
    with pytest.raises(ValueError, match="sku_id 1 do not follow one another"):
        list(iter_contiguous_groups(make_record_batches([1, 2], [1]), "sku_id"))


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_grouped_fit_matches_default_fit(spark, setting, monkeypatch, batch_rows):
    rng = np.random.default_rng(0)
    sales = [
        (
            date(2022, 1, 1) + timedelta(day),
            2**60 + n,
            "kettle",
            9.5 if n % 5 else None,
            qty,
        )
        for n in range(40)
        for day, qty in enumerate(rng.poisson(1, 80).tolist())
        if qty
    ]
    features_df = build_feature_table(spark.createDataFrame(sales, SALES_SCHEMA))
    expected = sorted(models.fit_quantile_models(features_df).collect())
    assert len(expected) == 32 * 9
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.setattr(models, "_MODELS_PER_BATCH", 20)
    assert (
        sorted(models.fit_quantile_models(features_df, grouped=True).collect())
        == expected
    )
