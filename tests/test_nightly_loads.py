"""Test that incremental loads are idempotent and match a full recomputation."""

from datetime import datetime, timedelta

import pytest

from shelfcast.operators.features import build_feature_table
from shelfcast.operators.sales import aggregate_daily_qty
from shelfcast.plans.nightly_loads import DailyTotals, FeatureStore
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.versioned import VersionedTable
from tests.support import assert_same_table, rows_of, stopping_before_commit

START_TIME = datetime(2024, 1, 1, 12)


def load(spark, load_index, *lines):
    """Build the order lines DataFrame for one nightly load from (sku_id, day, qty) tuples."""
    loaded_at = START_TIME + timedelta(200 + load_index)
    rows = [
        (1, START_TIME + timedelta(day), sku_id, "A", 1.0, qty, loaded_at)
        for sku_id, day, qty in lines
    ]
    return spark.createDataFrame(rows, SCHEMAS["order_lines"])


@pytest.fixture
def first(spark):
    return load(spark, 0, (1, 0, 5), (1, 60, 2), (1, 60, 2), (2, 149, None))


def test_merge_is_idempotent_across_failures_and_retries(spark, home, first):
    second_df = load(spark, 1, (1, 60, -1), (3, 150, 7), (None, 151, 1))
    totals = DailyTotals(spark, home)
    totals.merge(second_df)
    with stopping_before_commit("rows"):
        totals.merge(first)
    totals.merge(first)
    totals.merge(first.union(second_df))
    assert rows_of(totals.read(), "sku_id", "qty", "lines") == [
        (1, 3, 3),
        (1, 5, 1),
        (2, 0, 1),
        (3, 7, 1),
    ]


def test_refresh_rewrites_only_rows_affected_by_late_data(spark, home, first):
    late_df = load(spark, 1, (1, 70, 3), (2, 70, 4), (2, 70, -4))
    store = FeatureStore(spark, home)
    store.refresh(first)
    with stopping_before_commit("rows"):
        store.refresh(late_df)
    affected_keys = [
        (1, START_TIME.date() + timedelta(day)) for day in range(70 - 21, 70 + 21)
    ]
    assert rows_of(store.refresh(late_df), "sku_id", "day") == affected_keys
    assert store.refresh(late_df).isEmpty()
    stored_df = store.read()
    assert_same_table(
        stored_df,
        build_feature_table(aggregate_daily_qty(first.union(late_df))).select(
            stored_df.columns
        ),
    )


def test_refresh_extends_date_range_at_both_ends_and_adds_products(spark, home, first):
    out_of_range_df = load(spark, 1, (3, -4, 1), (1, 152, 6))
    store = FeatureStore(spark, home)
    store.refresh(first)
    change_counts_df = store.refresh(out_of_range_df).groupBy("sku_id").count()
    assert rows_of(change_counts_df) == [
        (1, 4 + 20 + 21 + 3),
        (2, 4 + 20 + 21 + 3),
        (3, 157),
    ]
    stored_df = store.read()
    assert_same_table(
        stored_df,
        build_feature_table(aggregate_daily_qty(first.union(out_of_range_df))).select(
            stored_df.columns
        ),
    )


def test_refresh_writes_only_changed_rows_until_patches_are_compacted(
    spark, home, first
):
    store = FeatureStore(spark, home, max_patches=2)
    table = VersionedTable(spark, f"{home}/rows")
    store.refresh(first)
    base_paths = set(table.paths())
    all_lines_df = first
    for load_index, patch_rows in ((1, 42), (2, 84), (3, 42)):
        late_df = load(spark, load_index, (1, 70, load_index))
        store.refresh(late_df)
        all_lines_df = all_lines_df.union(late_df)
        stored_df = store.read()
        assert (table.read().count(), base_paths < set(table.paths())) == (
            300 + patch_rows,
            load_index < 3,
        )
        assert_same_table(
            stored_df,
            build_feature_table(aggregate_daily_qty(all_lines_df)).select(
                stored_df.columns
            ),
        )
