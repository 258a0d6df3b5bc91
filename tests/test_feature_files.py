"""Test that the sales and features files are compressed and round-trip without data loss."""

import gzip
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from shelfcast.operators.features import build_feature_table
from shelfcast.operators.models import fit_quantile_models
from shelfcast.operators.sales import daily_totals
from shelfcast.plans import feature_files
from shelfcast.queries.models import fixed_date_forecast_job
from shelfcast.sources.tables import SCHEMAS
from tests.support import assert_same_table, physical_plan


@pytest.fixture(scope="module")
def lines(spark):
    timestamps = (datetime(2022, 1, 1) + timedelta(5 * n) for n in range(40))
    rows = [
        (n, ts, 1, 'kettle, 2" wide', 12.99, 1 + n % 3, ts)
        for n, ts in enumerate(timestamps)
    ]
    return spark.createDataFrame(rows, SCHEMAS["order_lines"])


def assert_compressed_csv_files(directory):
    compressed = [file.read_bytes() for file in Path(directory).rglob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert all(text.startswith(b"day,sku_id,sku,price,qty") for text in decompressed)
    assert 0 < sum(map(len, compressed)) < sum(map(len, decompressed)) / 5


def test_sales_and_features_round_trip_as_compressed_csv(spark, lines, home):
    sales_path = feature_files.write_sales_file(lines, f"{home}/sales")
    features_path = feature_files.write_features_file(
        spark, sales_path, f"{home}/features"
    )
    assert_compressed_csv_files(home)
    expected_df = build_feature_table(daily_totals(lines))
    assert_same_table(
        feature_files.read_features_file(spark, features_path), expected_df
    )


def test_fixed_date_forecast_reads_compressed_features_file(spark, lines, home):
    lines.write.parquet(f"{home}/order_lines.parquet")
    forecasts_df = fixed_date_forecast_job(spark, home)
    assert {Path(name).suffix for name in forecasts_df.inputFiles()} == {".gz"}
    assert [row.fit_rows for row in forecasts_df.collect()] == [131] * 45


def test_training_rows_are_packed_before_shuffle(spark, lines, home):
    lines.write.parquet(f"{home}/order_lines.parquet")
    plan = physical_plan(fixed_date_forecast_job(spark, home))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert any("matrix#" in columns for columns in shuffle_inputs)
    assert not any("next_7d#" in columns for columns in shuffle_inputs)


def test_packing_preserves_weights_when_products_span_partitions(lines):
    sparse_df = lines.filter("order_id % 3 = 0").withColumn(
        "sku_id", lines.sku_id + 2**60
    )
    unpriced_df = lines.withColumn("sku_id", -lines.sku_id).drop("price")
    orders_df = lines.union(sparse_df).unionByName(
        unpriced_df, allowMissingColumns=True
    )
    features_df = build_feature_table(daily_totals(orders_df)).repartition(5, "day")
    expected = sorted(fit_quantile_models(features_df).collect())
    assert len(expected) == 18
    assert sorted(fit_quantile_models(features_df, pack=True).collect()) == expected
