"""Test that each accepted-sales micro-batch counts its orders once, regardless of its contents."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from shelfcast.operators import joins
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming import orders
from tests.support import rows_of

NOON = datetime(2024, 1, 1, 12)
DAY = date(2024, 1, 1)


def apply_batch(spark, job, batch_id, lines=(), statuses=()):
    """Apply lines ``(order_id, sku_id, qty)`` and statuses ``(order_id, status_id)``."""
    lines = [
        (order_id, NOON, sku_id, "a", 1.0, qty, NOON) for order_id, sku_id, qty in lines
    ]
    batch = job.prepare(
        spark.createDataFrame(lines, SCHEMAS["order_lines"]),
        spark.createDataFrame(
            [(*row, NOON) for row in statuses], SCHEMAS["order_statuses"]
        ),
    )
    job.apply(batch, batch_id)
    return rows_of(job.result())


@pytest.mark.parametrize(("repeats", "orders_sized"), [(0, 0), (1250, 5000)])
def test_computes_status_counts_once_and_key_counts_only_when_skewed(
    spark, home, monkeypatch, repeats, orders_sized
):
    def track_output_rows(module, name, column):
        counter = spark.sparkContext.accumulator(0)
        original = getattr(module, name)
        count_row = udf(
            lambda _: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            module, name, lambda *args: original(*args).filter(count_row(column))
        )
        return counter

    key_count_rows = track_output_rows(joins, "_key_counts", "count")
    status_count_rows = track_output_rows(orders, "status_counts", "records")
    lines = [(order_id, 7, 2) for order_id in [*range(5000), *[0] * repeats]]
    totals = apply_batch(
        spark, orders.AcceptedSales(spark, home), 0, lines, [(0, 1), (1, 1), (2, 1)]
    )
    assert totals == [(7, DAY, 3 + repeats, 6 + 2 * repeats)]
    assert (key_count_rows.value, status_count_rows.value) == (orders_sized, 3)


def test_handles_null_keys_duplicate_rows_and_empty_batches(spark, home):
    job = orders.AcceptedSales(spark, home)
    assert apply_batch(spark, job, 0) == []
    lines = [
        (1, 7, 2),
        (1, 7, 2),
        (1, None, 9),
        (2, 8, None),
        (3, 9, 5),
        (None, 7, 100),
    ]
    statuses = [(1, 1), (1, 1), (1, None), (2, 3), (None, 1), (4, 1)]
    totals = [(7, DAY, 6, 8), (8, DAY, 1, 0)]
    assert apply_batch(spark, job, 1, lines, statuses) == totals
    assert apply_batch(spark, job, 2, statuses=[(3, 2), (None, 1)]) == [
        *totals,
        (9, DAY, 1, 0),
    ]


def test_join_is_salted_with_precomputed_key_counts(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    ids = spark.range(30_000, numPartitions=32)
    facts = ids.selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS order_id"
    )
    key_counts, num_fact_rows = joins.compute_skew_stats(facts, "order_id")
    assert (rows_of(key_counts), num_fact_rows) == ([(0, 6000)], 30_000)
    joined = joins.salted_lookup_join(
        facts, ids.toDF("order_id"), "order_id", "left", (), key_counts
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3000
