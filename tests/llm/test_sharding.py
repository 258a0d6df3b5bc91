"""Tests for balanced range partitioning, shard assignment and shard file contents."""

import zlib

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, lpad, spark_partition_id, unhex

from shelfcast.llm.ranges import compute_balanced_ranges, sample_splitters
from shelfcast.llm.sharding import assign_shards, write_shards
from shelfcast.llm.skew import salted_left_join, with_group_totals
from tests.llm.support import documents, generate_text, texts_by_id, with_edge_case_rows
from tests.support import rows_of


def test_shards_are_balanced_with_heavily_duplicated_text(spark, home):
    rows = with_edge_case_rows(
        [generate_text(n, n % 40 + 5) for n in range(300)] * 2
        + [generate_text(0, 30)] * 300
    )
    texts = texts_by_id(rows)
    docs = documents(spark, rows)
    assignment = assign_shards(docs, 5)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert rows_of(assignment, "doc_id", "size", "text_crc32") == expected

    assignment_pdf = assignment.toPandas()
    shard_sizes = assignment_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == [0, 1, 2, 3, 4]
    assert (abs(shard_sizes / shard_sizes.mean() - 1) < 0.03).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard")["slot"]
    )
    assert (assignment_pdf.groupby("text_crc32")["shard"].nunique() > 1).sum() == 1
    assert rows_of(assign_shards(docs.repartition(7), 5)) == rows_of(assignment)

    write_shards(docs, assignment, home, file_rows=100)
    written_df = spark.read.parquet(home)
    assert dict(rows_of(written_df, "doc_id", "text")) == texts
    assignment_cols = ("doc_id", "shard", "slot")
    assert rows_of(written_df, *assignment_cols) == rows_of(
        assignment, *assignment_cols
    )


def test_oversized_ranges_from_sparse_sample_are_split(spark):
    key = unhex(lpad(F.hex("id"), 4, "0")).alias("key")
    df = spark.range(3000).select(key, (col("id") % 3 + 1).alias("weight"))
    ranges = compute_balanced_ranges(df, 2, range_weight=200, samples=0.5)
    assert len(ranges.splitters) > len(sample_splitters(df, 2, 200, samples=0.5))
    assert (ranges.weights.sum(), ranges.rows.sum()) == (6000, 3000)
    assert np.max(ranges.weights) <= 403


def test_handles_fewer_rows_than_shards(spark):
    assert rows_of(assign_shards(documents(spark, []), 8)) == []
    assert rows_of(assign_shards(documents(spark, [(7, None)]), 8)) == [(7, 1, 0, 4, 0)]


def test_hot_key_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(4000).withColumn("key", floor(col("id") / 4000))
    totals_df = with_group_totals(df, ["key"], "id", n=(F.sum, lit(1)))
    joined_df = salted_left_join(
        df, spark.createDataFrame([(0, 4000)], ["key", "n"]), "key", "id"
    )
    for result_df in (totals_df, joined_df):
        partition_counts = (
            result_df.groupBy(spark_partition_id(), "n").count().collect()
        )
        assert {row.n for row in partition_counts} == {4000}
        assert max(row["count"] for row in partition_counts) < 1400
