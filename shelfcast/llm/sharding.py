"""Assign documents to shards of nearly equal byte size, in a deterministic shuffled order.

Documents are ordered by a hash of their text and range-partitioned with splitters from a
size-weighted sample; oversized ranges are subdivided. One task then ranks each range, and the
exact range sizes are used to correct the sampled boundaries so that the shards are balanced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    crc32,
    floor,
    least,
    lit,
    lpad,
    octet_length,
    unhex,
    when,
    xxhash64,
)

from shelfcast.execution import disable_broadcast
from shelfcast.llm.documents import select_texts_with_id
from shelfcast.llm.ranges import MAX_RANGES, compute_balanced_ranges, with_range_offsets
from shelfcast.llm.skew import with_group_totals
from shelfcast.sources.staging import scratch_tables, materialize

RANGE_BYTES = 256 << 20
MAX_SHARDS = 1 << 20

_KEY_BYTES = 16


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return select_texts_with_id(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64(lit(seed), "text").alias("text_hash"),
    )


def _binary_sort_key(*columns: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(column), 16, "0") for column in columns)))


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, max_group_share: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each document.

    ``size`` is the text's UTF-8 length in bytes plus 1, and slots are consecutive within a shard.
    Identical texts get adjacent slots in one shard, unless their total size exceeds
    ``max_group_share`` of a shard, in which case they may be split across shards in id order. A
    shard's size deviates from the mean by at most that share or the largest document. The result
    depends only on the rows and ``seed``, not on the partitioning or the sample.

    Null texts are treated as empty. A text larger than a shard is not split, so some shards may be
    empty. Rows with a null ``doc_id`` are dropped, rows are deduplicated by id and text, and empty
    input returns no rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"use 1 to {MAX_SHARDS} shards")
    with scratch_tables(docs.sparkSession, "sharding") as stage:
        sizes_df = stage(_compute_document_sizes(docs, seed).distinct())
        total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
        totals_df = with_group_totals(
            sizes_df, ["text_hash"], "doc_id", together=(F.sum, "size")
        )
        is_oversized = col("together") > max_group_share * total_bytes / num_shards
        sortable_id = col("doc_id").bitwiseXOR(-(1 << 63))
        key = _binary_sort_key(
            col("text_hash"), when(is_oversized, sortable_id).otherwise(0)
        )
        keyed_df = stage(totals_df.withColumns({"key": key, "weight": col("size")}))

        num_ranges = max(math.ceil(total_bytes / RANGE_BYTES), 8 * num_shards)
        ranges = compute_balanced_ranges(
            keyed_df, _KEY_BYTES, total_bytes / min(num_ranges, MAX_RANGES)
        )
        range_window = Window.partitionBy("range").orderBy("key")
        midpoint = (
            col("weight_before")
            + F.sum("size").over(range_window)
            - F.sum("size").over(range_window.rangeBetween(0, 0)) / 2
        )
        row_number = F.row_number().over(
            range_window.orderBy("key", "doc_id", "text_crc32")
        )
        ranked_df = stage(
            with_range_offsets(keyed_df, ranges).select(
                *("doc_id", "size", "text_crc32"),
                least(
                    floor(midpoint * num_shards / total_bytes), lit(num_shards - 1)
                ).alias("shard"),
                (col("rows_before") + row_number).alias("rank"),
            )
        )
        min_ranks_df = broadcast(
            ranked_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
        )
        assignment_df = ranked_df.join(min_ranks_df, "shard").select(
            *("doc_id", "size", "text_crc32"),
            col("shard").cast("int"),
            (col("rank") - col("first_rank")).alias("slot"),
        )
        return materialize(assignment_df, "shards")


def write_shards(
    docs: DataFrame, assignment_df: DataFrame, output_path: str, file_rows: int = 50_000
) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as Parquet, partitioned as ``shard=N/part=M``.

    ``output_path`` must be a new directory. Part M holds the slots starting at ``M * file_rows``,
    in order, so no single task has to write all of a large shard.
    """
    texts = select_texts_with_id(docs).withColumn("text_crc32", crc32("text"))
    df = texts.join(disable_broadcast(assignment_df), ["doc_id", "text_crc32"])
    df = df.select("doc_id", "text", "shard", "slot")
    df = df.withColumn("part", floor(col("slot") / file_rows)).repartition(
        "shard", "part"
    )
    df = df.dropDuplicates(["shard", "part", "slot"])
    df.sortWithinPartitions("shard", "part", "slot").write.parquet(
        output_path, partitionBy=["shard", "part"]
    )
