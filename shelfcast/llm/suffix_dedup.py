"""Remove repeated substrings from a corpus using a distributed suffix array.

Suffixes are range-partitioned by their leading bytes using sampled splitters. Each bucket is sorted
with multikey quicksort, and windows that could match in another bucket are compared across bucket
boundaries. The suffix array is sparse (see ``suffixes``) but still finds every repeat: hashes only
select which suffixes to sort, and matches are determined by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from shelfcast.execution import disable_broadcast, repartition_by_keys
from shelfcast.llm import suffixes
from shelfcast.llm.arrays import unpack_binary
from shelfcast.llm.census import map_with_corpus_counts
from shelfcast.llm.documents import select_texts_with_id, deduplicate_texts_by_id
from shelfcast.llm.ranges import MAX_RANGES, range_partition_id, sample_splitters
from shelfcast.llm.skew import with_group_totals
from shelfcast.llm.suffixes import WindowConfig
from shelfcast.sources.staging import scratch_tables, materialize

SUFFIXES_PER_BUCKET = 30_000

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def _search_suffix_buckets(
    suffixes_df: DataFrame, config: WindowConfig, bucket_suffixes: int
) -> DataFrame:
    """Range-partition the suffixes and find the matches in each bucket.

    The number of splitters is capped. Past that cap, each range is hash-partitioned into several
    buckets by the leading seed. Matching suffixes share that seed, so they stay together.
    """
    spark = suffixes_df.sparkSession
    rows_per_range = max(bucket_suffixes, suffixes_df.count() / MAX_RANGES)
    splitters = sample_splitters(
        suffixes_df.withColumn("weight", lit(1)), config.key_bytes, rows_per_range
    )
    broadcast_splitters = spark.sparkContext.broadcast(splitters)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        range_id = bucket["range"][0].as_py()
        boundaries = broadcast_splitters.value[max(range_id - 1, 0) : range_id + 1]
        return pa.concat_tables(
            suffixes.find_bucket_matches(bucket, boundaries, config)
        ).combine_chunks()

    seed_hash = xxhash64(substring("key", 1, config.seed))
    bucket_cols = {
        "range": range_partition_id(spark, splitters),
        "part": pmod(seed_hash, lit(math.ceil(rows_per_range / bucket_suffixes))),
    }
    buckets = repartition_by_keys(
        suffixes_df.withColumns(bucket_cols), *bucket_cols
    ).groupBy(*bucket_cols)
    return buckets.applyInArrow(search_bucket, suffixes.MATCHES_SCHEMA)


def repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return byte spans (``doc_id``, ``start``, ``stop``) covering exactly the repeated substrings.

    Spans may overlap. ``bucket_suffixes`` controls task size and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    config = WindowConfig(min_bytes)
    with scratch_tables(docs.sparkSession, "suffix-array") as stage:
        suffixes_df = map_with_corpus_counts(
            select_texts_with_id(docs),
            lambda texts: suffixes.find_anchors(
                *unpack_binary(texts), config
            ).seed_hash,
            lambda chunk, get_counts: suffixes.find_repeated_suffixes(
                chunk, get_counts, config
            ),
            suffixes.SUFFIXES_SCHEMA,
        )
        matches_df = stage(
            _search_suffix_buckets(stage(suffixes_df), config, bucket_suffixes)
        )
        boundary_df = matches_df.filter(col("window").isNotNull())
        cross_bucket_df = with_group_totals(
            boundary_df, ["window"], "doc_id", buckets=(F.sum, lit(1))
        )
        span_cols = ("doc_id", "start", "stop")
        in_bucket_df = matches_df.filter(col("window").isNull()).select(*span_cols)
        return materialize(
            in_bucket_df.union(
                cross_bucket_df.filter("buckets > 1").select(*span_cols)
            ),
            "repeated-spans",
        )


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return list(zip([*starts[:1], *starts[gaps + 1]], [*stops[gaps], *stops[-1:]]))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed_spans, cleaned_texts = [], []
        for text, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
            data, doc_spans = text.as_py(), []
            if starts.is_valid:
                doc_spans = _merge_spans(
                    starts.values.to_numpy(), stops.values.to_numpy()
                )
            offsets = [0, *(offset for span in doc_spans for offset in span), len(data)]
            cleaned_texts.append(
                b"".join(
                    data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
                )
            )
            removed_spans.append(doc_spans)
        yield (
            batch.select(["doc_id", "n_bytes"])
            .append_column("spans", pa.array(removed_spans, _SPANS_TYPE))
            .append_column("kept", pa.array(cleaned_texts, pa.binary()))
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the merged ``spans`` that were removed and the remaining bytes
    as ``kept``. That column is binary because a span boundary can fall inside a UTF-8 character.
    All occurrences are removed, including overlapping ones and repeats within one document. A
    match never crosses a document boundary.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
    ``doc_id`` (keeping the maximum text), and empty input returns no rows.
    """
    span_aggs = collect_list("start").alias("starts"), collect_list("stop").alias(
        "stops"
    )
    spans_df = (
        repeated_spans(docs, min_bytes, bucket_suffixes)
        .groupBy("doc_id")
        .agg(*span_aggs)
    )
    texts = deduplicate_texts_by_id(docs).withColumn("text", col("text").cast("binary"))
    texts = texts.withColumn("n_bytes", length("text").cast("long"))
    return texts.join(disable_broadcast(spans_df), "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
