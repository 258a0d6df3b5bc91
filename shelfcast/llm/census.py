"""Count hashed keys across a corpus and join the counts back to the texts that contain them.

A corpus has about as many shingles as words, so one row per shingle would shuffle several times
its size. Instead, texts are hash-partitioned into chunks. Each chunk pre-aggregates its keys and
emits one packed row per bucket. Each bucket sums the counts and returns only the keys that occur
more than once. Even a key that is in every document adds only one entry per chunk to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from shelfcast.llm.arrays import pack_binary, run_starts, unpack_binary

CountLookup = Callable[[np.ndarray], np.ndarray]

MIN_CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 128 << 20
_ROW_BYTES = 64
_KEY_COUNTS_SCHEMA = "chunk long, bucket long, keys binary, counts binary"


def _chunk_count(texts: DataFrame) -> int:
    """Return the number of chunks to partition the corpus into.

    Chunk size grows with the square root of the corpus size, which keeps packed rows at a hundred
    keys or more.
    """
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    chunk_bytes = min(
        max(math.isqrt(total_bytes * 1024), MIN_CHUNK_BYTES), MAX_CHUNK_BYTES
    )
    return max(
        math.ceil(total_bytes / chunk_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _deduplicate_by_id(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "descending")])
    return chunk.take(run_starts(chunk["doc_id"].to_numpy()))


def _build_key_counts_table(
    chunks, buckets, keys: np.ndarray, counts: np.ndarray, offsets
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.uint32).max)
    table = pa.table(
        {
            "chunk": chunks,
            "bucket": buckets,
            "keys": pack_binary(keys.astype(np.uint32), offsets),
            "counts": pack_binary(counts.astype(np.uint32), offsets),
        }
    )
    return table.filter(np.diff(offsets) > 0)


def _aggregate_repeated_keys(partial_counts: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(partial_counts["keys"], np.uint32)
    counts, _ = unpack_binary(partial_counts["counts"], np.uint32)
    key_codes, _ = pd.factorize(keys)
    totals = np.bincount(key_codes, counts)[key_codes]
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    return _build_key_counts_table(
        partial_counts["chunk"],
        partial_counts["bucket"],
        keys[repeated],
        totals[repeated],
        offsets,
    )


def map_with_corpus_counts(
    texts: DataFrame,
    key_fn: Callable[[pa.ChunkedArray], np.ndarray],
    map_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn(chunk, count_lookup)`` to chunks of ``doc_id`` and ``text``, sorted by id.

    ``key_fn`` extracts unsigned 64-bit keys from an array of texts, and ``count_lookup`` returns
    each key's count across the whole corpus. Keys are truncated to 32 bits within their bucket, so
    a few collide and share a count. A count is never too low, and is the same in every chunk. Rows
    are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
    """
    n_chunks = _chunk_count(texts)

    def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
        return (((keys >> 32) % n_chunks) << 32 | keys & 0xFFFFFFFF).view(np.int64)

    def count_chunk_keys(chunk: pa.Table) -> pa.Table:
        keys = np.sort(to_bucketed_keys(key_fn(_deduplicate_by_id(chunk)["text"])))
        key_starts = run_starts(keys)
        counts = np.diff(key_starts, append=len(keys))
        keys = keys[key_starts]
        bucket_starts = run_starts(keys >> 32)
        chunk_ids = np.full(len(bucket_starts), chunk["chunk"][0].as_py())
        return _build_key_counts_table(
            chunk_ids,
            keys[bucket_starts] >> 32,
            keys,
            counts,
            np.append(bucket_starts, len(keys)),
        )

    def map_chunk(chunk: pa.Table, key_counts: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(key_counts["keys"], np.uint32)
        buckets = np.repeat(key_counts["bucket"].to_numpy(), np.diff(offsets))
        repeated_keys = pd.Index(buckets << 32 | keys)
        counts_with_default = np.append(
            unpack_binary(key_counts["counts"], np.uint32)[0], 1
        )
        return map_fn(
            _deduplicate_by_id(chunk),
            lambda query_keys: counts_with_default[
                repeated_keys.get_indexer(to_bucketed_keys(query_keys))
            ],
        )

    def group_by_chunk():
        chunked = texts.withColumn("chunk", pmod(xxhash64("doc_id"), lit(n_chunks)))
        return chunked.toDF(*chunked.columns).groupBy("chunk")

    partial_counts = group_by_chunk().applyInArrow(count_chunk_keys, _KEY_COUNTS_SCHEMA)
    corpus_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_repeated_keys, _KEY_COUNTS_SCHEMA
    )
    return (
        group_by_chunk()
        .cogroup(corpus_counts.groupBy("chunk"))
        .applyInArrow(map_chunk, schema)
    )
