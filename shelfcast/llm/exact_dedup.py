"""Exact deduplication: find candidates with quotient filters, then verify them byte for byte.

Each partition builds counting quotient filters of its documents, one per shard of the fingerprint
space. A shard's filters are merged in a single task, where even a million copies of a text take
only one entry per partition. Only documents whose fingerprint occurs more than once are compared
byte for byte, so a fingerprint collision costs time but never drops a distinct document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    conv,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from shelfcast.execution import disable_broadcast
from shelfcast.llm.arrays import run_starts
from shelfcast.llm.documents import select_texts_with_id, select_unique_docs
from shelfcast.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from shelfcast.llm.skew import salted_left_join, salt
from shelfcast.sources.staging import scratch_tables, materialize

SHARD_DOCUMENTS = 1 << 20

_WHITE_SPACE = " \t\n\v\f\r"


def _text_digest() -> Column:
    @arrow_udf("string")
    def sha256_without_space(texts: pa.Array) -> pa.Array:
        stripped = (
            text.as_py().translate(None, _WHITE_SPACE.encode()) for text in texts
        )
        return pa.array(
            [hashlib.sha256(text).hexdigest() for text in stripped], pa.string()
        )

    return sha256_without_space(col("text").cast("binary"))


def _iter_fingerprint_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Buffer a partition's fingerprints, flushing at ``SHARD_DOCUMENTS`` and at the end."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= SHARD_DOCUMENTS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(df: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return each ``fingerprint`` that appears in more than one row, with its ``occurrences``."""
    n_shards = max(
        df.count() // SHARD_DOCUMENTS, df.sparkSession.sparkContext.defaultParallelism
    )
    suffix_bits = max(fingerprint_bits - (2 * n_shards).bit_length(), 0)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _iter_fingerprint_shards(batches):
            shard_ids, suffixes = np.divmod(np.sort(fingerprints), 1 << suffix_bits)
            shard_starts = run_starts(shard_ids)
            filters = (
                QuotientFilter.of(values, np.ones_like(values), suffix_bits).to_row()
                for values in np.split(suffixes, shard_starts[1:])
            )
            yield pa.RecordBatch.from_pylist(list(filters)).append_column(
                "shard", pa.array(shard_ids[shard_starts])
            )

    def merge_filters(filters: pa.Table) -> pa.Table:
        filter_rows = (
            row for batch in filters.to_batches(1024) for row in batch.to_pylist()
        )
        merged = QuotientFilter.merged(
            map(QuotientFilter.from_row, filter_rows), suffix_bits
        )
        suffixes, counts = merged.entries()
        fingerprints = filters["shard"][0].as_py() << suffix_bits | suffixes
        return pa.table({"fingerprint": fingerprints, "occurrences": counts}).filter(
            counts > 1
        )

    filters = df.select("fingerprint").mapInArrow(
        build_filters, f"{FILTER_SCHEMA}, shard long"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, occurrences long"
    )


def _verify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Group candidates by their stripped text, keeping the row with the smallest (-length, id).

    To avoid skew, equal texts are first grouped within a salted partition, and only each
    partition's ``leader`` takes part in the final aggregation. The result is joined back on the
    leader's id, without shuffling the text again.
    """
    sort_key = struct((-col("length")).alias("brevity"), "doc_id")
    salted_window = Window.partitionBy("stripped", salt(candidates, "doc_id"))
    members = candidates.withColumns(
        {
            "leader": F.min(sort_key).over(salted_window)["doc_id"],
            "part_size": count("*").over(salted_window),
        }
    )
    groups = (
        members.filter("doc_id = leader")
        .groupBy("digest", "stripped")
        .agg(
            F.min(sort_key)["doc_id"].alias("keep_id"),
            F.sum("part_size").alias("group_size"),
            collect_list("leader").alias("leaders"),
        )
    )
    groups_by_leader = groups.withColumn("leader", explode("leaders"))
    return members.join(groups_by_leader, ["leader", "digest"]).select(
        "doc_id", "keep_id", "group_size", "digest"
    )


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 60) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are duplicates if they are identical after removing ASCII whitespace, and ``text_sha256``
    hashes that normalised form. Each group keeps the text with the most characters, breaking ties
    by smallest id. Lowering ``fingerprint_bits`` sends more texts to verification but does not
    change the result.

    Null, empty and blank texts are all equal, and long texts are not truncated. Rows with a null
    ``doc_id`` are dropped. Rows with the same id and equal texts count once, while different texts
    under the same id each get a row. An empty input gives an empty result.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprints have 1 to 60 bits")
    texts = select_texts_with_id(docs)
    leading_bits = conv(substring("digest", 1, 15), 16, 10).cast("long")
    fingerprint = shiftright(leading_bits, 60 - fingerprint_bits)
    with scratch_tables(docs.sparkSession, "exact-duplicates") as store:
        digests = store(texts.select("doc_id", _text_digest().alias("digest")))
        digests = digests.withColumn("fingerprint", fingerprint)
        duplicate_fingerprints = find_duplicate_fingerprints(digests, fingerprint_bits)
        with_counts = salted_left_join(
            digests, duplicate_fingerprints, "fingerprint", "doc_id"
        )
        candidate_ids = store(with_counts.filter("occurrences > 1").select("doc_id"))
        stripped = regexp_replace("text", f"[{_WHITE_SPACE}]+", "").alias("stripped")
        candidates = texts.join(disable_broadcast(candidate_ids), "doc_id", "left_semi")
        candidates = candidates.groupBy("doc_id", stripped).agg(
            F.max(length("text")).alias("length")
        )
        groups = _verify_duplicate_groups(
            store(candidates.withColumn("digest", sha2("stripped", 256)))
        )
        singletons = digests.join(candidate_ids, "doc_id", "left_anti")
        result = groups.union(
            singletons.select("doc_id", "doc_id", lit(1), "digest")
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (col("doc_id") == col("keep_id")).alias("kept"),
            col("digest").alias("text_sha256"),
        )
        return materialize(result, "duplicate-groups")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document kept by ``exact_duplicates``, preserving all columns."""
    return select_unique_docs(docs, exact_duplicates(docs).filter("kept"))
