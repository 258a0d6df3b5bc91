"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Only documents longer than the maximum sequence length are split. The pieces are hash-partitioned
into pools of bounded size, and each pool is packed independently, longest piece first. Each pool
wastes at most about one sequence compared with global packing, and planning shuffles only token
counts.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    inline_outer,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfcast.execution import disable_broadcast, repartition_by_keys
from shelfcast.llm.documents import select_texts_with_id, limit_arrow_batch_size
from shelfcast.llm.tokenizer import SLICE_BYTES, Tokenizer
from shelfcast.sources.staging import materialize

# Training cost by sequence length, in tokens: fixed overhead + linear term + quadratic attention.
# Length 2,048 is cheapest per token, so longer sequences are opened only for long pieces.
DEFAULT_COSTS = {n: 256 + n + n * n / 16_384 for n in (512, 1024, 2048, 4096, 8192)}

POOL_PIECES = 4096

_PLACEMENTS_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, capacity long, offset long"


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in order and return each piece's bin and offset, and each bin's final capacity.

    Each piece goes to the open bin, of any size, with the least free space that fits it. If none
    fits, a new bin is opened at the size with the lowest cost per token, counting only the tokens
    left to pack. Finally, every bin is downsized to the cheapest size that holds its contents.
    """
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect.bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            candidate_sizes = (size for size in sorted(costs) if size >= length)
            free_space = min(
                candidate_sizes, key=lambda n: costs[n] / min(n, remaining_tokens)
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((n for n in sorted(costs) if n >= load), key=costs.get) for load in loads
    ]
    return bins, offsets, capacities


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Build the ``plan_packing`` result from one row of ``doc_id`` and ``n_tokens`` per document."""
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("sequence lengths and their costs must be positive")
    costs, max_length, doc_tokens = (
        dict(costs),
        max(costs),
        col("n_tokens").cast("long"),
    )
    starts = explode(sequence(lit(0).cast("long"), doc_tokens - 1, lit(max_length)))
    pieces = lengths.filter(doc_tokens > 0).select(
        "doc_id", "n_tokens", starts.alias("token_start")
    )
    piece_length = least(doc_tokens - col("token_start"), lit(max_length)).alias(
        "n_tokens"
    )
    num_pools = max(math.ceil(pieces.count() / pool_pieces), 1)
    pool_id = pmod(xxhash64("doc_id", "token_start"), lit(num_pools)).alias("pool")

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        bins, offsets, capacities = map(
            np.array, pack_best_fit(rows["n_tokens"].to_pylist(), costs)
        )
        columns = {name: rows[name] for name in ("doc_id", "token_start", "n_tokens")}
        columns["sequence_id"] = bins * num_pools + rows["pool"].to_numpy()
        return pa.table(columns | {"capacity": capacities[bins], "offset": offsets})

    pieces = pieces.select(
        col("doc_id").cast("long"), "token_start", piece_length, pool_id
    )
    placements = (
        repartition_by_keys(pieces, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)
    )
    empty_docs = lengths.filter(zeroifnull(doc_tokens) <= 0)
    empty_docs = empty_docs.select(
        "doc_id", lit(0).alias("token_start"), lit(0).alias("n_tokens")
    )
    return placements.unionByName(empty_docs, allowMissingColumns=True)


def _apply_tokenizer(
    spark: SparkSession, vocabulary: dict[bytes, int], method, return_type: str
) -> Column:
    """Apply a ``Tokenizer`` method to the ``text`` column as an Arrow UDF."""
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf(return_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer(broadcast_vocabulary.value)
        for texts in batches:
            yield method(tokenizer, texts)

    return tokenize("text")


def _compute_per_document(docs: DataFrame, value: Column, name: str) -> DataFrame:
    """Compute ``value`` before any shuffle, then deduplicate ids by keeping the highest text hash."""
    rows = select_texts_with_id(docs).withColumns(
        {name: value, "hash": xxhash64("text")}
    )
    return rows.groupBy("doc_id").agg(max_by(name, "hash").alias(name))


def plan_packing(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign every document's tokens to sequences, given the ``costs`` of each sequence length.

    Returns one row per piece: ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, are
    placed at ``offset`` in ``sequence_id``, whose length is ``capacity``. Pieces of equal length
    are placed in id order.

    A null or empty text yields one row with zero tokens and a null sequence. Texts longer than the
    maximum sequence length are split into several pieces. Rows with a null ``doc_id`` are dropped,
    duplicate ids are deduplicated, and empty input returns no rows.
    """
    token_count = _apply_tokenizer(
        docs.sparkSession, vocabulary, Tokenizer.count, "long"
    )
    with limit_arrow_batch_size(docs, SLICE_BYTES):
        lengths = materialize(
            _compute_per_document(docs, token_count, "n_tokens"), "token-counts"
        )
    return pack_lengths(lengths, costs, pool_pieces)


def build_sequences(
    docs: DataFrame, plan: DataFrame, vocabulary: dict[bytes, int]
) -> DataFrame:
    """Apply a ``plan_packing`` result and return one row per sequence with unpadded ``token_ids``.

    ``doc_ids``, ``token_starts`` and ``offsets`` describe its pieces in order, for attention masks.
    """
    token_ids = _apply_tokenizer(
        docs.sparkSession, vocabulary, Tokenizer.encode, "array<int>"
    )
    placement = struct("sequence_id", "capacity", "offset", "token_start", "n_tokens")
    placements = (
        plan.filter("n_tokens > 0")
        .groupBy("doc_id")
        .agg(collect_list(placement).alias("places"))
    )
    texts = _compute_per_document(docs, col("text"), "text")
    encoded = texts.join(disable_broadcast(placements), "doc_id").withColumn(
        "ids", token_ids
    )
    pieces = encoded.select("doc_id", "ids", inline_outer("places"))
    piece_token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    piece = struct(
        "offset", "doc_id", "token_start", piece_token_ids.alias("ids")
    ).alias("piece")
    sequences = repartition_by_keys(
        pieces.select("sequence_id", "capacity", piece), "sequence_id"
    )
    sequences = sequences.groupBy("sequence_id", "capacity")
    return sequences.agg(sort_array(collect_list("piece")).alias("pieces")).select(
        "sequence_id",
        "capacity",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.token_start").alias("token_starts"),
        col("pieces.offset").alias("offsets"),
        flatten("pieces.ids").alias("token_ids"),
    )
