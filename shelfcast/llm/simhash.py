"""Sliding-window SimHash fingerprints and Hamming distance search using built-in Spark functions.

A fingerprint bit is set if it is set in the hashes of most words in the window (Charikar, 2002).
Short words are hashed together with the following word, because stop words would otherwise make
all fingerprints similar. A window therefore needs one more word after its end.

The 60 bit counts are packed into ten longs (lanes) of six 10-bit counters, so one addition updates
six counts. The counts for a window of any length are the difference of two prefix sums.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    explode,
    get,
    lead,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from shelfcast.execution import disable_broadcast

BITS = 60
MAX_WINDOW_WORDS = 1000

# Each index row is two longs, so this limit keeps the broadcast hash table to about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000

_SHORT_WORD_BYTES = 4
_COUNTER_BITS = 10
_LANES = [f"lane{i}" for i in range(_COUNTER_BITS)]
_ONES = sum(1 << bit for bit in range(0, BITS, _COUNTER_BITS))

# Prefix sums restart in overlapping chunks so the highest counter cannot overflow into the sign bit.
_PIECE_WORDS = 4096


def word_hash(position: Column) -> Column:
    """Hash the word at ``position`` in ``words``, combining a short word with the next one."""
    word = get("words", position)
    next_word = get("words", position + 1)
    return xxhash64(word, when(octet_length(word) <= _SHORT_WORD_BYTES, next_word))


def _compute_prefix_sums(
    texts: DataFrame, keys: Sequence[str], step: int, overlap: int
) -> DataFrame:
    """Compute cumulative bit counts ``before`` and ``after`` each ``step``-word run in a chunk."""
    stride = _PIECE_WORDS // step * step

    def explode_starts(interval: int) -> Column:
        max_start = when(size("words") > step, size("words") - step - 1)
        return explode(sequence(lit(0), max_start, lit(interval)))

    chunks_df = texts.withColumn("base", explode_starts(stride))
    chunks_df = chunks_df.withColumn(
        "words", F.slice("words", col("base") + 1, stride + overlap)
    )
    hashes = {f"hash{n}": word_hash(col("first") + n) for n in range(step)}
    runs_df = chunks_df.withColumn("first", explode_starts(step)).withColumns(hashes)
    cumulative_window = Window.partitionBy(*keys, "base").orderBy("first")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = {
        lane: reduce(
            add, (shiftright(name, shift).bitwiseAND(_ONES) for name in hashes)
        )
        for shift, lane in enumerate(_LANES)
    }
    totals = {f"{lane}_total": F.sum(lane).over(cumulative_window) for lane in _LANES}
    return (
        runs_df.withColumns(counts)
        .withColumns(totals)
        .select(
            *keys,
            "base",
            "first",
            (col("first") < stride).alias("owned"),
            struct(*((col(f"{n}_total") - col(n)).alias(n) for n in _LANES)).alias(
                "before"
            ),
            struct(*(col(f"{n}_total").alias(n) for n in _LANES)).alias("after"),
        )
    )


def _majority_bits(before: Column, after: Column, num_words: Column) -> Column:
    """Bias each counter so that its high bit indicates a majority, then pack those bits."""
    high_bit = _COUNTER_BITS - 1
    bias = ((1 << high_bit) - 1 - shiftright(num_words, 1)).cast("long") * _ONES
    bits = (
        shiftright(after[n] - before[n] + bias, high_bit).bitwiseAND(_ONES)
        for n in _LANES
    )
    return reduce(Column.bitwiseOR, (shiftleft(lane, n) for n, lane in enumerate(bits)))


def window_fingerprints(
    texts: DataFrame, step: int, lengths: Sequence[int]
) -> DataFrame:
    """Explode ``words`` into one row per window, with ``start``, ``length`` and ``fingerprint``.

    A window starts every ``step`` words for each of the ``lengths`` that fits. Lengths must be
    multiples of ``step``, and the other columns must uniquely identify a row. Partition ``texts``
    by one of those columns to avoid shuffling the windows.
    """
    if any(length % step or not 0 < length <= MAX_WINDOW_WORDS for length in lengths):
        raise ValueError(
            f"lengths must be multiples of the step, up to {MAX_WINDOW_WORDS}"
        )
    keys = [name for name in texts.columns if name != "words"]
    chunk_window = Window.partitionBy(*keys, "base").orderBy("first")
    end_sums = {
        f"end{n}": lead("after", n // step - 1).over(chunk_window) for n in lengths
    }
    sums_df = (
        _compute_prefix_sums(texts, keys, step, max(lengths))
        .withColumns(end_sums)
        .filter("owned")
    )
    stack_args = itertools.chain(*((lit(n), col(f"end{n}")) for n in lengths))
    windows_df = sums_df.select(
        *keys,
        (col("base") + col("first")).alias("start"),
        "before",
        stack(lit(len(lengths)), *stack_args).alias("length", "end"),
    )
    fingerprint = _majority_bits(col("before"), col("end"), col("length")).alias(
        "fingerprint"
    )
    return windows_df.filter(col("end").isNotNull()).select(
        *keys, "start", "length", fingerprint
    )


def _block_keys(fingerprint: Column, num_blocks: int) -> list[Column]:
    """Build one join key per bit block from the window length, block index and block bits."""
    boundaries = [BITS * i // num_blocks for i in range(num_blocks + 1)]
    return [
        shiftleft(col("length").cast("long") * num_blocks + i, 32).bitwiseOR(
            shiftright(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        )
        for i, (low, high) in enumerate(itertools.pairwise(boundaries))
    ]


def join_within_hamming_radius(
    windows_df: DataFrame, reference_df: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Join windows to reference fingerprints of the same window length within ``radius`` bits.

    Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints within the radius
    differ by at most ``radius // num_blocks`` bits in at least one block. The index holds every
    such variant of each reference block, so there are no false negatives.

    The matched fingerprint is returned as ``near``, and a pair appears once per matching block.
    Falls back to a shuffle join if the index is too large to broadcast.
    """
    if not 2 <= num_blocks <= BITS or radius < 0:
        raise ValueError(f"use 2 to {BITS} blocks and a radius of 0 or more")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // num_blocks + 1)
        for bits in itertools.combinations(range(-(-BITS // num_blocks)), num_flips)
    ]
    reference_df = reference_df.select(
        "length", col("fingerprint").alias("near")
    ).distinct()
    index_df = (
        reference_df.select(
            "near", explode(array(*_block_keys(col("near"), num_blocks))).alias("key")
        )
        .withColumn("flip", explode(lit(flip_masks)))
        .select(col("key").bitwiseXOR(col("flip")).alias("key"), "near")
    )
    can_broadcast = (
        reference_df.count() * num_blocks * len(flip_masks) <= MAX_BROADCAST_ROWS
    )
    join_keys = explode(array(*_block_keys(col("fingerprint"), num_blocks)))
    candidates_df = windows_df.withColumn("key", join_keys).join(
        broadcast(index_df) if can_broadcast else disable_broadcast(index_df), "key"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("near")))
    return candidates_df.filter(distance <= radius).drop("key")
