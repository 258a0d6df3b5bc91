"""Task-local sparse suffix array: suffix selection, sorting and repeat detection.

A *window* is any substring of ``length`` bytes, and a *seed* is a shorter substring of fixed size.
A window's *anchor* is the start of its minimizer, the seed with the smallest hash. Identical
windows have their anchors at the same offset, so only suffixes that start at anchors need sorting.
Each such suffix *owns* the windows anchored at it and stores the preceding bytes that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm import arrays
from shelfcast.llm.census import CountLookup

SUFFIXES_SCHEMA = (
    "doc_id long, position long, nearest long, farthest long, key binary, before binary"
)
MATCHES_SCHEMA = "doc_id long, start long, stop long, window binary"

_CHUNK_SIZE = 1 << 16
_SEED_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WindowConfig:
    """Window, seed and key sizes derived from the minimum repeat length."""

    length: int

    @property
    def seed(self) -> int:
        """Seed length: long enough not to match on common phrases, short enough for sparse anchors."""
        return (self.length + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.seed

    @property
    def key_bytes(self) -> int:
        """Key size: the suffix's leading bytes plus a position hash, so ties can be partitioned."""
        return self.length + 8


class Anchors(NamedTuple):
    """Anchors in concatenated texts.

    Each anchor owns the windows that start ``nearest`` to ``farthest`` bytes before it.
    """

    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    seed_hash: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _SEED_MULTIPLIER
    return (mixed ^ (mixed >> 15)) + second


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, config: WindowConfig
) -> Anchors:
    """Find the anchors of all windows that lie within one text. The leftmost seed wins ties."""
    results = [Anchors(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(data) - config.length + 1, _CHUNK_SIZE):
        chunk = data[base : base + _CHUNK_SIZE + config.length - 1]
        seed_hashes = _sliding_reduce(
            chunk.astype(np.uint32), config.seed, _combine_hashes
        )
        sort_keys = seed_hashes.astype(np.int64) << 31 | np.arange(len(seed_hashes))
        minimizers = (
            _sliding_reduce(sort_keys, config.reach + 1, np.minimum) & 0x7FFFFFFF
        )
        low, high = np.searchsorted(offsets, [base + 1, base + len(chunk)])
        for boundary in (offsets[low:high] - base).tolist():
            minimizers[max(boundary - config.length + 1, 0) : boundary] = -1
        first_window = arrays.run_starts(minimizers)
        last_window = np.append(first_window[1:], len(minimizers)) - 1
        within_text = minimizers[first_window] >= 0
        first_window = first_window[within_text]
        last_window = last_window[within_text]
        positions = minimizers[first_window]
        hashes = arrays.hash_spans(
            chunk, positions, np.full(len(positions), config.seed)
        )
        results.append(
            Anchors(
                base + positions,
                positions - last_window,
                positions - first_window,
                hashes,
            )
        )
    return Anchors(*map(np.concatenate, zip(*results)))


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return arrays.pack_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def find_repeated_suffixes(
    chunk: pa.Table, get_counts: CountLookup, config: WindowConfig
) -> pa.Table:
    """Return ``SUFFIXES_SCHEMA`` rows for the anchors whose seed occurs more than once.

    Other anchors cannot own a repeated window. ``before`` holds the bytes preceding the anchor in
    reverse order. Bytes outside the owned windows are zeroed.
    """
    data, offsets = arrays.unpack_binary(chunk["text"])
    anchors = find_anchors(data, offsets, config)
    is_repeated = get_counts(anchors.seed_hash) > 1
    anchor_offsets, nearest, farthest, _ = (values[is_repeated] for values in anchors)
    length, reach = config.length, config.reach
    context = sliding_window_view(np.pad(data, (reach, length)), reach + length)[
        anchor_offsets
    ]
    after = context[:, reach:] * (np.arange(length) < length - nearest[:, None])
    before = context[:, :reach][:, ::-1] * (np.arange(reach) < farthest[:, None])
    doc_indices = np.searchsorted(offsets, anchor_offsets, "right") - 1
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
    positions = anchor_offsets - offsets[doc_indices]
    position_hashes = arrays.mix64(
        doc_ids.astype(np.uint64) * arrays.GOLDEN_RATIO_64 + positions.astype(np.uint64)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "position": positions,
            "nearest": nearest,
            "farthest": farthest,
            "key": _rows_as_binary(
                np.hstack([after, position_hashes.view(np.uint8).reshape(-1, 8)])
            ),
            "before": _rows_as_binary(before),
        }
    )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return indices that sort a byte matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways on the pivot's eight bytes at the current depth, and only
    the equal partition advances to the next eight bytes. Each step is vectorized over all
    partitions.
    """
    padded = np.pad(strings, ((0, 0), (0, 8 - strings.shape[1] % 8)))
    digits = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(strings)], [0]])
    while (unsorted := (sizes > 1) & (depths < digits.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(starts)), sizes)
        rows = order[starts[partition_ids] + arrays.segment_positions(sizes)]
        pivots = digits[order[starts + rng.integers(sizes)], depths][partition_ids]
        keys = digits[rows, depths[partition_ids]]
        subpartitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.bincount(partition_ids[mask], minlength=len(starts))
            order[starts[partition_ids[mask]] + arrays.segment_positions(counts)] = (
                rows[mask]
            )
            subpartitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*subpartitions))
    return order


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.pad(left != right, ((0, 0), (0, 1)), constant_values=True).argmax(axis=1)


class _SortedStrings:
    """Lexicographic ranks and the longest common prefix (LCP) array for a set of strings."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings)
        self._ranks = np.empty_like(order)
        self._ranks[order] = np.arange(len(order))
        sorted_strings = strings[order]
        self._shared = np.append(
            0, _common_prefix_length(sorted_strings[1:], sorted_strings[:-1])
        )

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids that group ``rows`` by their first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._ranks[rows]]


def _build_matches_table(
    doc_ids, starts, stops, window_bytes: np.ndarray | None = None
) -> pa.Table:
    window = (
        pa.nulls(len(starts), pa.binary())
        if window_bytes is None
        else _rows_as_binary(window_bytes)
    )
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "stop": stops, "window": window}
    )


def find_bucket_matches(
    bucket: pa.Table, boundaries: np.ndarray, config: WindowConfig
) -> Iterator[pa.Table]:
    """Yield ``MATCHES_SCHEMA`` rows for a bucket of suffixes between the splitters ``boundaries``.

    Rows with a null ``window`` are spans of windows repeated within the bucket. The other rows
    hold windows that may have a duplicate in another bucket, deduplicated by content. That is only
    possible if the window's bytes from the anchor onward are a prefix of a splitter.
    """
    length, num_rows = config.length, len(bucket)
    doc_ids, positions, nearest, farthest = (
        bucket[name].to_numpy()
        for name in ("doc_id", "position", "nearest", "farthest")
    )
    after = arrays.unpack_binary(bucket["key"])[0].reshape(num_rows, config.key_bytes)[
        :, :length
    ]
    before = arrays.unpack_binary(bucket["before"])[0].reshape(num_rows, config.reach)
    sorted_after = _SortedStrings(after)
    sorted_before = _SortedStrings(before)
    boundary_lcp = np.zeros(num_rows, np.int64)
    for boundary in boundaries.view(np.uint8).reshape(-1, config.key_bytes):
        boundary_lcp = np.maximum(
            boundary_lcp, _common_prefix_length(after, boundary[:length])
        )

    min_starts, max_starts = np.full((2, num_rows), -1)
    for offset in range(config.reach + 1):
        owners = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        window_keys = sorted_after.classes(
            owners, length - offset
        ) << 32 | sorted_before.classes(owners, offset)
        window_ids, _ = pd.factorize(window_keys)
        duplicates = owners[np.bincount(window_ids)[window_ids] > 1]
        min_starts[duplicates] = positions[duplicates] - offset
        max_starts[duplicates] = np.maximum(
            max_starts[duplicates], min_starts[duplicates]
        )
        on_boundary = boundary_lcp[owners] >= length - offset
        if on_boundary.any():
            rows = owners[on_boundary][
                np.unique(window_ids[on_boundary], return_index=True)[1]
            ]
            window_bytes = np.hstack(
                [before[rows, :offset][:, ::-1], after[rows, : length - offset]]
            )
            starts = positions[rows] - offset
            yield _build_matches_table(
                doc_ids[rows], starts, starts + length, window_bytes
            )
    has_match = max_starts >= 0
    yield _build_matches_table(
        doc_ids[has_match], min_starts[has_match], max_starts[has_match] + length
    )
