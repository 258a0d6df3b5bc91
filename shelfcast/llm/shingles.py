"""Shingling, prefix filtering and a task-local similarity join between blocks of shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays
from shelfcast.llm.census import CountLookup

PROFILES = (
    "doc_id long, n_shingles long, n_shared long, class_key binary, group_key binary, "
    "anchor long, prefix array<long>, shared binary"
)
_SEARCH_FIELDS = pa.schema(
    {
        "class_key": pa.binary(),
        "group_key": pa.binary(),
        "anchor": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)
LINKS = "class_id long, root long, n_links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``threshold``) for a match."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts arrays or Spark columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def suffix_length(self, size):
        """Return the largest overlap that is too small for a set of ``size`` to match any other."""
        return (size * self.threshold.numerator - 1) // self.threshold.denominator


def shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    for batch in arrays.iter_text_slices(texts):
        data, offsets = arrays.unpack_padded(pc.ascii_lower(batch))
        starts, lengths = arrays.word_spans(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        word_counts = np.diff(np.searchsorted(starts, offsets))
        padded_offsets = arrays.lengths_to_offsets(word_counts + shingle_words)
        padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
        positions = np.repeat(
            padded_offsets[:-1], word_counts
        ) + arrays.segment_positions(word_counts)
        padded_hashes[positions] = arrays.hash_spans(data, starts, lengths)
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(shingle_words):
            shingles = (
                shingles * arrays.GOLDEN_RATIO_64 + padded_hashes[i : i + len(shingles)]
            )
        shingles = arrays.mix64(shingles)
        for start, count in zip(padded_offsets.tolist(), word_counts.tolist()):
            doc_shingles = np.sort(
                shingles[start : start + max(count - shingle_words + 1, min(count, 1))]
            )
            yield doc_shingles[arrays.run_starts(doc_shingles)]


def _hash_shingle_set(size: int, shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(
        size.to_bytes(8) + shingles.tobytes(), digest_size=16
    ).digest()


def build_profiles(
    chunk: pa.Table, get_counts: CountLookup, config: SimilarityConfig
) -> pa.Table:
    """Build one ``PROFILES`` row per document, with shingles sorted by ascending frequency.

    Shingles unique to one document sort first and cannot match, so they are counted but not
    stored. If they fill the whole prefix, the document has no candidates and its search fields are
    null. Within a chunk, only the first document of each equivalence class stores the shingles.
    """
    sizes = []
    shared_sizes = []
    search_rows = []
    seen_class_keys = set()
    for shingles in shingle_sets(chunk["text"], config.words):
        counts = get_counts(shingles)
        size = len(shingles)
        n_shared = int(np.count_nonzero(counts > 1))
        n_prefix = n_shared - config.suffix_length(size) if size else 0
        row = {}
        if n_prefix > 0:
            shared = shingles[np.argsort(counts, kind="stable")][-n_shared:].view(
                np.int64
            )
            row["class_key"] = _hash_shingle_set(size, shared)
            row["group_key"] = _hash_shingle_set(size, shared[:n_prefix])
            row["anchor"] = int(shared[n_prefix - 1 :].min())
            if row["class_key"] not in seen_class_keys:
                seen_class_keys.add(row["class_key"])
                row.update(prefix=shared[:n_prefix], shared=shared.tobytes())
        sizes.append(size)
        shared_sizes.append(n_shared)
        search_rows.append(row)
    search_table = pa.Table.from_pylist(search_rows, _SEARCH_FIELDS)
    columns = {"doc_id": chunk["doc_id"], "n_shingles": sizes, "n_shared": shared_sizes}
    return pa.table(
        columns | dict(zip(search_table.column_names, search_table.columns))
    )


def _build_bitsets(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two of the sets."""
    codes, _ = pd.factorize(shingles)
    is_repeated = np.bincount(codes) > 1
    mask = is_repeated[codes]
    bits = (np.cumsum(is_repeated) - 1)[codes[mask]]
    rows = np.repeat(np.arange(len(lengths)), lengths)[mask]
    bitsets = np.zeros(
        (len(lengths), np.count_nonzero(is_repeated) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitsets


def _intersection_sizes(
    bitsets: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitsets[other_rows] & bitsets[row]).sum(
        axis=1, dtype=np.int64
    )


def _iter_candidate_pairs(
    prefix_bitsets: np.ndarray,
    n_prefix: np.ndarray,
    sizes: np.ndarray,
    n_left: int,
    within: bool,
    config: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left group with the candidate groups that pass the prefix and length filters.

    Candidates are right groups or, in a self-join (``within``), the group itself and later ones.
    The prefixes must intersect, the set sizes must be close enough, and the prefix overlap plus
    the longer suffix must be enough to meet the threshold.
    """
    suffix_lengths = config.suffix_length(sizes)
    for group in range(n_left):
        others = np.arange(group if within else n_left, len(sizes))
        prefix_overlaps = _intersection_sizes(prefix_bitsets, group, others)
        if within:
            # Group members share their whole prefix, but bitsets omit shingles unique to one group.
            prefix_overlaps[0] = n_prefix[group]
        max_overlaps = np.minimum(
            prefix_overlaps + np.maximum(suffix_lengths[group], suffix_lengths[others]),
            np.minimum(sizes[group], sizes[others]),
        )
        candidates = others[
            (prefix_overlaps > 0)
            & config.reached(max_overlaps, sizes[group], sizes[others])
        ]
        if len(candidates):
            yield group, candidates


def link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Run a similarity join between two blocks of equivalence classes, or a self-join on one.

    Candidate group pairs are filtered, expanded to class pairs and verified within the task, so
    pairs are never shuffled. Returns one ``LINKS`` row per matched class, with the smallest class
    id in its connected component in this tile and the number of documents in the classes it
    matches directly.
    """
    within = tile["left_block"][0] == tile["right_block"][0]
    tile = tile.sort_by([("on_right", "ascending"), ("group_id", "ascending")])
    class_ids, sizes, doc_counts, n_prefix, on_right, group_ids = (
        tile[name].to_numpy()
        for name in (
            "class_id",
            "n_shingles",
            "copies",
            "n_prefix",
            "on_right",
            "group_id",
        )
    )
    shingles, offsets = arrays.unpack_binary(tile["shared"], np.int64)
    group_starts = arrays.run_starts(group_ids)
    group_sizes = np.diff(group_starts, append=len(class_ids))
    n_prefix = n_prefix[group_starts]
    prefix_indices = np.repeat(
        offsets[group_starts], n_prefix
    ) + arrays.segment_positions(n_prefix)
    prefix_bitsets = _build_bitsets(shingles[prefix_indices], n_prefix)
    shingle_bitsets = _build_bitsets(shingles, np.diff(offsets))
    n_left = np.count_nonzero(~on_right[group_starts])

    roots = class_ids.copy()
    n_links = np.zeros(len(class_ids), np.int64)
    pairs = _iter_candidate_pairs(
        prefix_bitsets, n_prefix, sizes[group_starts], n_left, within, config
    )
    for group, candidates in pairs:
        counts = group_sizes[candidates]
        candidate_rows = np.repeat(
            group_starts[candidates], counts
        ) + arrays.segment_positions(counts)
        for row in range(group_starts[group], group_starts[group] + group_sizes[group]):
            other_rows = candidate_rows[candidate_rows > row]
            overlaps = _intersection_sizes(shingle_bitsets, row, other_rows)
            matches = other_rows[
                config.reached(overlaps, sizes[row], sizes[other_rows])
            ]
            n_links[row] += doc_counts[matches].sum()
            n_links[matches] += doc_counts[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"class_id": class_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
