"""NumPy views of Arrow text, and vectorised hashing, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPAN_BATCH_SIZE = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """``0 .. length - 1`` for each of the lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first value of every run of equal neighbours."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(first)


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of string or binary values end to end, and their offsets. Null is empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``: one binary value between each two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, which keep temporary arrays small."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    cuts = [*run_starts(lengths_to_offsets(lengths + 16)[:-1] // size), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts[start:stop]


def unpack_padded(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``unpack`` with a space before and after every text, so that no word spans two."""
    filled = pc.fill_null(texts.cast(pa.binary()), b"")
    return unpack_binary(pc.binary_join_element_wise(b"", filled, b"", b" "))


def word_spans(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true values, the first and last value being false."""
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return edges[::2], edges[1::2] - edges[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _SPAN_BATCH_SIZE):
        some = slice(first, first + _SPAN_BATCH_SIZE)
        reads = (lengths[some] + 7) >> 3
        skipped = 8 * segment_positions(reads)
        left = np.repeat(lengths[some], reads) - skipped
        values = eight_bytes[np.repeat(starts[some], reads) + skipped]
        values &= _LOW_BYTE_MASKS[np.minimum(left, 8)]
        terms = mix64(mix64(values) + left.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[some] = np.add.reduceat(terms, lengths_to_offsets(reads)[:-1])
    return hashes
