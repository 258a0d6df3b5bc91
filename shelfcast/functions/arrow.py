"""Helpers for converting between Arrow tables and NumPy matrices inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table, column_names: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a (columns, rows) matrix of doubles; nulls become NaN."""
    columns = [table[name].to_numpy() for name in column_names]
    return np.array(columns, dtype=float).reshape(len(column_names), table.num_rows)


def filter_finite_rows(table: pa.Table, column_names: Sequence[str]) -> pa.Table:
    """Keep rows where all of the given columns are finite.

    A Spark filter would be pushed down below the feature projection and compute each feature twice.
    """
    return table.filter(np.isfinite(to_matrix(table, column_names)).all(axis=0))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to one ``array<double>`` value."""
    return pa.array(matrix.tolist(), pa.list_(pa.float64()))


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def iter_contiguous_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per ``key`` value in a partition, as soon as the next key starts.

    Keys must not be null. Raises ``ValueError`` if a key's rows are not contiguous, rather than
    yielding a second group for it.
    """

    def iter_key_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            yield from (
                batch[start:end] for start, end in pairwise([0, *boundaries, len(keys)])
            )

    seen_keys = set()
    for key_value, slices in groupby(
        iter_key_slices(), lambda key_slice: key_slice[key][0].as_py()
    ):
        if key_value in seen_keys:
            raise ValueError(
                f"the rows with {key} {key_value} do not follow one another"
            )
        seen_keys.add(key_value)
        yield pa.Table.from_batches(slices)


def pack_groups(
    table: pa.Table, key: str, column_names: Sequence[str]
) -> pa.RecordBatch:
    """Return one row per ``key``, with the given columns serialized as a compressed ``matrix``.

    ``size`` is the matrix's uncompressed size in bytes. Keys must not be null.
    """
    table = table.sort_by(key)
    keys, starts = np.unique(table[key].to_numpy(), return_index=True)
    buffers = [
        chunk.tobytes()
        for chunk in np.split(to_matrix(table, column_names), starts[1:], axis=1)
    ]
    compressed = [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers]
    return pa.record_batch(
        {key: keys, "size": list(map(len, buffers)), "matrix": compressed}
    )


def unpack_group(group: pa.Table, key: str, column_names: Sequence[str]) -> pa.Table:
    """Deserialize one key's ``pack_groups`` output into columns of doubles, with NaN for nulls."""
    buffers = [
        pa.decompress(row["matrix"], row["size"], "zstd") for row in group.to_pylist()
    ]
    matrix = np.hstack(
        [np.frombuffer(buffer).reshape(len(column_names), -1) for buffer in buffers]
    )
    return pa.table(
        {
            key: pa.repeat(group[key][0], matrix.shape[1]),
            **dict(zip(column_names, matrix)),
        }
    )
