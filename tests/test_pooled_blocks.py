"""Tests that the data the pooled fit stores between passes and emits per pass stays small."""

import numpy as np

from shelfcast.operators import pooled


def test_blocks_are_compressed_and_decode_to_sums_of_repeated_rows(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "1D one", "(id DIV 3 % 11) / 7 x"
    )
    blocks = pooled._to_blocks(df).toArrow()
    (matrix,) = pooled._decode_blocks(blocks.to_batches())
    assert matrix.tolist() == [
        [3.0] * 10_000,
        (np.arange(10_000) % 11 / 7 * 3).tolist(),
    ]
    assert blocks.nbytes < matrix.nbytes / 10


def test_accumulator_keeps_one_sum_per_cell_across_blocks():
    accumulator = pooled._CellAccumulator(1)
    accumulator.add(np.array([7, 3, 7]), [np.array([1.0, 2.0, 4.0])])
    accumulator.add(np.array([5, 7]), [np.array([8.0, 16.0])])
    assert list(zip(accumulator.cells, accumulator.sums[0])) == [
        (7, 21),
        (3, 2),
        (5, 8),
    ]
