"""Quantile regressions pooled over all products, for data too large to fit in a single task.

Uses the aggregate and iterative disaggregate algorithm (Park and Klabjan, Machine Learning, 2016).
Spark aggregates the rows into cells, whose number does not grow with the data, and the regression
is solved exactly on the cell sums. Residuals of opposite sign cancel within a cell, so that minimum
is a lower bound on the true one. Each pass splits the rows by residual sign under the last
solution, which both measures its true loss and tightens the bound, until the two converge.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.execution import cached, empty_dataframe
from shelfcast.functions import regression
from shelfcast.functions.arrow import (
    filter_finite_rows,
    rebatch,
    to_list_array,
    to_matrix,
)
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

POOLED_SCHEMA = (
    "horizon int, quantile double, intercept double, coefficients array<double>, "
    "fit_rows bigint, fit_loss double"
)

# With 14 inputs these allow at most 30 * 30 * 10 * 2 ** 6 cells per output; in practice there
# are a few thousand.
_TRIAL_HISTORY_SIZE = 6
_RESIDUAL_BIN_EDGES = np.array([-4, -1, -1 / 4, -1 / 16, 0, 1 / 16, 1 / 4, 1, 4])
_BLOCK_ROWS = 100_000
_BLOCK_CODEC = "zstd"


@dataclass
class _SolverState:
    """Solver state for one output's regression. Losses are means over all rows."""

    target: int
    level: float
    trials: list[np.ndarray]
    best: np.ndarray
    typical_error: float
    loss: float = math.inf
    bound: float = 0.0

    def record(self, result: Row) -> None:
        if result.trial_loss < self.loss:
            self.best = self.trials[-1]
            self.loss = self.typical_error = result.trial_loss
        self.bound = max(self.bound, result.bound)
        self.trials = [*self.trials, np.array(result.proposal)][-_TRIAL_HISTORY_SIZE:]

    def is_within(self, tolerance: float) -> bool:
        return self.loss <= self.bound * (1 + tolerance) + 1e-8


def fit_pooled_model(
    rows: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    tolerance: float = 0.005,
    max_passes: int = 50,
) -> DataFrame:
    """Fit one regression per output on all complete rows.

    Each loss is guaranteed to be within the relative ``tolerance`` of the optimum. Runs Spark jobs
    eagerly: a few passes over the rows, shared by all outputs.
    """
    columns = list(spec.fit_columns)
    num_params = 1 + len(spec.inputs)
    train_df = rows.select(lit(1.0).alias("_constant"), *columns)
    with cached(_to_blocks(train_df)) as blocks:
        moments = _compute_gram_matrix(blocks, len(train_df.columns))
        row_count = round(moments[0, 0])
        if not row_count:
            return empty_dataframe(rows.sparkSession, POOLED_SCHEMA)
        moments /= row_count
        whitening = _compute_whitening_matrix(moments[:num_params, :num_params])
        states = [
            _start(
                moments, whitening, 1 + columns.index(output.target), output.quantile
            )
            for output in spec.outputs
        ]
        unconverged = states
        for _ in range(max_passes):
            for result in _solve_cells(
                _aggregate_cells(blocks, whitening, unconverged), unconverged
            ):
                unconverged[result.search].record(result)
            unconverged = [
                state for state in unconverged if not state.is_within(tolerance)
            ]
            if not unconverged:
                break
        else:
            raise ArithmeticError(
                f"the pooled regression needs more than {max_passes} passes"
            )

    best_params = np.array([state.best for state in states])
    model = {
        "horizon": [output.horizon for output in spec.outputs],
        "quantile": [output.quantile for output in spec.outputs],
        "intercept": best_params[:, 0],
        "coefficients": to_list_array(best_params[:, 1:]),
        "fit_rows": [row_count] * len(states),
        "fit_loss": [state.loss for state in states],
    }
    return rows.sparkSession.createDataFrame(pa.table(model), POOLED_SCHEMA)


def _to_blocks(df: DataFrame) -> DataFrame:
    """Pack the rows into matrices of bounded size, so that no pass has to convert them again.

    Rows are run-length encoded, with the run length stored in the constant column. The matrices
    are dominated by a few distinct values, so they compress well and a long history fits in memory.
    """
    columns = df.columns

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _BLOCK_ROWS):
            matrix = to_matrix(filter_finite_rows(block, columns), columns)
            if matrix.size:
                run_starts, run_lengths = regression.find_equal_runs(matrix)
                encoded = matrix.take(run_starts, axis=1)
                encoded[0] = run_lengths
                compressed = pa.compress(encoded.tobytes(), _BLOCK_CODEC, asbytes=True)
                yield pa.record_batch(
                    {
                        "rows": [len(run_starts)],
                        "size": [encoded.nbytes],
                        "matrix": [compressed],
                    }
                )

    return df.mapInArrow(pack_partition, "rows bigint, size bigint, matrix binary")


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the (columns, rows) matrices packed by ``_to_blocks``, with each run summed."""
    for batch in batches:
        for num_rows, num_bytes, compressed in zip(
            batch["rows"], batch["size"], batch["matrix"]
        ):
            decompressed = pa.decompress(
                compressed.as_buffer(), num_bytes.as_py(), _BLOCK_CODEC
            )
            matrix = np.frombuffer(decompressed).reshape(-1, num_rows.as_py())
            matrix[1:] *= matrix[0]
            yield matrix


def _compute_gram_matrix(blocks: DataFrame, size: int) -> np.ndarray:
    """Compute the Gram matrix: the product of each pair of columns, summed over all rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in _decode_blocks(batches):
            products = (values / values[0] @ values.T).ravel()
            yield pa.record_batch(
                {"entry": np.arange(size * size), "product": products}
            )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "entry bigint, product double"
    )
    sums = dict(partial_sums.groupBy("entry").sum("product").collect())
    return np.array([sums.get(entry, 0.0) for entry in range(size * size)]).reshape(
        size, size
    )


def _compute_whitening_matrix(moments: np.ndarray) -> np.ndarray:
    """Compute a matrix that maps the inputs to uncorrelated components of equal scale."""
    scale = np.sqrt(np.diag(moments))
    scale[scale == 0] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(moments / np.outer(scale, scale))
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    return (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])).T / scale


def _start(
    moments: np.ndarray, whitening: np.ndarray, target_index: int, quantile: float
) -> _SolverState:
    """Initialize the solver state at the least-squares solution."""
    projection = whitening @ moments[: whitening.shape[1], target_index]
    rmse = math.sqrt(
        max(moments[target_index, target_index] - projection @ projection, 0.0)
    )
    parameters = projection @ whitening
    return _SolverState(
        target_index, quantile, [parameters], parameters, typical_error=rmse / 8
    )


def _assign_regions(components: np.ndarray) -> np.ndarray:
    """Assign each row a region ID from its two largest-magnitude components and their signs."""
    magnitudes = np.abs(components)
    row_indices = np.arange(components.shape[1])
    region_ids = np.zeros(len(row_indices), dtype=np.int64)
    for _ in range(2):
        largest = magnitudes.argmax(axis=0)
        region_ids = (region_ids * len(components) + largest) * 2 + (
            components[largest, row_indices] > 0
        )
        magnitudes[largest, row_indices] = -1.0
    return region_ids


class _CellAccumulator:
    """Map-side running sums per cell, so each cell is emitted once per task, not once per block."""

    def __init__(self, columns: int) -> None:
        self.cells = np.empty(0, dtype=np.int64)
        self.sums = np.empty((columns, 0))

    def add(self, cell_ids: np.ndarray, columns: Iterable[np.ndarray]) -> None:
        num_existing = len(self.cells)
        codes, self.cells = pd.factorize(np.concatenate([self.cells, cell_ids]))
        sums = np.array(
            [
                np.bincount(codes[num_existing:], column, len(self.cells))
                for column in columns
            ]
        )
        sums[:, :num_existing] += self.sums
        self.sums = sums


def _aggregate_cells(
    blocks: DataFrame, whitening: np.ndarray, states: list[_SolverState]
) -> DataFrame:
    """Sum the constant (a row count), the inputs and the target per solver state and cell.

    Rows share a cell if their inputs fall in the same region, their residuals under the best
    solution fall in the same bin, and their residuals have the same sign under each recent trial.
    """
    num_params = whitening.shape[1]
    sum_columns = [f"sum_{index}" for index in range(num_params + 1)]
    state_values = [(s.target, s.best, s.typical_error, s.trials) for s in states]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulators = [_CellAccumulator(len(sum_columns)) for _ in state_values]
        for values in _decode_blocks(batches):
            design = values[:num_params]
            components = whitening @ design
            region_ids = _assign_regions(components)
            leverage = np.linalg.norm(components, axis=0)
            for index, (target_index, best_params, typical_error, trials) in enumerate(
                state_values
            ):
                actual = values[target_index]
                residuals = (actual - best_params @ design) / leverage
                bin_ids = (
                    residuals > _RESIDUAL_BIN_EDGES[:, None] * typical_error
                ).sum(axis=0, dtype=np.int8)
                cell_ids = region_ids * (len(_RESIDUAL_BIN_EDGES) + 1) + bin_ids
                for trial in trials:
                    cell_ids = cell_ids * 2 + (actual > trial @ design)
                accumulators[index].add(cell_ids, (*design, actual))
        for index, acc in enumerate(accumulators):
            state_ids = np.full(len(acc.cells), index)
            yield pa.record_batch(
                [state_ids, acc.cells, *acc.sums], ["search", "cell", *sum_columns]
            )

    schema = ", ".join(
        ["search bigint", "cell bigint", *(f"{name} double" for name in sum_columns)]
    )
    partial_sums = blocks.mapInArrow(compute_partial_sums, schema)
    return partial_sums.groupBy("search", "cell").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _solve_cells(cells: DataFrame, states: list[_SolverState]) -> list[Row]:
    """Return one row per state with its last trial's loss, a new lower bound and the next trial."""
    sum_columns = cells.columns[2:]
    state_values = [(np.array([state.level]), state.trials[-1]) for state in states]

    def solve(table: pa.Table) -> pa.Table:
        index = table["search"][0].as_py()
        quantile, trial = state_values[index]
        totals = to_matrix(table.sort_by("cell"), sum_columns)
        counts, means = totals[:1], totals / totals[0]
        residuals = totals[-1:] - trial @ totals[:-1]
        next_trial, lower_bound = regression.fit(
            means[1:-1].T, means[-1:], quantile, counts
        )
        return pa.table(
            {
                "search": [index],
                "trial_loss": regression.total_loss(residuals, quantile) / counts.sum(),
                "bound": lower_bound,
                "proposal": to_list_array(next_trial),
            }
        )

    schema = "search bigint, trial_loss double, bound double, proposal array<double>"
    grouped_cells = cells.repartition(len(states), "search").groupBy("search")
    return grouped_cells.applyInArrow(solve, schema).collect()
