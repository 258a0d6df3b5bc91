"""Shared test helpers for sample data, DuckDB queries and table comparison."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfcast.sources.files import Folder
from shelfcast.sources.tables import SCHEMAS, table_path


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_cols = [
        field.name for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_cols.sort(key=lambda name: pa.types.is_floating(table[name].type))
    return table.sort_by([(name, "ascending") for name in sort_cols])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, (
            name,
            actual_col.type,
            expected_col.type,
        )
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"{name}: other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                n
                for n, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(row_index, 1).to_pylist()
                == expected.slice(row_index, 1).to_pylist()
            ), name


def read_stored_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def write_text_files(lines: pa.Table, output_dir: Path) -> str:
    """Reconstruct the original text files from a table of numbered lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, group in lines.to_pandas().sort_values("line_no").groupby("file_name"):
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in group["line"]), encoding="utf-8"
        )
    return str(output_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan: the operator tree, node details and subqueries."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the ``physical_plan`` of every DataFrame written inside the ``with`` block."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **methods):
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Simulate a crash after a table writes its data files but before it writes its commit record.

    ``table_name`` is the name of the table's directory.
    """
    create_text = Folder.create_text

    def create_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.location.endswith(f"/{table_name}"):
            raise SimulatedCrash(f"stopped before committing {table_name}")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_or_crash):
        with pytest.raises(Exception, match=f"stopped before committing {table_name}"):
            yield
