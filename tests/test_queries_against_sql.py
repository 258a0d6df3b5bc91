"""Tests that every report with a unique, exact result matches its reference SQL query."""

import shutil
from datetime import datetime
from importlib import import_module

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.cli import REPORTS
from shelfcast.sources.tables import table_path
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    read_stored_table,
    written_plans,
)


def get_report_sql(name):
    return getattr(import_module(f"{REPORTS[name].__module__}_sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in REPORTS if get_report_sql(name)])
def test_report_matches_reference_sql(spark, data_dir, name):
    with written_plans() as plans:
        result = REPORTS[name](spark, data_dir)
    expected = run_sql(data_dir, get_report_sql(name))
    assert expected.num_rows > 0
    assert_same_table(result, expected)

    plan = "\n".join([*plans, physical_plan(result)])
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.fixture(scope="module")
def short_history(data_dir, tmp_path_factory):
    """Copy the test tables, keeping only the last ten days of order lines."""
    tables_dir = shutil.copytree(data_dir, tmp_path_factory.mktemp("short") / "tables")
    is_recent = pc.field("timestamp") >= datetime(2022, 8, 22)
    lines = read_stored_table(data_dir, "order_lines").filter(is_recent)
    pq.write_table(lines, table_path(tables_dir, "order_lines"))
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "scoring_set",
        "manual_baseline_forecast",
        "saved_model_evaluation",
        "overstock_skus",
    ],
)
def test_report_matches_reference_sql_when_windows_exceed_history(
    spark, short_history, name
):
    expected = run_sql(short_history, get_report_sql(name))
    assert_same_table(REPORTS[name](spark, short_history), expected)
