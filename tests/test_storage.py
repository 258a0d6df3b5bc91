"""Tests that table writes are atomic and rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import versioned
from shelfcast.sources.files import Folder, new_run_folder
from shelfcast.sources.model_store import load_model, save_model
from shelfcast.sources.staging import scratch_tables, materialize
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.versioned import VersionedTable, partition_by_month
from shelfcast.specs import ModelSpec, rolling_mean
from tests.support import rows_of, stopping_before_commit

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


def totals(spark, *rows):
    return spark.createDataFrame(list(rows), "sku_id long, day date, qty long")


def test_failed_write_leaves_table_unchanged(spark, home):
    table = VersionedTable(spark, home)
    original_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(80).selectExpr(
                "if(id < 79, id, raise_error('task lost')) AS id"
            )
        )
    assert table.read().count() == 3
    assert (table.replace(spark.range(5)).count(), original_df.count()) == (5, 3)


@pytest.mark.parametrize(("adding", "march_qty"), [(False, 10), (True, 13)])
def test_upsert_rewrites_only_partitions_with_updated_rows(
    spark, home, adding, march_qty
):
    table = VersionedTable(spark, home, partition_by_month("day"))
    table.replace(
        totals(spark, (1, JANUARY, 1), (1, FEBRUARY, 2), (1, MARCH, 3), (2, MARCH, 4))
    )
    january_path, february_path, march_path = sorted(table.paths())
    merge_exprs = [F.sum("qty").alias("qty")] if adding else ()
    table.upsert(
        totals(spark, (2, FEBRUARY, 9), (1, MARCH, 10)), ["sku_id", "day"], merge_exprs
    )
    assert [qty for *_, qty in rows_of(table.read())] == [1, 2, march_qty, 9, 4]
    assert {january_path, february_path} < set(table.paths())
    assert march_path not in table.paths()


def test_append_compacts_folders_and_lists_superseded_paths(spark, home, monkeypatch):
    monkeypatch.setattr(versioned, "_FOLDERS_PER_MERGE", 3)
    table = VersionedTable(spark, home)
    for batch_id in range(10):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert rows_of(table.read()) == [(batch_id,) for batch_id in range(10)]
    assert (len(table.paths()), table.version().properties) == (2, {"batch_id": 9})
    assert (
        len(set(table.superseded()) - set(table.paths())) == table.version().number - 2
    )


def test_two_writers_cannot_commit_the_same_version(spark, home):
    Folder(spark, home).create_text("versions/1.json", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, home).create_text("versions/1.json", "second")
    assert Folder(spark, home).read_text("versions/1.json") == "first"


def test_model_and_spec_are_saved_atomically(spark, home):
    spec = ModelSpec(
        [rolling_mean("qty", 3)], horizons=[2], quantiles=[0.75], inputs=["qty_3d_avg"]
    )
    old_weights, new_weights = (
        spark.createDataFrame([(1, 2, 0.75, intercept, [1.0])], SCHEMAS["saved_models"])
        for intercept in (1.0, 2.0)
    )
    with pytest.raises(FileNotFoundError):
        load_model(spark, home)
    save_model(old_weights, spec, home)
    with stopping_before_commit("home"):
        save_model(new_weights, spec, home)
    loaded = load_model(spark, home)
    assert (rows_of(loaded.weights), loaded.spec) == (rows_of(old_weights), spec)
    save_model(new_weights, spec, home)
    assert rows_of(load_model(spark, home).weights) == rows_of(new_weights)
    assert rows_of(load_model(spark, home, version=1).weights) == rows_of(old_weights)


def test_each_run_gets_unique_folder_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "run")
    second = new_run_folder(spark, "run")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_tables_are_deleted_on_exit_and_materialized_tables_remain(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_tables(spark, "passing") as write_scratch:
        materialized_df = materialize(write_scratch(spark.range(3)), "lasting")
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*"))
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_run_folder(mock_spark, "run")
