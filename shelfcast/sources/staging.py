"""Truncate lineage by materializing DataFrames as Parquet on shared storage."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.execution import session_setting
from shelfcast.sources.files import new_run_folder, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, letting Spark free the unneeded shuffle files."""
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``df`` to a table that persists as long as the checkpoint directory does."""
    return _write_and_read(df, new_run_folder(df.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession, prefix: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with scratch_folder(spark, prefix) as scratch_dir:
        yield lambda df: _write_and_read(df, f"{scratch_dir}/{next(table_ids)}")
