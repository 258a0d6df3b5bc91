"""Spark session setup and tuning helpers for plans that need more than Spark's defaults."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    # AQE sizes shuffle partitions, picks broadcasts from runtime statistics and splits skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A large feature spec would otherwise generate methods too long for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse compiled code across stages and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Covers five years of monthly partitions. Each open Parquet writer uses 1-2 MB on top of its
# compressed rows.
MAX_OPEN_FILES = 64

# Gives a Bloom filter false positive rate of about 1%.
BLOOM_BITS_PER_KEY = 10


def create_spark_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily keep generated methods small enough to JIT-compile, in any session."""
    key = "spark.sql.codegen.hugeMethodLimit"
    return session_setting(spark, key, DEFAULT_SPARK_CONF[key])


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers, so tasks write rows directly to each partition's file.

    By default Spark first sorts all of a task's rows by partition, uncompressed. It still falls
    back to sorting the remaining rows once a task has ``MAX_OPEN_FILES`` files open.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def _shuffle_partitions_conf_key(spark: SparkSession) -> str:
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return (
        initial_partitions_key
        if spark.conf.get(initial_partitions_key, None)
        else "spark.sql.shuffle.partitions"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count before AQE coalescing, at least the default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get(_shuffle_partitions_conf_key(spark))),
        spark.sparkContext.defaultParallelism,
    )


def scaled_shuffle_partitions(
    df: DataFrame, key: str, keys_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily use one shuffle partition per ``keys_per_task`` distinct keys in ``df``.

    Applies to ``repartition_by_keys`` in plans built inside the block. The keys are counted
    eagerly, and the partition count never drops below the session's.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.select(key).distinct().count() / keys_per_task)
    return session_setting(
        spark,
        _shuffle_partitions_conf_key(spark),
        str(max(num_tasks, get_shuffle_partitions(df))),
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a row-expanding or compute-heavy step.

    AQE sizes partitions by their input, and would otherwise coalesce these into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an expanded or fitted side that grows with the product count.

    Spark estimates its size from the source files, which can be 100 times smaller.
    """
    return df.hint("merge")


@contextmanager
def bloom_filtered_joins(spark: SparkSession, num_keys: int) -> Iterator[None]:
    """Temporarily use runtime Bloom filters to drop most unmatched rows before a join's shuffle.

    Spark builds the filter from the join side that is a filtered scan. It is sized here for
    ``num_keys`` keys and capped at ``maxNumBits`` (8 MB). By default Spark only builds one if that
    side is under 10 MB and the other is over 10 GB.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    num_keys = max(num_keys, 1)
    with (
        session_setting(spark, f"{prefix}.applicationSideScanSizeThreshold", "0"),
        session_setting(spark, f"{prefix}.creationSideThreshold", str(sys.maxsize)),
        session_setting(spark, f"{prefix}.expectedNumItems", str(num_keys)),
        session_setting(spark, f"{prefix}.numBits", str(BLOOM_BITS_PER_KEY * num_keys)),
    ):
        yield


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse until the context exits. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
