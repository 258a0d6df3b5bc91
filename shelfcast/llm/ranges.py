"""Range partitioning by sampled splitters, over rows with a binary ``key`` and a ``weight``.

All keys in a table have the same length. Each range includes its splitter and excludes the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_offsets, run_starts, unpack_binary

# The size of the sample collected to the driver depends only on these values and the key length.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangePartitioning:
    """Sorted splitters, with the exact weight and row count of each range they define."""

    splitters: np.ndarray
    weights: np.ndarray
    rows: np.ndarray


def range_partition_id(spark: SparkSession, splitters: np.ndarray) -> Column:
    """Return a column with the index of the range that contains each row's ``key``."""
    broadcast_splitters = spark.sparkContext.broadcast(splitters)

    @arrow_udf("long")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_splitters.value,
                unpack_binary(keys, broadcast_splitters.value.dtype)[0],
                "right",
            )
        )

    return find_range("key")


def sample_splitters(
    df: DataFrame,
    key_bytes: int,
    range_weight: float,
    samples: float = SAMPLES_PER_RANGE,
) -> np.ndarray:
    """Return splitters about ``range_weight`` apart, using the quantiles of a weighted sample.

    Rows are sampled by key hash, so a retried task selects the same rows. Each sampled row is
    weighted by the greater of the sampling interval and its own weight.
    """
    sampling_interval = range_weight / samples
    uniform_hash = shiftrightunsigned(
        xxhash64("key", lit(sampling_interval)), 11
    ) / float(1 << 53)
    sample = (
        df.filter(uniform_hash * sampling_interval < col("weight"))
        .groupBy("key")
        .agg(
            F.sum(greatest(col("weight").cast("double"), lit(sampling_interval))).alias(
                "weight"
            )
        )
        .toArrow()
        .sort_by("key")
    )
    weights = sample["weight"].to_numpy()
    quantile = (np.cumsum(weights) - weights) // range_weight
    return unpack_binary(sample["key"], f"S{key_bytes}")[0][run_starts(quantile)[1:]]


def compute_balanced_ranges(
    df: DataFrame,
    key_bytes: int,
    range_weight: float,
    samples: float = SAMPLES_PER_RANGE,
) -> RangePartitioning:
    """Compute ranges weighing at most twice ``range_weight``, excluding each range's heaviest key.

    Ranges come from an initial sample and their exact weights are then computed. Oversized ranges
    are split by resampling their rows at a higher rate until none remain.
    """
    spark = df.sparkSession
    key_stats = df.groupBy("key").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    splitters = sample_splitters(df, key_bytes, range_weight, samples)
    while True:
        range_id = range_partition_id(spark, splitters).alias("range")
        range_stats = key_stats.select(range_id, "weight", "rows").groupBy("range")
        range_stats = range_stats.agg(
            F.sum("weight"), F.sum("rows"), F.max("weight")
        ).toArrow()
        totals = np.zeros((3, len(splitters) + 1), np.int64)
        totals[:, range_stats["range"].to_numpy()] = [
            c.to_numpy() for c in range_stats.columns[1:]
        ]
        weights, counts, max_key_weights = totals
        oversized_ranges = np.flatnonzero(weights - max_key_weights > 2 * range_weight)
        if not len(oversized_ranges):
            return RangePartitioning(splitters, weights, counts)
        samples *= 2
        oversized_df = df.filter(range_id.isin(oversized_ranges.tolist()))
        new_splitters = sample_splitters(oversized_df, key_bytes, range_weight, samples)
        splitters = np.union1d(splitters, new_splitters)


def with_range_offsets(df: DataFrame, ranges: RangePartitioning) -> DataFrame:
    """Add each row's ``range`` and the totals of preceding ranges (``weight_before``, ``rows_before``)."""
    spark = df.sparkSession
    offsets = pa.table(
        {
            "range": np.arange(len(ranges.rows)),
            "weight_before": lengths_to_offsets(ranges.weights)[:-1],
            "rows_before": lengths_to_offsets(ranges.rows)[:-1],
        }
    )
    with_range = df.withColumn("range", range_partition_id(spark, ranges.splitters))
    return with_range.join(broadcast(spark.createDataFrame(offsets)), "range", "left")
