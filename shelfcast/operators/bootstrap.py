"""Percentile bootstrap confidence intervals for average weekly missed profits.

Each resample has exactly as many weeks as the input, which ``DataFrame.sample`` cannot guarantee.
Draws depend only on the seed, so results are deterministic across task retries and row orderings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from shelfcast.execution import repartition_by_keys

CONFIDENCE = 0.95
RESAMPLES = 1000
SEED = 42


def _interval_quantiles(confidence: float) -> list[float]:
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return [(1 - confidence) / 2, (1 + confidence) / 2]


def _resample_weeks(
    weekly: DataFrame, value_col: str, resamples: int, seed: int
) -> DataFrame:
    """Return one row per resample. The weekly values (about 50 per year) fit in a single array."""
    if resamples < 1:
        raise ValueError(f"at least one resample is needed, not {resamples}")
    aggregated = weekly.agg(
        sort_array(collect_list(struct("day", value_col)))[value_col].alias("values"),
        count("*").alias("draws"),
        avg("revenue").alias("mean_revenue"),
    ).where(col("draws") > 0)

    def add_draw(acc: Column, draw: Column) -> Column:
        week_index = pmod(xxhash64(lit(seed), "replicate", draw), col("draws"))
        return acc + get("values", week_index.cast("int"))

    resample_sum = aggregate(sequence(lit(1), col("draws")), lit(0.0), add_draw)
    replicates = aggregated.withColumn(
        "replicate", explode(sequence(lit(1), lit(resamples)))
    )
    return repartition_by_keys(replicates, "replicate").withColumn(
        "mean_missed", resample_sum / col("draws")
    )


def bootstrap_means(
    weekly: DataFrame,
    value_col: str = "missed_profits",
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean of each bootstrap resample of the ``weekly_missed_profits`` output."""
    means = _resample_weeks(weekly, value_col, resamples, seed)
    return means.select("replicate", "draws", "mean_missed")


def missed_profits_interval(
    weekly: DataFrame,
    value_col: str = "missed_profits",
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with the mean of ``value_col`` and its confidence interval.

    Both are reported as monetary amounts and relative to mean revenue.
    """
    bounds = percentile("mean_missed", _interval_quantiles(confidence))
    interval = _resample_weeks(weekly, value_col, resamples, seed).agg(
        coalesce(F.max("draws"), lit(0)).alias("weeks"),
        F.max("mean_revenue").alias("mean_revenue"),
        avg("mean_missed").alias("mean_missed"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
    relative_cols = {
        "rel_missed": "mean_missed",
        "rel_low": "ci_low",
        "rel_high": "ci_high",
    }
    return interval.withColumns(
        {
            name: try_divide(amount_col, "mean_revenue")
            for name, amount_col in relative_cols.items()
        }
    )


def product_intervals(
    product_weeks: DataFrame,
    value_col: str = "missed_profit",
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean of ``value_col`` and its confidence interval for each product.

    The input has one row per product and week. Products with the same number of weeks share a
    matrix of multinomial resampling weights, so their resample means take one matrix
    multiplication instead of one row per draw.
    """
    quantiles = _interval_quantiles(confidence)

    @pandas_udf("low double, high double")
    def compute_interval(samples: pd.Series) -> pd.DataFrame:
        sizes = samples.map(len).to_numpy()
        bounds = np.empty((len(samples), 2))
        for size in np.unique(sizes):
            rng = np.random.default_rng([seed, size])
            weights = rng.multinomial(size, np.full(size, 1 / size), resamples) / size
            means = np.stack(samples[sizes == size].tolist()) @ weights.T
            bounds[sizes == size] = np.quantile(
                means, quantiles, axis=1, overwrite_input=True
            ).T
        return pd.DataFrame(bounds, columns=["low", "high"])

    def clip_to_sample_range(estimate: Column) -> Column:
        """Clip an estimate to the sample's min and max to guard against floating-point error."""
        return least(greatest(estimate, array_min("values")), array_max("values"))

    products = (
        product_weeks.dropna(subset=[value_col])
        .groupBy("sku_id")
        .agg(
            count("*").alias("weeks"),
            sort_array(collect_list(value_col)).alias("values"),
        )
    )
    mean = aggregate("values", lit(0.0), lambda acc, x: acc + x) / col("weeks")
    return products.withColumn("interval", compute_interval("values")).select(
        "sku_id",
        "weeks",
        clip_to_sample_range(mean).alias("observed_mean"),
        clip_to_sample_range(col("interval.low")).alias("ci_low"),
        clip_to_sample_range(col("interval.high")).alias("ci_high"),
    )
