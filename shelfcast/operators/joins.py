"""Join strategies that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.execution import get_shuffle_partitions, empty_dataframe

MIN_SALTS = 256

# A task can sort this many narrow fact rows, plus its lookup partition, in a few hundred megabytes.
FACTS_PER_TASK = 1_000_000

# Hash buckets per shuffle partition: enough that a typical bucket has far fewer rows than a hot key.
BUCKETS_PER_TASK = 256

# Each row holds a key and a few numbers, so the broadcast hash table stays within tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an arbitrarily skewed fact table to a lookup table with unique join keys.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only when both sides come directly from a shuffle,
    which is not the case for a lookup just aggregated by ``keys``. Null-safe equality forces a new
    shuffle on that side; null keys are dropped from it so the result matches a plain equi-join.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    lookup_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts_df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Eagerly count a narrow DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _key_counts(facts_df: DataFrame, key: str) -> DataFrame:
    return facts_df.filter(isnotnull(key)).groupBy(key).count()


def _join_partition_count(facts_df: DataFrame, fact_rows: int) -> int:
    return max(get_shuffle_partitions(facts_df), math.ceil(fact_rows / FACTS_PER_TASK))


def _hot_key_threshold(total: Column | int, num_partitions: int) -> Column | float:
    return total / (4 * num_partitions)


def find_hot_keys(
    counts: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Return the keys whose ``count`` exceeds a quarter of the average partition size.

    This bounds the result to four keys per partition, regardless of data volume.
    """
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(
        col("count")
        > _hot_key_threshold(total, num_partitions or get_shuffle_partitions(counts))
    ).select(key)


def compute_skew_stats(facts_df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Eagerly compute the hot key ``counts`` and ``fact_rows`` for ``salted_lookup_join``.

    The join references the counts three times, and Spark would recompute them from cached facts
    each time. A key cannot have more rows than its hash bucket, so per-key counts are computed
    only if a bucket exceeds the hot key threshold.
    """
    spark = facts_df.sparkSession
    bucket_count = BUCKETS_PER_TASK * get_shuffle_partitions(facts_df)
    buckets_df = facts_df.groupBy(pmod(xxhash64(key), lit(bucket_count))).count()
    fact_rows, max_bucket_size = (
        buckets_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    threshold = _hot_key_threshold(
        fact_rows, _join_partition_count(facts_df, fact_rows)
    )
    hot_keys_df = _key_counts(facts_df, key).filter(col("count") > threshold)
    if max_bucket_size <= threshold:
        return empty_dataframe(spark, hot_keys_df.schema), fact_rows
    return spark.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema), fact_rows


def salted_lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    salt_by: Sequence[str] = (),
    counts: DataFrame | None = None,
    fact_rows: int = 0,
) -> DataFrame:
    """Run ``lookup_join`` with salted hot keys, for a lookup that grows with the fact table.

    Fact rows with a hot key are salted by hashing the ``salt_by`` columns and the input partition
    ID, which also spreads out identical rows. Only the lookup rows for hot keys are replicated,
    once per salt. Keys are counted in a separate pass unless ``counts`` is supplied from a stored
    sample or from ``compute_skew_stats``.

    Given an approximate ``fact_rows``, the partition count scales with the data to keep task size
    bounded. AQE can coalesce shuffle partitions, but does not add more.
    """
    if counts is None:
        counts = _key_counts(facts_df, key)
    num_partitions = _join_partition_count(facts_df, fact_rows)
    hot_keys_df = find_hot_keys(counts, key, num_partitions).withColumn(
        "salts", lit(max(num_partitions, MIN_SALTS))
    )
    num_salts = coalesce("salts", when(isnull(key), num_partitions).otherwise(1)).cast(
        "bigint"
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(broadcast(hot_keys_df), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_facts_df = with_salt(
        facts_df, pmod(xxhash64(spark_partition_id(), *salt_by), num_salts)
    )
    replicated_lookup_df = with_salt(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    )
    keys = [key, "salt"]
    if fact_rows <= FACTS_PER_TASK:
        return lookup_join(salted_facts_df, replicated_lookup_df, keys, how).drop(
            "salt"
        )
    repartitioned_lookup_df = replicated_lookup_df.repartition(num_partitions, *keys)
    joined_df = salted_facts_df.repartition(num_partitions, *keys).join(
        repartitioned_lookup_df, keys, how
    )
    return joined_df.select(*facts_df.columns, *lookup_df.drop(key).columns)


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-product window over day offsets ``start`` to ``end``, for ``with_window_aggregates``."""
    return Window.partitionBy("sku_id").orderBy("day_number").rangeBetween(start, end)


def with_window_aggregates(
    rows: DataFrame, daily_df: DataFrame, **agg_exprs: Column
) -> DataFrame:
    """Add aggregates of ``daily_df`` over ``day_range_window`` windows to ``rows``.

    This is equivalent to an aggregated range join, without materializing the matching pairs. Both
    tables have at most one row per product and day, so the number of days bounds the window size.
    """
    combined_df = rows.withColumn("wanted", lit(True)).unionByName(
        daily_df, allowMissingColumns=True
    )
    return (
        combined_df.withColumn("day_number", unix_date("day"))
        .withColumns(agg_exprs)
        .filter("wanted")
        .select(*rows.columns, *agg_exprs)
    )


def asof_join(
    events_df: DataFrame, at: str, timestamps_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the latest value in ``timestamps_df`` at or before each event's ``at``.

    ``timestamps_df`` must have a single column. Events are joined by day to a small candidate set:
    that day's timestamps and the latest earlier one. This avoids a cross join and a global sort.
    """
    daily_timestamps_df = (
        timestamps_df.toDF("moment")
        .groupBy(to_date("moment").alias("event_day"))
        .agg(collect_set("moment").alias("own"))
    )
    latest_per_day = daily_timestamps_df.agg(collect_list(array_max("own"))).scalar()
    dated_events_df = events_df.withColumn("event_day", to_date(at))
    latest_before_day = array_max(
        F.filter("closing", lambda ts: to_date(ts) < col("event_day"))
    )
    candidates_df = (
        dated_events_df.select("event_day")
        .distinct()
        .withColumn("closing", latest_per_day)
        .select("event_day", latest_before_day.alias("earlier"))
        .join(daily_timestamps_df, "event_day", "left")
    )
    latest_same_day = array_max(F.filter("own", lambda ts: ts <= col(at)))
    return lookup_join(dated_events_df, candidates_df, ["event_day"]).select(
        *events_df.columns, coalesce(latest_same_day, "earlier").alias(name)
    )
