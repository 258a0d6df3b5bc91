"""Salted aggregations and joins for skewed keys.

Each key's value is replicated only to the salts that occur with that key. This spreads hot keys
across all partitions without replicating rare keys, in a single query plan and without sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.execution import get_shuffle_partitions

_SALT_COLUMN = "_salt"


def salt(df: DataFrame, salt_by: str) -> Column:
    """Hash ``salt_by``, which should vary within a group, into four salts per shuffle partition."""
    return pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df)))


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(_SALT_COLUMN, salt(df, salt_by))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group aggregates to every row, grouping by ``keys``, which must not be null.

    Pass each aggregation as ``name=(agg_func, column)``. The function is also used to merge the
    partial aggregates, so use ``F.sum``, ``F.min`` or ``F.max``. ``salt_by`` names a column that
    varies within a group.
    """
    salted_df = _with_salt(df, salt_by)
    partials_df = salted_df.groupBy(*keys, _SALT_COLUMN).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to ``lookup_df``, which can be any size but must have one row per ``key``."""
    salted_df = _with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(key, _SALT_COLUMN).distinct().join(lookup_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
