"""Deduplicate, reshape, union and audit forecast tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, isnotnull, lit

from shelfcast.functions.labels import explode_outputs
from shelfcast.operators.sales import PRODUCT_DAY_KEY
from shelfcast.specs import DEFAULT_SPEC, ModelSpec


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def deduplicate_history(history_df: DataFrame) -> DataFrame:
    """Keep one row per product and forecast day, treating duplicates as redelivered records."""
    return _replace_nan_with_null(history_df.dropDuplicates(PRODUCT_DAY_KEY))


def get_first_per_product(
    forecasts_df: DataFrame,
    order_by: Sequence[str] = ("row_no",),
    within: Sequence[str] = (),
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each product's first row by ``order_by``, even if it has missing values.

    ``order_by`` must be unique within a product. ``within`` lists additional grouping columns that
    identify a snapshot.
    """
    sort_key = f"struct({', '.join(order_by)})" if len(order_by) > 1 else order_by[0]
    first_values = (
        expr(f"min_by({name}, {sort_key}) AS {name}") for name in ("day", *spec.labels)
    )
    grouped_forecasts = forecasts_df.filter(isnotnull("sku_id")).groupBy(
        *within, "sku_id"
    )
    return _replace_nan_with_null(
        grouped_forecasts.agg(*first_values, count("*").alias("source_rows"))
    )


def to_lookup_table(
    forecasts_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Unpivot the result of ``get_first_per_product`` to one row per product, horizon and percent."""
    outputs = explode_outputs(
        spec.outputs, percent="{percent}", label="'{label}'", forecast="{label}"
    )
    return forecasts_df.select("*", outputs).select(
        "sku_id", "horizon", "percent", "label", "day", "forecast", "source_rows"
    )


def union_forecasts(
    batches: Mapping[str, DataFrame], spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Union batches by column name without deduplicating, tagging each row with its batch name."""
    tagged_dfs = (
        batch_df.select(lit(name).alias("batch"), *PRODUCT_DAY_KEY, *spec.labels)
        for name, batch_df in batches.items()
    )
    return _replace_nan_with_null(
        reduce(lambda left, right: left.unionByName(right), tagged_dfs)
    )


def audit_forecasts(history_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Count the products with missing or implausible forecasts for each forecast day."""
    crossing_conditions, shrinking_conditions = [], []
    for low, high in permutations(spec.outputs, 2):
        if low.horizon == high.horizon and low.quantile < high.quantile:
            crossing_conditions.append(f"{low.label} > {high.label}")
        if low.quantile == high.quantile and low.horizon < high.horizon:
            shrinking_conditions.append(f"{low.label} > {high.label}")
    quality_checks = {
        "with_missing": " OR ".join(f"{label} IS NULL" for label in spec.labels),
        "with_negative": " OR ".join(f"{label} < 0" for label in spec.labels),
        "with_crossing": " OR ".join(crossing_conditions) or "false",
        "with_shrinking": " OR ".join(shrinking_conditions) or "false",
        "all_zero": " AND ".join(f"{label} = 0" for label in spec.labels),
    }
    violation_counts = (
        count_if(expr(condition)).alias(name)
        for name, condition in quality_checks.items()
    )
    return (
        deduplicate_history(history_df)
        .groupBy("day")
        .agg(count("*").alias("products"), *violation_counts)
    )
