"""Tables updated incrementally from nightly loads, without rescanning the order history.

A load is the set of order lines sharing one ``loaded_at``. It may include late-arriving lines
for much earlier days.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    row_number,
    to_date,
    when,
)

from shelfcast.execution import cached, repartition_by_keys
from shelfcast.functions.dates import date_range, moment, month_start
from shelfcast.functions.numbers import null_to_zero, total
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sales import PRODUCT_DAY_KEY, filter_dated_lines
from shelfcast.operators.windows import add_windows
from shelfcast.sources.versioned import Partitioning, VersionedTable, partition_by_month
from shelfcast.specs import DEFAULT_SPEC, ModelSpec

_PATCHES = "patches"


def split_latest_load(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into all earlier loads and the latest load."""
    max_loaded_at = moment(lines_df.agg(F.max("loaded_at").cast("string")).first()[0])
    return lines_df.filter(col("loaded_at") < max_loaded_at), lines_df.filter(
        col("loaded_at") == max_loaded_at
    )


class _LoadTrackedTable:
    """A table that tracks which loads have been merged into it.

    The load log is written first and takes effect only when the table's commit references its
    version, so a failure at any point neither loses a load nor applies it twice.
    """

    def __init__(
        self, spark: SparkSession, location: str, partitioning: Partitioning
    ) -> None:
        self._rows = VersionedTable(spark, f"{location}/rows", partitioning)
        self._loads = VersionedTable(spark, f"{location}/loads")

    def _admit(self, lines_df: DataFrame) -> tuple[DataFrame, int]:
        """Record unmerged loads in the load log, and return their lines and the new log version."""
        loads_df = lines_df.select("loaded_at")
        merged_version = self._rows.version().properties.get("loads")
        if merged_version:
            merged_loads_df = self._loads.read(
                version=self._loads.version(merged_version)
            )
            lines_df = lookup_join(
                lines_df, merged_loads_df, ["loaded_at"], "left_anti"
            )
            loads_df = loads_df.unionByName(merged_loads_df)
        self._loads.replace(loads_df.distinct())
        return lines_df, self._loads.version().number


class DailyTotals(_LoadTrackedTable):
    """Total units and line counts for each product-day that has order lines."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, partition_by_month("day"))

    def read(self) -> DataFrame:
        return self._rows.read()

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert complete loads, rewriting only the affected month partitions."""
        new_lines_df, loads_version = self._admit(lines_df)
        delta_df = (
            filter_dated_lines(new_lines_df)
            .groupBy(*PRODUCT_DAY_KEY)
            .agg(
                total("qty").alias("qty"),
                count("*").alias("lines"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        merge_aggs = [
            F.sum("qty").alias("qty"),
            F.sum("lines").alias("lines"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        self._rows.upsert(delta_df, PRODUCT_DAY_KEY, merge_aggs, loads=loads_version)


class FeatureStore(_LoadTrackedTable):
    """Daily ``qty`` with its features and targets for every product and calendar day.

    Most nightly loads include late-arriving lines for old months, so the store is merge-on-read:
    a refresh appends only the changed rows as a numbered ``patch``, and reads take each row's
    latest patch. After ``max_patches`` refreshes, the patches are compacted into their month
    partitions, where ``patch`` is 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: ModelSpec = DEFAULT_SPEC,
        max_patches: int = 30,
    ) -> None:
        windows = (*spec.features, *spec.targets)
        if unsupported := [window.name for window in windows if window.column != "qty"]:
            raise ValueError(
                f"the feature store keeps only qty, which is not enough for {unsupported}"
            )
        month = month_start("day").cast("string")
        partition_expr = when(col("patch") > 0, _PATCHES).otherwise(month)
        super().__init__(spark, location, Partitioning(partition_expr))
        self._spec = spec
        self._max_patches = max_patches
        self._columns = [*PRODUCT_DAY_KEY, "qty", *(window.name for window in windows)]

    def read(self, since: date = date.min) -> DataFrame:
        """Return the current rows, optionally limited to days on or after ``since``."""
        months = [
            name
            for name in self._rows.version().folders
            if name >= since.isoformat()[:7]
        ]
        return self._patched(months).filter(
            col("day") >= lit(since.isoformat()).cast("date")
        )

    def _patched(self, months: Collection[str]) -> DataFrame:
        version = self._rows.version()
        patches_df = self._rows.read([_PATCHES], version)
        patch_rank = row_number().over(
            Window.partitionBy(*PRODUCT_DAY_KEY).orderBy(desc("patch"))
        )
        latest_df = patches_df.withColumn("recency", patch_rank).filter("recency = 1")
        base_df = self._rows.read(set(months) - {_PATCHES}, version)
        unpatched_df = base_df.join(patches_df, PRODUCT_DAY_KEY, "left_anti")
        return unpatched_df.select(*self._columns).union(
            latest_df.select(*self._columns)
        )

    def _fold_patches(self) -> None:
        patches_df = self._rows.read([_PATCHES]).withColumn("patch", lit(0))
        months = self._rows.partitions_of(patches_df)
        compacted_df = self._patched(months).withColumn("patch", lit(0))
        properties = {**self._rows.version().properties, "patches": 0}
        self._rows.replace_partitions({*months, _PATCHES}, compacted_df, **properties)

    def refresh(self, lines_df: DataFrame) -> DataFrame:
        """Merge complete loads and return the rows written."""
        if self._rows.version().properties.get("patches", 0) >= max(
            self._max_patches, 1
        ):
            self._fold_patches()
        by_load = lines_df.groupBy(
            "loaded_at", "sku_id", to_date("timestamp").alias("day")
        )
        with cached(by_load.agg(total("qty").alias("qty"))) as load_totals_df:
            new_totals_df, loads_version = self._admit(load_totals_df)
            delta_df = (
                new_totals_df.dropna()
                .groupBy(*PRODUCT_DAY_KEY)
                .agg(F.sum("qty").alias("qty"))
            )
            return self._add(delta_df, loads_version)

    def _add(self, delta_df: DataFrame, loads_version: int) -> DataFrame:
        old_properties = self._rows.version().properties
        old_span = [date.fromisoformat(day) for day in old_properties.get("span", [])]
        delta_span = [
            day for day in delta_df.agg(F.min("day"), F.max("day")).first() if day
        ]
        bounds = old_span + delta_span
        new_span = [min(bounds), max(bounds)] if bounds else []
        patch_number = old_properties["patches"] + 1 if old_span else 0
        if old_span:
            first_changes_df = self._first_touched_days(delta_df, old_span, new_span)
            features_df = self._affected_rows(
                delta_df, first_changes_df, min([old_span[1], *delta_span]), new_span
            )
        else:
            features_df = build_feature_table(delta_df, self._spec).select(
                *self._columns
            )
        properties = {
            "loads": loads_version,
            "span": [day.isoformat() for day in new_span],
            "patches": patch_number,
        }
        self._rows.append(
            features_df.withColumn("patch", lit(patch_number)), **properties
        )
        written_df = self._rows.read([_PATCHES] if patch_number else None)
        return written_df.filter(col("patch") == patch_number).drop("patch")

    def _affected_rows(
        self,
        delta_df: DataFrame,
        first_changes_df: DataFrame,
        first_change: date,
        new_span: list[date],
    ) -> DataFrame:
        """Recompute the rows whose windows include a new day or a day whose ``qty`` changed."""
        spec = self._spec
        context_days = spec.lookback - 1 + spec.lookahead
        history_df = self.read(since=first_change - timedelta(days=context_days))
        history_df = history_df.join(
            first_changes_df.select("sku_id"), "sku_id", "left_semi"
        )
        old_qty_df = history_df.select(*PRODUCT_DAY_KEY, col("qty").alias("old"))

        days = date_range(
            greatest(date_sub("day", context_days), lit(new_span[0])), lit(new_span[1])
        )
        date_spine_df = first_changes_df.select("sku_id", explode(days).alias("day"))
        panel_df = (
            date_spine_df.join(old_qty_df, PRODUCT_DAY_KEY, "left")
            .join(delta_df, PRODUCT_DAY_KEY, "left")
            .select(
                *PRODUCT_DAY_KEY,
                (null_to_zero("old") + null_to_zero("qty")).alias("qty"),
                (isnull("old") | (null_to_zero("qty") != 0)).alias("touched"),
            )
        )
        product_window = Window.partitionBy("sku_id").orderBy("day")
        frame = product_window.rowsBetween(1 - spec.lookback, spec.lookahead)
        return (
            add_windows(
                repartition_by_keys(panel_df, "sku_id"), spec.features, spec.targets
            )
            .withColumn("affected", F.max("touched").over(frame))
            .filter("affected")
            .select(*self._columns)
        )

    def _first_touched_days(
        self, delta_df: DataFrame, old_span: list[date], new_span: list[date]
    ) -> DataFrame:
        """Return each changed product's earliest ``day`` that is new or has new lines."""
        existing_skus_df = self.read(since=old_span[1]).select("sku_id")
        new_skus_df = delta_df.select("sku_id").join(
            existing_skus_df, "sku_id", "left_anti"
        )
        changed_df = delta_df.select(*PRODUCT_DAY_KEY).unionByName(
            new_skus_df.withColumn("day", lit(new_span[0]))
        )
        if new_span != old_span:
            first_new_day = (
                new_span[0]
                if new_span[0] < old_span[0]
                else old_span[1] + timedelta(days=1)
            )
            changed_df = changed_df.unionByName(
                existing_skus_df.withColumn("day", lit(first_new_day))
            )
        return changed_df.groupBy("sku_id").agg(F.min("day").alias("day"))
