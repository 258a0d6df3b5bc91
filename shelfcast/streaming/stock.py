"""Streaming jobs that derive current stock, recommendations and alerts from stock readings."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, to_date, when

from shelfcast.execution import cached
from shelfcast.functions.dates import month_start
from shelfcast.operators.joins import broadcast_if_small, lookup_join
from shelfcast.operators.replenishment import (
    DEFAULT_REORDER_RULE,
    ReorderRule,
    apply_reorder_rule,
)
from shelfcast.operators.stock import (
    READING_KEY,
    latest_stock,
    low_stock_alerts,
    filter_successful_readings,
)
from shelfcast.sources.versioned import Partitioning, partition_by_month
from shelfcast.streaming.job import StreamJob, is_new_batch

# Returns one row per product, like ``ForecastStore.current``. It is called for every micro-batch,
# so updated forecasts apply to later readings without a restart.
ForecastSource = Callable[[], DataFrame]

_LAST_ALERTS = "last"


class LatestStock(StreamJob):
    """Track the current stock per product. Spark's state store holds one reading per product."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._stock = self._table("stock")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return latest_stock(*streams)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stock.upsert(batch_df, ["sku_id"])

    def result(self) -> DataFrame:
        return self._stock.read()


class ReplenishmentRecommendations(StreamJob):
    """Apply the reorder rule once per reading, using the forecasts current at processing time."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        forecasts: ForecastSource,
        rule: ReorderRule = DEFAULT_REORDER_RULE,
    ) -> None:
        super().__init__(spark, location)
        self._forecasts = forecasts
        self._rule = rule
        self._answers = self._table("answers", partition_by_month("checked_at"))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return filter_successful_readings(*streams)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        recommendations = apply_reorder_rule(
            batch_df.distinct(), self._forecasts(), self._rule
        )
        output_df = recommendations.drop("pessimistic", "optimistic")
        self._answers.append_new(output_df, READING_KEY, "checked_at")

    def result(self) -> DataFrame:
        return self._answers.read()


class LowStockAlerts(StreamJob):
    """Emit one alert when a product becomes low on stock and one when it recovers.

    A late-arriving reading can shift or cancel alerts, so each batch recomputes a product's alerts
    from its earliest new reading, seeded with the last alert before that reading. The latest alert
    per product is stored in a separate partition. Older alerts are scanned only if a new reading
    is at or before its product's latest alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        forecasts: ForecastSource,
        rule: ReorderRule = DEFAULT_REORDER_RULE,
    ) -> None:
        super().__init__(spark, location)
        self._forecasts = forecasts
        self._rule = rule
        self._checks = self._table("checks", partition_by_month("checked_at"))
        month = month_start(to_date("checked_at")).cast("string")
        partition_key = when(col("is_last"), _LAST_ALERTS).otherwise(month)
        self._alerts = self._table("alerts", Partitioning(partition_key, gather=True))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return filter_successful_readings(*streams)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        threshold = col(self._rule.trigger.label).alias("threshold")
        thresholds = self._forecasts().select("sku_id", threshold).dropna()
        readings = lookup_join(batch_df.distinct(), thresholds, ["sku_id"], "inner")
        self._checks.append_new(readings, READING_KEY, "checked_at")
        if not self._alerts.exists():
            self._file((), low_stock_alerts(self._checks.read()), batch_id)
        elif is_new_batch(self._alerts, batch_id):
            with cached(
                batch_df.groupBy("sku_id").agg(F.min("checked_at").alias("since"))
            ) as starts:
                (min_checked_at,) = starts.agg(F.min("since").cast("string")).first()
                if min_checked_at:
                    self._replay(broadcast_if_small(starts), min_checked_at, batch_id)

    def _replay(self, starts: DataFrame, min_checked_at: str, batch_id: int) -> None:
        in_replay_range = coalesce(col("checked_at") >= col("since"), lit(False))
        alerts = self._alerts.read([_LAST_ALERTS]).join(starts, "sku_id")
        if not alerts.filter(in_replay_range).isEmpty():
            alerts = self._alerts.read().join(starts, "sku_id")
        state_columns = ("checked_at", "stock", "threshold")
        latest_exprs = (
            max_by(name, "checked_at").alias(name) for name in state_columns
        )
        seed_alerts = (
            alerts.filter(~in_replay_range).groupBy("sku_id").agg(*latest_exprs)
        )
        readings = (
            self._checks.read_months_from(min_checked_at)
            .join(starts, "sku_id")
            .filter(in_replay_range)
        )
        recomputed = low_stock_alerts(seed_alerts.unionByName(readings.drop("since")))
        stale_partitions = {
            _LAST_ALERTS,
            *self._alerts.partitions_of(alerts.filter(in_replay_range)),
        }
        unchanged = (
            self._alerts.read(stale_partitions)
            .join(starts, "sku_id", "left")
            .filter(~in_replay_range)
        )
        merged = unchanged.drop("is_last").unionByName(
            recomputed.join(starts, "sku_id").filter(in_replay_range)
        )
        self._file(stale_partitions, merged.drop("since"), batch_id)

    def _file(
        self, stale_partitions: Collection[str], alerts: DataFrame, batch_id: int
    ) -> None:
        """Replace stale partitions with ``alerts``, which must include each product's latest."""
        with cached(alerts):
            latest_times = alerts.groupBy("sku_id").agg(
                F.max("checked_at").alias("last_at")
            )
            is_last = (col("checked_at") == col("last_at")).alias("is_last")
            output_df = lookup_join(alerts, latest_times, ["sku_id"]).select(
                *alerts.columns, is_last
            )
            self._alerts.replace_partitions(
                stale_partitions, output_df, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("is_last")
