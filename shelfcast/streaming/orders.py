"""Streaming jobs that update daily sales and forecasts from the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
)

from shelfcast.execution import cached
from shelfcast.functions.numbers import total
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.joins import broadcast_if_small, compute_skew_stats
from shelfcast.operators.order_status import aggregate_matched_lines, status_counts
from shelfcast.operators.sales import (
    PRODUCT_DAY_KEY,
    mask_product_names,
    filter_dated_lines,
    first_non_null_by,
)
from shelfcast.plans.inference import forecast_last_day
from shelfcast.sources.files import scratch_folder
from shelfcast.sources.forecast_csv import open_forecast_table
from shelfcast.sources.model_store import load_model
from shelfcast.sources.order_csv import parse_order_lines, split_valid_and_rejected
from shelfcast.sources.text_lines import number_lines
from shelfcast.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_month,
)
from shelfcast.streaming.job import StreamJob, is_new_batch


class OrderFileTotals(StreamJob):
    """Aggregate incoming order exports into daily product totals. Input is ``stream_lines``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._totals = self._table("totals", partition_by_month("day"))
        self._quarantine = self._table("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            scratch_folder(self._spark, "text-lines") as staging_dir,
            cached(
                mask_product_names(
                    parse_order_lines(number_lines(batch_df, staging_dir))
                )
            ) as parsed,
        ):
            orders, rejected = split_valid_and_rejected(parsed)
            if is_new_batch(self._quarantine, batch_id):
                self._quarantine.append(rejected, batch_id=batch_id)
            if is_new_batch(self._totals, batch_id):
                agg_exprs = [
                    total("qty").alias("qty"),
                    F.sum("lines").alias("lines"),
                    F.max("last_order_at").alias("last_order_at"),
                ]
                lines = filter_dated_lines(orders).withColumns(
                    {"lines": lit(1), "last_order_at": col("timestamp")}
                )
                deltas = lines.groupBy(*PRODUCT_DAY_KEY).agg(*agg_exprs)
                self._totals.upsert(
                    deltas, PRODUCT_DAY_KEY, agg_exprs, batch_id=batch_id
                )

    def result(self) -> DataFrame:
        return self._totals.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file, line number and rejection reason."""
        return self._quarantine.read()


def read_order_history(history: VersionedTable, rows: DataFrame) -> DataFrame:
    """Read the records for the orders in ``rows`` from a table hash-partitioned by order ID.

    Only the matching buckets are read, and other orders are filtered out before any shuffle. If
    IDs increase over time, the range predicate also lets the scan skip most files.
    """
    order_ids = rows.select("order_id").distinct()
    in_range = col("order_id").between(
        *rows.agg(F.min("order_id"), F.max("order_id")).first()
    )
    candidates = history.read(history.partitions_of(rows)).filter(in_range)
    return candidates.join(broadcast_if_small(order_ids), "order_id", "left_semi")


class AcceptedSales(StreamJob):
    """Compute accepted daily sales from streams of order lines and order statuses.

    Each batch joins its new lines to all statuses so far, and its new statuses to earlier lines.
    Statuses are stored as counts per order because a stream-stream join would emit every pair of
    a large order from a single task and hold both histories in its state store.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._totals = self._table("totals", partition_by_month("day"))
        self._lines = self._table("lines", partition_by_hash("order_id"))
        self._counts = self._table("status_counts", partition_by_hash("order_id"))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        lines, statuses = streams
        return (
            filter_dated_lines(lines)
            .select("order_id", *PRODUCT_DAY_KEY, "qty")
            .unionByName(
                statuses.select("order_id", "status_id"), allowMissingColumns=True
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(batch_df),
            cached(status_counts(batch_df.filter(isnull("sku_id")))) as counts,
        ):
            lines = batch_df.filter(isnotnull("sku_id")).drop("status_id")
            # Totals must be computed before this batch is appended to either history table.
            if is_new_batch(self._totals, batch_id):
                self._add_to_totals(lines, counts, batch_id)
            for history, rows in ((self._lines, lines), (self._counts, counts)):
                if is_new_batch(history, batch_id):
                    history.append(rows, batch_id=batch_id)

    def _add_to_totals(
        self, lines: DataFrame, counts: DataFrame, batch_id: int
    ) -> None:
        agg_exprs = [F.sum("matches").alias("matches"), F.sum("qty").alias("qty")]

        def aggregate_matches(
            cached_lines: DataFrame, order_counts: DataFrame
        ) -> DataFrame:
            skewed_orders, line_count = compute_skew_stats(cached_lines, "order_id")
            return aggregate_matched_lines(
                cached_lines, order_counts, skewed_orders, line_count
            )

        if not self._totals.exists():
            return self._totals.append(
                aggregate_matches(lines, counts), batch_id=batch_id
            )
        all_counts = (
            counts.unionByName(read_order_history(self._counts, lines))
            .groupBy("order_id")
            .agg(F.sum("records").alias("records"), F.sum("accepted").alias("accepted"))
        )
        with cached(read_order_history(self._lines, counts)) as earlier_lines:
            deltas = (
                aggregate_matches(lines, all_counts)
                .unionByName(aggregate_matches(earlier_lines, counts))
                .groupBy(*PRODUCT_DAY_KEY)
                .agg(*agg_exprs)
            )
            self._totals.upsert(deltas, PRODUCT_DAY_KEY, agg_exprs, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class ForecastRefresh(StreamJob):
    """Publish a full forecast snapshot after each batch of order lines.

    For each product, the state retains only the days in the feature lookback window, plus one
    older day from which the price is forward-filled. It does not grow with history.
    """

    def __init__(self, spark: SparkSession, location: str, model_location: str) -> None:
        super().__init__(spark, location)
        self._model_location = model_location
        self._recent = self._table("recent_days")
        self._published = open_forecast_table(spark, f"{location}/forecasts")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return filter_dated_lines(*streams).select(
            *PRODUCT_DAY_KEY, "timestamp", "price", "qty"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        model = load_model(self._spark, self._model_location)
        kept_days = self._recent.version().properties.get(
            "kept_days", model.spec.lookback
        )
        if model.spec.lookback > kept_days:
            raise ValueError(
                "the model looks back further than this stream has kept; start anew"
            )
        if is_new_batch(self._recent, batch_id):
            recent_days = self._with_batch(batch_df, kept_days)
            self._recent.replace(recent_days, batch_id=batch_id, kept_days=kept_days)
        if is_new_batch(self._published, batch_id):
            daily_sales = self._recent.read().select(
                *PRODUCT_DAY_KEY, "first_priced.price", "qty"
            )
            forecasts = forecast_last_day(daily_sales, model)
            self._published.replace(forecasts, batch_id=batch_id)

    def _with_batch(self, batch_df: DataFrame, kept_days: int) -> DataFrame:
        daily_sales = batch_df.groupBy("day", "sku_id").agg(
            first_non_null_by("price").alias("first_priced"), total("qty").alias("qty")
        )
        if self._recent.exists():
            daily_sales = (
                daily_sales.unionByName(self._recent.read())
                .groupBy(*PRODUCT_DAY_KEY)
                .agg(
                    F.min("first_priced").alias("first_priced"),
                    total("qty").alias("qty"),
                )
            )
        latest_price_window = Window.partitionBy("sku_id", "is_recent").orderBy(
            isnull("first_priced"), desc("day")
        )
        return (
            daily_sales.withColumn(
                "is_recent",
                col("day") > date_sub(DateRange.of(daily_sales).last, kept_days),
            )
            .withColumn("rank", row_number().over(latest_price_window))
            .filter(col("is_recent") | (col("rank") == 1))
            .select(*daily_sales.columns)
        )

    def result(self) -> DataFrame:
        return self._published.read()
