"""Calendar utilities and gap filling for days on which a product had no sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.functions.dates import date_range
from shelfcast.functions.numbers import null_to_zero


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range whose bounds are column expressions, so query plans stay lazy."""

    first: Column
    last: Column

    @classmethod
    def of(cls, df: DataFrame) -> DateRange:
        """Return the range from the minimum to the maximum ``day`` in ``df``."""
        return cls(df.agg(F.min("day")).scalar(), df.agg(F.max("day")).scalar())

    def head(self, days: int) -> DateRange:
        """Return the first ``days`` days, or the whole range if it is shorter."""
        return DateRange(self.first, least(self.last, date_add(self.first, days - 1)))

    def tail(self, days: int) -> DateRange:
        """Return the last ``days`` days, or the whole range if it is shorter."""
        return DateRange(greatest(self.first, date_sub(self.last, days - 1)), self.last)


def observed_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``day`` values in ``df``, without filling gaps."""
    return df.select("day").dropna().distinct()


def contiguous_calendar(df: DataFrame) -> DataFrame:
    """Return every date from the minimum to the maximum ``day`` in ``df``."""
    range_df = df.agg(date_range(F.min("day"), F.max("day")).alias("days"))
    return range_df.select(explode("days").alias("day"))


def fill_calendar(
    daily_df: DataFrame, span: DateRange | None = None, carry: bool = True
) -> DataFrame:
    """Return one row per product and day in ``span``, which defaults to the full history.

    ``daily_df`` has one row per product and day with order lines. Added days have ``qty`` 0. All
    other columns are attributes: with ``carry``, missing values are forward-filled, then
    backfilled; otherwise they stay null.

    Each row is exploded within its partition up to the product's next row. The much larger result
    is never joined or shuffled, and is already partitioned for per-product windows and model fits.
    """
    return explode_date_ranges(stretches(daily_df, span, carry), daily_df, carry)


def _attribute_columns(daily_df: DataFrame) -> list[str]:
    return [name for name in daily_df.columns if name not in ("sku_id", "day", "qty")]


def stretches(daily_df: DataFrame, span: DateRange | None, carry: bool) -> DataFrame:
    """Convert each row to an interval of ``length`` days starting at ``since``, clipped to ``span``.

    A product's first interval also covers the days before its first row. ``own_offset`` is the
    offset of the source row's day from ``since``; if that day is outside ``span``, ``qty`` is 0.
    ``total`` is the product's cumulative sum of ``qty``.
    """
    span = span or DateRange.of(daily_df)
    product_window = Window.partitionBy("sku_id").orderBy("day")
    cumulative_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fill_attribute(name: str) -> Column:
        return coalesce(
            F.last(name, True).over(cumulative_window),
            F.first(name, True).over(full_window),
        )

    unclipped_df = repartition_by_keys(daily_df, "sku_id").withColumns(
        {
            "since": when(lag("day").over(product_window).isNotNull(), col("day")),
            "until": date_sub(lead("day").over(product_window), 1),
            "total": null_to_zero(F.sum("qty").over(cumulative_window)),
            **{
                name: fill_attribute(name)
                for name in _attribute_columns(daily_df)
                if carry
            },
        }
    )
    start_day = greatest("since", span.first)
    end_day = least("until", span.last)
    return unclipped_df.select(
        "sku_id",
        *_attribute_columns(daily_df),
        null_to_zero(when(col("day").between(span.first, span.last), col("qty"))).alias(
            "qty"
        ),
        "total",
        start_day.alias("since"),
        (datediff(end_day, start_day) + 1).alias("length"),
        datediff("day", start_day).alias("own_offset"),
    ).filter("length > 0")


def explode_date_ranges(
    intervals_df: DataFrame, daily_df: DataFrame, carry: bool
) -> DataFrame:
    """Explode the intervals from ``stretches`` to one row per day, keeping any added columns."""
    attribute_cols = _attribute_columns(daily_df)
    is_source_day = col("offset") == col("own_offset")
    return intervals_df.selectExpr(
        "*", "explode(sequence(0, length - 1)) AS offset"
    ).select(
        date_add("since", "offset").alias("day"),
        "sku_id",
        *(
            name if carry else when(is_source_day, col(name)).alias(name)
            for name in attribute_cols
        ),
        when(is_source_day, col("qty")).otherwise(0).alias("qty"),
        *intervals_df.drop(
            *daily_df.columns, "total", "since", "length", "own_offset"
        ).columns,
    )


def fill_missing_weeks(weekly_df: DataFrame) -> DataFrame:
    """Add zero-filled rows for missing weeks to a table with one row per week, keyed by ``day``."""
    metric_cols = [name for name in weekly_df.columns if name != "day"]
    collected_df = weekly_df.agg(
        date_range(F.min("day"), F.max("day"), step=7).alias("weeks"),
        map_from_entries(collect_list(struct("day", struct(*metric_cols)))).alias(
            "known"
        ),
    )
    week_metrics = try_element_at("known", "day")
    return collected_df.withColumn("day", explode("weeks")).select(
        "day", *(null_to_zero(week_metrics[name]).alias(name) for name in metric_cols)
    )
