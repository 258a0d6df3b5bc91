"""Exogenous features: product categories, promotions and competitor prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from shelfcast.execution import disable_broadcast, repartition_by_keys
from shelfcast.functions.dates import date_range
from shelfcast.functions.numbers import nan_to_null, null_to_zero
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.sales import PRODUCT_DAY_KEY

MARKET_INPUTS = ("discount_pct", "promo_days_next_7d", "price_ratio")
PROMOTION_LOOKAHEAD_DAYS = 7
OFFER_TTL_DAYS = 30
# The joins sort each task's gap-filled rows; two years of data for this many products is about 130 MB.
PRODUCTS_PER_TASK = 1_000

_VALUES_WITH_GAPS_SQL = """flatten(transform(known, (entry, n) -> concat(
    array_repeat(NULL, coalesce(datediff(entry.day, get(known, n - 1).day) - 1, 0)),
    array(entry.values))))"""


def with_category(df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Add each product's ``category``; null for products without settings."""
    return df.join(settings_df.select("sku_id", "category"), "sku_id", "left")


def daily_promotion_features(promotions_df: DataFrame, span: DateRange) -> DataFrame:
    """Compute the maximum discount and the number of upcoming promotion days per product and day.

    Only days during a promotion or within ``PROMOTION_LOOKAHEAD_DAYS`` before one are returned.
    """
    lookahead_end = date_add(span.last, PROMOTION_LOOKAHEAD_DAYS)
    promo_days = date_range(
        greatest("start_day", span.first), least("end_day", lookahead_end)
    )
    grouped_promotions = promotions_df.groupBy("sku_id", "start_day", "end_day")
    daily_discounts_df = (
        repartition_by_keys(
            grouped_promotions.agg(
                F.max(null_to_zero("discount_pct")).alias("discount")
            ),
            "sku_id",
        )
        .withColumn("covered_day", explode(promo_days))
        .groupBy("sku_id", "covered_day")
        .agg(F.max("discount").alias("discount"))
    )
    days_ahead = col("ahead")
    return (
        daily_discounts_df.withColumn(
            "ahead", explode(sequence(lit(0), lit(PROMOTION_LOOKAHEAD_DAYS)))
        )
        .groupBy("sku_id", date_sub("covered_day", days_ahead).alias("day"))
        .agg(
            F.max(when(days_ahead == 0, col("discount"))).alias("discount_pct"),
            count_if(days_ahead > 0).cast("int").alias("promo_days_next_7d"),
        )
    )


def daily_competitor_prices(
    offers_df: DataFrame, span: DateRange, ttl_days: int = OFFER_TTL_DAYS
) -> DataFrame:
    """Return the lowest of the competitors' latest prices for each product and day.

    A competitor's last offer of the day is valid until its next offer, for at most ``ttl_days`` days.
    """
    latest_then_lowest = struct("seen_at", -col("price"))
    closing_prices_df = (
        offers_df.filter(isnotnull("sku_id") & (nan_to_null("price") > 0))
        .groupBy("sku_id", "competitor", to_date("seen_at").alias("seen_on"))
        .agg(max_by("price", latest_then_lowest).alias("price"))
    )
    competitor_window = Window.partitionBy("sku_id", "competitor").orderBy("seen_on")
    next_offer_day = lead("seen_on").over(competitor_window)
    valid_until = least(date_sub(next_offer_day, 1), date_add("seen_on", ttl_days - 1))
    valid_days = date_range(greatest("seen_on", span.first), least("until", span.last))
    return (
        repartition_by_keys(closing_prices_df, "sku_id")
        .withColumn("until", valid_until)
        .withColumn("day", explode(valid_days))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.min("price").alias("competitor_price"))
    )


def _join_on_product_day(df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Left join on product and day while keeping both sides partitioned by product only.

    Each product's rows in ``features_df`` are collected into one array, with at most one element
    per calendar day. Rows in ``df`` index into that array by day offset.
    """
    feature_cols = features_df.drop(*PRODUCT_DAY_KEY).columns
    entry = struct("day", struct(*feature_cols).alias("values"))
    series_df = (
        features_df.groupBy("sku_id")
        .agg(sort_array(collect_list(entry)).alias("known"))
        .selectExpr(
            "sku_id", "known[0].day AS _since", f"{_VALUES_WITH_GAPS_SQL} AS _series"
        )
    )
    day_features = get("_series", datediff("day", "_since"))
    joined_df = repartition_by_keys(df, "sku_id").join(
        disable_broadcast(series_df), "sku_id", "left"
    )
    return joined_df.select(
        *df.columns, *(day_features[name].alias(name) for name in feature_cols)
    )


def add_market_features(
    df: DataFrame, promotions_df: DataFrame, offers_df: DataFrame, span: DateRange
) -> DataFrame:
    """Add promotion and competitor features to product-days that have a price and lie within ``span``.

    Promotions and offers are repartitioned by product before being exploded to daily rows.
    """
    with_promotions_df = _join_on_product_day(
        df, daily_promotion_features(promotions_df, span)
    )
    with_promotions_df = with_promotions_df.fillna(
        0, subset=["discount_pct", "promo_days_next_7d"]
    )
    with_prices_df = _join_on_product_day(
        with_promotions_df, daily_competitor_prices(offers_df, span)
    )
    return with_prices_df.withColumn(
        "price_ratio", col("price") / col("competitor_price")
    )
