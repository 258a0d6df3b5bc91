"""Build the training, test and scoring datasets."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, date_sub, expr, lit

from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.calendar import DateRange
from shelfcast.operators.sales import filter_dated_lines, aggregate_recent_totals
from shelfcast.operators.series import fill_calendar_with_windows, add_revenue
from shelfcast.specs import DEFAULT_SPEC, TEST_DAYS, ModelSpec


class TrainTestSplit(NamedTuple):
    """A time-based split: training rows before ``cutoff`` and test rows on or after it."""

    train: DataFrame
    test: DataFrame
    cutoff: Column

    def labelled(self) -> DataFrame:
        """Union the training and test sets, adding ``cutoff`` and ``split`` columns."""
        train_df = self.train.withColumns(
            {"cutoff": self.cutoff, "split": lit("train")}
        )
        test_df = self.test.withColumns({"cutoff": self.cutoff, "split": lit("test")})
        return train_df.unionByName(test_df)


def build_feature_table(
    daily_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC, span: DateRange | None = None
) -> DataFrame:
    """Compute features and targets for each product-day in ``span``; incomplete windows are null."""
    features_df = fill_calendar_with_windows(
        daily_df, spec.features, spec.targets, span=span
    )
    return add_revenue(features_df) if "revenue" in spec.inputs else features_df


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def build_training_set(
    daily_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC, span: DateRange | None = None
) -> DataFrame:
    """Return the rows of ``build_feature_table`` with no missing values, including name and price.

    A product's attributes are either filled across its whole history or null throughout, so window
    completeness depends only on the date. Each product's rows are contiguous in one partition.
    """
    span = span or DateRange.of(daily_df)
    first_day = date_add(span.first, spec.lookback - 1)
    last_day = date_sub(span.last, spec.lookahead)
    is_complete = all_not_null(*daily_df.columns) & col("day").between(
        first_day, last_day
    )
    return build_feature_table(daily_df, spec, span).filter(is_complete)


def split_at_date(
    df: DataFrame, cutoff: Column | datetime.date | str
) -> TrainTestSplit:
    """Split into training and test sets using the same cutoff date for all products."""
    cutoff = lit(cutoff).cast("date")
    return TrainTestSplit(
        df.filter(col("day") < cutoff), df.filter(col("day") >= cutoff), cutoff
    )


def split_last_days(df: DataFrame, test_days: int = TEST_DAYS) -> TrainTestSplit:
    """Split ``test_days`` before the last day, so that ``test_days + 1`` dates are held out.

    The target windows of the last training rows overlap the test period.
    """
    return split_at_date(df, date_sub(DateRange.of(df).last, test_days))


def holdout_split(
    daily_df: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    test_days: int = TEST_DAYS,
    span: DateRange | None = None,
) -> TrainTestSplit:
    """Split the training set like ``split_last_days``, without computing all features three times.

    The last complete day is derived from the date range, and the test set needs only recent days.
    """
    span = span or DateRange.of(daily_df)
    cutoff = date_sub(span.last, spec.lookahead + test_days)
    recent_span = span.tail(spec.lookback + test_days + spec.lookahead)
    return TrainTestSplit(
        split_at_date(build_training_set(daily_df, spec, span), cutoff).train,
        split_at_date(build_training_set(daily_df, spec, recent_span), cutoff).test,
        cutoff,
    )


def scoring_set(
    lines_df: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    order_by: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Build each product's model inputs for the last day in ``lines_df``, filling nulls with 0.

    The price is that day's first by ``order_by``, so a product with no sales that day has price 0.
    """
    span = DateRange.of(filter_dated_lines(lines_df)).tail(spec.lookback)
    return _last_day_inputs(
        aggregate_recent_totals(lines_df, span, order_by), spec, span, carry=False
    )


def build_forward_filled_scoring_set(
    daily_df: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the same inputs as ``scoring_set``, but forward-fill prices to match training."""
    return _last_day_inputs(
        daily_df, spec, DateRange.of(daily_df).tail(spec.lookback), carry=True
    )


def _last_day_inputs(
    daily_df: DataFrame, spec: ModelSpec, span: DateRange, carry: bool
) -> DataFrame:
    features_df = fill_calendar_with_windows(
        daily_df.drop("sku"), spec.features, span=span, carry=carry
    )
    last_day_df = add_revenue(features_df.filter(col("day") == span.last))
    return last_day_df.select(
        "sku_id", "day", *(null_to_zero(name).alias(name) for name in spec.inputs)
    )
