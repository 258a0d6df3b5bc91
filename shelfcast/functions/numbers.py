"""Numeric column expressions. Missing values are always null, and propagate unless noted."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, nanvl, when

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. NaN means missing in every table, but Spark sorts it above all numbers."""
    return nanvl(value, lit(None).cast("double"))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(value))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def shortfall(target_stock: Column, stock: Column) -> Column:
    """Return the whole units needed to bring ``stock`` up to at least ``target_stock``."""
    return ceil(clip_at_zero(target_stock - stock))


def pinball_loss(actual: Column, forecast: Column, quantile: Column | float) -> Column:
    """Weight the absolute error by ``quantile`` for under-forecasts, else by ``1 - quantile``."""
    error = actual - forecast
    return F.abs(error) * when(error > 0, quantile).otherwise(1 - quantile)


def parse_integer(text: Column) -> Column:
    """Parse plain digits as a bigint; null for anything else, including padding and overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double; null for words, decimal commas and padding."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < math.inf), number)
