"""Backtest weekly forecasts and simulate the resulting purchases on historical data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from shelfcast.functions import regression
from shelfcast.functions.arrow import to_matrix
from shelfcast.functions.dates import week_ending
from shelfcast.functions.labels import explode_outputs
from shelfcast.functions.numbers import clip_at_zero, null_to_zero, shortfall
from shelfcast.operators.features import build_feature_table, all_not_null
from shelfcast.operators.missed_profits import WEEKLY_MEDIAN, missed_profit
from shelfcast.operators.models import reported_loss
from shelfcast.specs import QUANTILES, DEFAULT_SPEC, ModelSpec, Output

# Adjacent cutoffs share most of their training rows, so batching them adds little overhead.
_CUTOFFS_PER_SOLVE = 16

_TOTAL_COLUMNS = ("bought", "sold", "lost", "short_weeks")


def backtest_weekly_forecasts(
    daily: DataFrame, spec: ModelSpec = DEFAULT_SPEC, output: Output = WEEKLY_MEDIAN
) -> DataFrame:
    """Refit the model and forecast ``output`` at every Sunday cutoff with a known actual value.

    To avoid leakage, each fit uses only the rows whose targets were all known at the cutoff. A
    product's daily rows are shuffled to a single task once, rather than once per cutoff.
    """
    feature_cols = list(spec.inputs)
    lookahead = spec.lookahead
    target, quantile = output.target, output.quantile

    def backtest_product(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        history = table.filter(table["complete"])
        cutoffs = table.filter(table["cutoff"])
        train_sizes = np.searchsorted(
            history["day"].to_numpy(),
            cutoffs["day"].to_numpy() - lookahead,
            side="right",
        )
        x_train = to_matrix(history, feature_cols).T
        y_train = to_matrix(history, [target])
        x_test = to_matrix(cutoffs, feature_cols).T
        forecast = np.zeros(len(train_sizes))
        loss = np.zeros(len(train_sizes))
        for start in range(
            np.count_nonzero(train_sizes == 0), len(train_sizes), _CUTOFFS_PER_SOLVE
        ):
            batch = slice(start, start + _CUTOFFS_PER_SOLVE)
            batch_size = len(train_sizes[batch])
            max_train_size = train_sizes[batch][-1]
            parameters, loss[batch] = regression.fit(
                x_train[:max_train_size],
                y_train[:, :max_train_size].repeat(batch_size, axis=0),
                np.full(batch_size, quantile),
                weights=(np.arange(max_train_size) < train_sizes[batch, None]).astype(
                    float
                ),
            )
            forecast[batch] = parameters[:, 0] + (
                parameters[:, 1:] * x_test[batch]
            ).sum(axis=1)
        return pa.table(
            {
                "sku_id": cutoffs["sku_id"],
                "day": cutoffs["day"],
                "fit_rows": train_sizes,
                "fit_loss": pa.array(loss, mask=train_sizes == 0),
                "price": cutoffs["price"],
                "sales": cutoffs[target],
                "forecast": forecast,
            }
        )

    features = build_feature_table(daily, spec)
    flagged = features.select(
        *dict.fromkeys(["sku_id", "day", "price", *feature_cols, target]),
        all_not_null(*features.columns).alias("complete"),
        ((week_ending("day") == col("day")) & isnotnull(target)).alias("cutoff"),
    )
    forecasts = flagged.groupBy("sku_id").applyInArrow(
        backtest_product,
        "sku_id bigint, day date, fit_rows bigint, fit_loss double, price double, sales double, "
        "forecast double",
    )
    return forecasts.select(
        "sku_id",
        "day",
        "fit_rows",
        reported_loss("fit_loss"),
        "price",
        col("sales").cast("bigint"),
        col("forecast").alias(output.label),
        missed_profit("sales", "forecast", "price").alias("missed_profit"),
    )


def simulate_weekly_purchases(
    forecasts: DataFrame, quantiles: tuple[float, ...] = QUANTILES
) -> DataFrame:
    """Simulate replenishing stock up to the forecast each week, per product and service level.

    ``forecasts`` has one row per product and forecast day, with the seven-day forecasts and
    ``next_7d``. Lead time is zero, unmet demand is lost and unsold stock carries over.
    """
    outputs = [Output(7, quantile) for quantile in quantiles]
    week_struct = struct(
        "day", outputs[0].target, *(output.label for output in outputs)
    )
    products = forecasts.groupBy("sku_id").agg(
        sort_array(collect_list(week_struct)).alias("steps")
    )
    scenarios = products.select(
        "sku_id",
        explode_outputs(outputs, wanted="steps.{label}", sales="steps.{target}"),
    )

    def simulate_week(acc: Column, week: Column) -> Column:
        on_hand = acc["bought"] - acc["sold"]
        demand = clip_at_zero(week["sales"])
        bought = null_to_zero(shortfall(week["wanted"], on_hand))
        lost = greatest(demand - on_hand - bought, lit(0))
        deltas = zip(
            _TOTAL_COLUMNS, (bought, demand - lost, lost, (lost > 0).cast("bigint"))
        )
        return struct(*((acc[name] + delta).alias(name) for name, delta in deltas))

    initial_totals = struct(
        *(lit(0).cast("bigint").alias(name) for name in _TOTAL_COLUMNS)
    )
    results = scenarios.select(
        "sku_id",
        "quantile",
        size("sales").cast("bigint").alias("weeks"),
        aggregate(arrays_zip("wanted", "sales"), initial_totals, simulate_week).alias(
            "end"
        ),
    )
    final_stock = col("end.bought") - col("end.sold")
    return results.select(
        "sku_id", "quantile", "weeks", "end.*", final_stock.alias("final_stock")
    )
