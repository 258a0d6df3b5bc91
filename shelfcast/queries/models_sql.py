"""DuckDB SQL equivalents of the queries in ``shelfcast.queries.models`` that need no training."""

from shelfcast.queries.features_sql import (
    FEATURE_NAMES,
    FEATURES_CTE,
    ZERO_FILLED_FEATURES,
)
from shelfcast.queries.sales_sql import PANEL_CTE, PARSED_EXPORTS_CTE, build_panel_cte

OUTPUTS = [(horizon, percent) for percent in (10, 50, 90) for horizon in (7, 14, 21)]
LABELS = [f"pred_{horizon}d_q{percent}" for horizon, percent in OUTPUTS]

OUTPUT_GRID_CTE = f"""
outputs AS (
    SELECT percent / 100 AS quantile, horizon, percent
    FROM (VALUES {", ".join(map(str, OUTPUTS))}) AS listed(horizon, percent)
)"""


def pinball_loss_sql(actual: str, forecast: str) -> str:
    """Return a SQL expression for the pinball loss at the level in the ``quantile`` column."""
    return f"abs({actual} - {forecast}) * if({actual} > {forecast}, quantile, 1 - quantile)"


_LINEAR_PREDICTION_SQL = "intercept + " + " + ".join(
    f"coefficients[{n}] * {name}"
    for n, name in enumerate(["price", "qty", *FEATURE_NAMES], 1)
)


def _forecasts_sql(input_table: str) -> str:
    def build_forecast_column(horizon: int, percent: int) -> str:
        filter_clause = f"FILTER (horizon = {horizon} AND quantile = {percent / 100})"
        forecast_expr = f"if(count(*) {filter_clause} = 0, 0, max({_LINEAR_PREDICTION_SQL}) {filter_clause})"
        return f"{forecast_expr} AS pred_{horizon}d_q{percent}"

    columns = ",\n".join(build_forecast_column(*output) for output in OUTPUTS)
    return f"""
SELECT sku_id, day, {columns}
FROM {input_table} LEFT JOIN saved_models USING (sku_id) GROUP BY sku_id, day"""


_CASES_CTE = """
cases AS (
    SELECT * FROM (
        SELECT *, unnest([7, 14, 21]) AS horizon, unnest([next_7d, next_14d, next_21d]) AS actual
        FROM training
    ) JOIN outputs USING (horizon)
)"""

EXPORTED_FEATURES = f"""
WITH {PARSED_EXPORTS_CTE}, {build_panel_cte("exported_orders")}, {FEATURES_CTE} SELECT * FROM features"""

PREDICT_QUANTILES = f"WITH {PANEL_CTE}, {FEATURES_CTE} {_forecasts_sql('features')}"

FORECAST_REFRESH_STREAM = f"""
WITH {PANEL_CTE}, {FEATURES_CTE},
inputs AS (
    SELECT sku_id, day, coalesce(price, 0) AS price, qty, {ZERO_FILLED_FEATURES}
    FROM features WHERE day = (SELECT last_day FROM span)
)
{_forecasts_sql("inputs")}"""

INFERENCE_JOB = f"""
WITH {PARSED_EXPORTS_CTE}, {build_panel_cte("exported_orders")}, {FEATURES_CTE},
first_in_file AS (
    SELECT sku_id, day, first(price ORDER BY file_name, line_no) AS first_price
    FROM dated WHERE price IS NOT NULL GROUP BY ALL
),
inputs AS (
    SELECT sku_id, day, coalesce(first_price, 0) AS price, qty, {ZERO_FILLED_FEATURES}
    FROM features LEFT JOIN first_in_file USING (sku_id, day)
    WHERE day = (SELECT last_day FROM span)
)
{_forecasts_sql("inputs")}"""

CONSTANT_QUANTILE_MODELS = f"""
WITH {PANEL_CTE}, {FEATURES_CTE}, {OUTPUT_GRID_CTE}, {_CASES_CTE},
constants AS (
    SELECT sku_id, horizon, quantile,
           list(actual ORDER BY actual)[(count(*) * percent + 99) // 100] AS forecast
    FROM cases GROUP BY sku_id, horizon, quantile, percent
)
SELECT sku_id, horizon, quantile, count(*) AS fit_rows, forecast,
       avg({pinball_loss_sql("actual", "forecast")}) AS fit_loss
FROM cases JOIN constants USING (sku_id, horizon, quantile) GROUP BY ALL"""

SAVED_MODEL_EVALUATION = f"""
WITH {PANEL_CTE}, {FEATURES_CTE}, {OUTPUT_GRID_CTE}, {_CASES_CTE},
scored AS (
    SELECT quantile, horizon, actual, intercept, coalesce({_LINEAR_PREDICTION_SQL}, 0) AS forecast
    FROM cases LEFT JOIN saved_models USING (sku_id, horizon, quantile)
    WHERE day >= (SELECT max(day) - 30 FROM training)
)
SELECT quantile, horizon, count(actual) AS test_rows, count(actual) - count(intercept) AS cold_rows,
       avg({pinball_loss_sql("actual", "forecast")}) AS avg_quantile_loss
FROM outputs LEFT JOIN scored USING (quantile, horizon) GROUP BY ALL"""

MANUAL_BASELINE_FORECAST = f"""
WITH {PANEL_CTE},
means AS (
    SELECT sku_id, unnest([7, 14, 21]) AS horizon, max(day) AS day,
           CASE WHEN count(*) = 60 THEN avg(qty) END AS qty_60d_avg
    FROM gapped WHERE day > (SELECT last_day - 60 FROM span) GROUP BY sku_id
)
SELECT *, qty_60d_avg * horizon * 1.2 AS forecast FROM means"""

SALES_BY_CATEGORY_AND_HORIZON = f"""
WITH {PANEL_CTE}, {FEATURES_CTE},
on_sale AS (
    SELECT category, unnest([7, 14, 21]) AS horizon, unnest([next_7d, next_14d, next_21d]) AS sold
    FROM features f LEFT JOIN sku_settings USING (sku_id)
    WHERE day >= (SELECT min(day) FROM daily d WHERE d.sku_id = f.sku_id)
)
SELECT category, horizon, list(sold ORDER BY sold) AS sold
FROM on_sale WHERE sold IS NOT NULL GROUP BY ALL"""
