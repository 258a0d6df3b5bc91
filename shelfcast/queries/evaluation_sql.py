"""DuckDB reference SQL for the deterministic queries in ``shelfcast.queries.evaluation``."""

from shelfcast.queries.models_sql import (
    LABELS,
    OUTPUT_GRID_CTE,
    OUTPUTS,
    pinball_loss_sql,
)
from shelfcast.queries.sales_sql import PANEL_CTE, PRICE_SQL, nan_to_null_sql

FORECASTS_WITHOUT_NAN = ", ".join(
    f"{nan_to_null_sql(label)} AS {label}" for label in LABELS
)


def _units_sold_sql(start: int, end: int) -> str:
    return f"""(SELECT coalesce(sum(qty), 0)::BIGINT FROM daily d
            WHERE d.sku_id = h.sku_id AND d.day BETWEEN h.day + ({start}) AND h.day + ({end}))"""


def _actual_sql(days: int) -> str:
    is_complete = f"day + {days} <= (SELECT last_day FROM span)"
    return (
        f"CASE WHEN {is_complete} THEN {_units_sold_sql(1, days)} END AS next_{days}d"
    )


_HISTORY_CTE = f"""
history AS (
    SELECT DISTINCT sku_id, day, {PRICE_SQL} AS price, {FORECASTS_WITHOUT_NAN}
    FROM forecast_history
)"""

_PAIRS_CTE = f"""
{PANEL_CTE}, {_HISTORY_CTE}, {OUTPUT_GRID_CTE},
measured AS (
    SELECT *, {_actual_sql(7)}, {_actual_sql(14)}, {_actual_sql(21)},
           CASE WHEN day - 59 >= (SELECT first_day FROM span) THEN {_units_sold_sql(-59, 0)} END AS past_qty
    FROM history h
),
long AS (
    SELECT sku_id, day, past_qty, unnest({[horizon for horizon, _ in OUTPUTS]}) AS horizon,
           unnest({[percent for _, percent in OUTPUTS]}) / 100 AS quantile,
           unnest([{", ".join(f"next_{horizon}d" for horizon, _ in OUTPUTS)}]) AS actual,
           unnest([{", ".join(LABELS)}]) AS forecast
    FROM measured
),
pairs AS (
    SELECT *, {pinball_loss_sql("actual", "forecast")} AS loss
    FROM long WHERE actual IS NOT NULL AND forecast IS NOT NULL
)"""

_WEEKS_CTE = f"""
{PANEL_CTE}, {_HISTORY_CTE},
observed AS (
    SELECT *, {_units_sold_sql(1, 7)} AS sales, date_trunc('week', day)::DATE + 6 AS week
    FROM history h WHERE day + 7 <= (SELECT last_day FROM span)
),
weeks AS (
    SELECT *, pred_7d_q50 AS forecast, sales * price AS revenue,
           if(pred_7d_q50 < sales, 0, pred_7d_q50 - sales) * price AS missed_profit
    FROM observed
)"""

ALIGN_ACTUALS_FORECASTS = f"""
WITH {_PAIRS_CTE}
SELECT sku_id, day, horizon, quantile, actual::DOUBLE AS actual, forecast, loss FROM pairs"""

LOSS_TABLE = f"""
WITH {_PAIRS_CTE}
SELECT quantile, horizon, count(loss) AS pairs,
       (SELECT count(*) FROM history) - count(loss) AS skipped, avg(loss) AS avg_quantile_loss
FROM outputs LEFT JOIN pairs USING (quantile, horizon) GROUP BY quantile, horizon"""

BASELINE_LOSS_COMPARISON = f"""
WITH {_PAIRS_CTE},
both_rules AS (
    SELECT *, past_qty / 60 * horizon * 1.2 AS manual FROM pairs WHERE past_qty IS NOT NULL
)
SELECT quantile, horizon, count(loss) AS pairs, avg(loss) AS model_loss,
       avg({pinball_loss_sql("actual", "manual")}) AS manual_loss,
       model_loss / nullif(manual_loss, 0) AS loss_ratio
FROM outputs LEFT JOIN both_rules USING (quantile, horizon) GROUP BY quantile, horizon"""

QUANTILE_COVERAGE = f"""
WITH {_PAIRS_CTE}
SELECT date_trunc('month', day)::DATE AS month, quantile, horizon, count(*) AS pairs,
       count(*) FILTER (actual <= forecast) AS covered, count(*) FILTER (actual = forecast) AS ties,
       covered / count(*) AS coverage
FROM pairs GROUP BY 1, 2, 3"""

WORST_FORECAST_SKUS = f"""
WITH {_PAIRS_CTE},
totals AS (
    SELECT horizon, sku_id, count(*) AS pairs, round(sum(loss), 4) AS total_loss
    FROM pairs GROUP BY ALL
)
SELECT horizon,
       (row_number() OVER (PARTITION BY horizon ORDER BY total_loss DESC, sku_id))::INT AS position,
       sku_id, pairs, total_loss
FROM totals QUALIFY position <= 10"""


def _any_decrease_sql(*column_groups: list[str]) -> str:
    return " OR ".join(
        f"{a} > {b} OR {b} > {c} OR {a} > {c}" for a, b, c in column_groups
    )


FORECAST_QUALITY_AUDIT = f"""
WITH {_HISTORY_CTE}
SELECT day, count(*) AS products,
       count(*) FILTER ({" + ".join(LABELS)} IS NULL) AS with_missing,
       count(*) FILTER (least({", ".join(LABELS)}) < 0) AS with_negative,
       count(*) FILTER ({_any_decrease_sql(LABELS[0::3], LABELS[1::3], LABELS[2::3])}) AS with_crossing,
       count(*) FILTER ({_any_decrease_sql(LABELS[0:3], LABELS[3:6], LABELS[6:9])}) AS with_shrinking,
       count(*) FILTER ({" AND ".join(f"{label} = 0" for label in LABELS)}) AS all_zero
FROM history GROUP BY day"""

ROW_MISSED_PROFIT = f"""
WITH {_WEEKS_CTE} SELECT sku_id, day, price, sales, forecast, revenue, missed_profit FROM weeks"""

WEEKLY_MISSED_PROFITS = f"""
WITH {_WEEKS_CTE},
sundays AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM weeks
)
SELECT week AS day,
       trunc(coalesce(sum(sales * price::DECIMAL(18, 2)), 0))::BIGINT AS revenue,
       coalesce(sum(missed_profit), 0) AS missed_profits
FROM sundays LEFT JOIN weeks USING (week) GROUP BY week"""

MISSED_PROFITS_BY_CATEGORY = f"""
WITH {_WEEKS_CTE},
categories AS (
    SELECT date_trunc('month', day)::DATE AS month, category, count(DISTINCT sku_id) AS products,
           coalesce(sum(revenue), 0) AS revenue, coalesce(sum(missed_profit), 0) AS missed_profits
    FROM weeks LEFT JOIN sku_settings USING (sku_id) GROUP BY 1, 2
)
SELECT *, missed_profits / nullif(sum(missed_profits) OVER (PARTITION BY month), 0) AS missed_share
FROM categories"""

STOCKOUT_MISSED_PROFITS = f"""
WITH {_WEEKS_CTE},
checked AS (
    SELECT *, (SELECT min(stock) FROM stock_readings r
               WHERE r.sku_id = w.sku_id AND checked_at::DATE BETWEEN day + 1 AND day + 7) AS lowest
    FROM weeks w
)
SELECT week,
       CASE WHEN lowest <= 0 THEN 'out' WHEN lowest > 0 THEN 'in' ELSE 'unknown' END AS stock_state,
       count(*) AS observations, coalesce(sum(missed_profit), 0) AS missed_profits
FROM checked GROUP BY 1, 2"""

WEEKLY_PURCHASE_BACKTEST = f"""
WITH RECURSIVE {_WEEKS_CTE},
steps AS MATERIALIZED (
    SELECT sku_id, step, greatest(sales, 0) AS demand, unnest([0.1, 0.5, 0.9])::DOUBLE AS quantile,
           unnest([pred_7d_q10, pred_7d_q50, pred_7d_q90]) AS wanted
    FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY day) AS step FROM weeks)
),
ledger(sku_id, quantile, step, bought, sold, lost, leftover) AS (
    SELECT DISTINCT sku_id, quantile, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM steps
    UNION ALL
    SELECT s.sku_id, s.quantile, s.step, greatest(ceil(wanted - leftover), 0)::BIGINT AS buying,
           least(leftover + buying, demand) AS selling, demand - selling,
           leftover + buying - selling
    FROM ledger l JOIN steps s
      ON s.sku_id = l.sku_id AND s.quantile = l.quantile AND s.step = l.step + 1
)
SELECT sku_id, quantile, max(step) AS weeks, sum(bought)::BIGINT AS bought,
       sum(sold)::BIGINT AS sold, sum(lost)::BIGINT AS lost,
       count(*) FILTER (lost > 0) AS short_weeks, arg_max(leftover, step) AS final_stock
FROM ledger GROUP BY sku_id, quantile"""
