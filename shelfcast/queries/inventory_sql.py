"""DuckDB SQL equivalents of the queries in ``shelfcast.queries.inventory``."""

from shelfcast.queries.models_sql import LABELS
from shelfcast.queries.sales_sql import PANEL_CTE
from shelfcast.queries.service_sql import (
    FIRST_FORECAST_PER_SKU,
    FIRST_FORECASTS_CTE,
    answered,
)

_STOCK_CTE = """
readings AS (SELECT DISTINCT * FROM stock_readings WHERE stock IS NOT NULL),
latest AS (SELECT * FROM readings QUALIFY checked_at = max(checked_at) OVER (PARTITION BY sku_id)),
closing AS (
    SELECT sku_id, checked_at::DATE AS day, arg_max(stock, checked_at) AS stock
    FROM readings GROUP BY ALL
)"""

_ORDERS_CTE = f"""
{_STOCK_CTE}, {FIRST_FORECASTS_CTE},
positions AS (
    SELECT sku_id, supplier_id, coalesce(horizon_days, 7) AS horizon_days,
           coalesce(confidence_level, 0.1) AS confidence_level, coalesce(stock, 0) AS stock
    FROM sku_settings LEFT JOIN latest USING (sku_id)
),
{answered("positions")}"""

LATEST_STOCK_STREAM = f"WITH {_STOCK_CTE} SELECT * FROM latest"

REORDER_TO_OPTIMISTIC = f"""
WITH {_STOCK_CTE}, {FIRST_FORECASTS_CTE}
SELECT sku_id, checked_at, stock, pred_21d_q10 AS pessimistic, pred_21d_q90 AS optimistic,
       ceil(greatest(pred_21d_q90 - stock, 0))::BIGINT AS quantity
FROM latest JOIN forecasts USING (sku_id)
WHERE stock <= pred_21d_q10 AND pred_21d_q90 IS NOT NULL"""

SERVICE_LEVEL_ORDERS = f"""
WITH {_ORDERS_CTE}
SELECT sku_id, horizon_days, confidence_level, stock, status, forecast, quantity FROM answered"""

SUPPLIER_ORDERS = f"""
WITH {_ORDERS_CTE}
SELECT supplier_id, count(*) AS products, sum(quantity)::BIGINT AS units,
       list(struct_pack(sku_id, quantity) ORDER BY sku_id) AS lines
FROM answered WHERE quantity > 0 GROUP BY supplier_id"""

LEAD_TIME_RISK = f"""
WITH {_STOCK_CTE},
lookup AS ({FIRST_FORECAST_PER_SKU})
SELECT sku_id, lead_time_days, horizon, stock,
       CASE percent WHEN 10 THEN 'high' WHEN 50 THEN 'medium' ELSE 'low' END AS risk, forecast
FROM sku_settings JOIN latest USING (sku_id) JOIN lookup USING (sku_id)
WHERE stock <= forecast AND horizon = CASE WHEN lead_time_days <= 7 THEN 7
                                           WHEN lead_time_days <= 14 THEN 14
                                           WHEN lead_time_days > 14 THEN 21 END
QUALIFY percent = min(percent) OVER (PARTITION BY sku_id)"""

SKU_READINESS = f"""
WITH {_STOCK_CTE}, {FIRST_FORECASTS_CTE},
products AS (
    SELECT sku_id FROM order_lines UNION SELECT sku_id FROM saved_models
    UNION SELECT sku_id FROM current_forecasts UNION SELECT sku_id FROM stock_readings
),
counted AS (
    SELECT sku_id,
           (SELECT count("timestamp") FROM order_lines o WHERE o.sku_id = p.sku_id) AS lines,
           (SELECT count(*) FROM saved_models m WHERE m.sku_id = p.sku_id)::INT AS models,
           list_count([{", ".join(LABELS)}])::INT AS forecasts,
           sku_id IN (SELECT sku_id FROM readings) AS has_stock
    FROM products p LEFT JOIN forecasts USING (sku_id) WHERE sku_id IS NOT NULL
)
SELECT *, lines > 0 AND models = 9 AND forecasts = 9 AND has_stock AS ready FROM counted"""

OUT_OF_STOCK_RATE = f"""
WITH {_STOCK_CTE}
SELECT day, category, count(*) AS products, count(*) FILTER (stock <= 0) AS out_of_stock,
       out_of_stock / products AS rate
FROM closing LEFT JOIN sku_settings USING (sku_id) GROUP BY day, category"""

STOCKOUT_SPELLS = f"""
WITH {_STOCK_CTE},
waiting AS (
    SELECT *, min(if(stock > 0, checked_at, NULL))
              OVER (PARTITION BY sku_id ORDER BY checked_at DESC) AS restocked_at
    FROM readings
)
SELECT sku_id, min(checked_at) AS started_at, restocked_at, count(*) AS readings,
       (epoch_us(restocked_at) - epoch_us(started_at)) / 3.6e9 AS hours
FROM waiting WHERE stock <= 0 GROUP BY sku_id, restocked_at"""

OVERSTOCK_SKUS = f"""
WITH {_STOCK_CTE}, {PANEL_CTE},
sales AS (
    SELECT sku_id, sum(qty) FILTER (day > (SELECT last_day - 60 FROM span)) AS sold,
           max(day) FILTER (qty > 0) AS last_sale_day, arg_max(price, day) AS price
    FROM panel GROUP BY sku_id
)
SELECT sku_id, stock, coalesce(sold, 0)::BIGINT AS sold_60d, last_sale_day,
       stock * price AS frozen_value
FROM latest LEFT JOIN sales USING (sku_id) WHERE stock > 0 AND stock > sold_60d"""

INVENTORY_TURNOVER = f"""
WITH {_STOCK_CTE}, {PANEL_CTE}
SELECT sku_id, date_trunc('month', day)::DATE AS month, count(*)::INT AS days,
       avg(greatest(stock, 0)) AS avg_stock, coalesce(sum(qty), 0)::BIGINT AS units,
       units / nullif(avg_stock, 0) AS turnover,
       CASE WHEN units > 0 THEN avg_stock * days / units END AS days_on_hand
FROM closing LEFT JOIN daily USING (sku_id, day) GROUP BY 1, 2"""

REPLENISHMENT_STREAM = f"""
WITH {_STOCK_CTE}, {FIRST_FORECASTS_CTE}
SELECT sku_id, checked_at, stock,
       CASE WHEN source_rows IS NULL THEN 'unknown_sku'
            WHEN pred_21d_q10 + pred_21d_q90 IS NULL THEN 'missing_forecast'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN stock <= pred_21d_q10 END AS is_low,
       CASE WHEN status = 'ok' THEN greatest(stock - pred_21d_q10, 0) END AS stock_forecast,
       (CASE WHEN is_low THEN ceil(greatest(pred_21d_q90 - stock, 0))
             WHEN NOT is_low THEN 0 END)::BIGINT AS quantity
FROM readings LEFT JOIN forecasts USING (sku_id)"""

LOW_STOCK_ALERT_STREAM = f"""
WITH {_STOCK_CTE}, {FIRST_FORECASTS_CTE},
states AS (
    SELECT sku_id, checked_at, if(stock <= pred_21d_q10, 'low', 'recovered') AS alert, stock,
           pred_21d_q10 AS threshold
    FROM readings JOIN forecasts USING (sku_id) WHERE pred_21d_q10 IS NOT NULL
)
SELECT * FROM states
QUALIFY alert <> lag(alert, 1, 'recovered') OVER (PARTITION BY sku_id ORDER BY checked_at)"""

STOCKOUT_CORRECTED_DEMAND = f"""
WITH {PANEL_CTE}, {_STOCK_CTE},
states AS (
    SELECT sku_id, day, qty,
           CASE WHEN lowest <= 0 THEN 'out' WHEN lowest > 0 THEN 'in' ELSE 'unknown' END
           AS stock_state
    FROM panel LEFT JOIN (
        SELECT sku_id, checked_at::DATE AS day, min(stock) AS lowest FROM readings GROUP BY ALL
    ) USING (sku_id, day)
),
usual AS (
    SELECT o.sku_id, o.day, list_avg(list(e.qty ORDER BY e.day DESC)[:60]) AS usual_qty
    FROM states o JOIN states e ON e.sku_id = o.sku_id AND e.day < o.day
    WHERE o.stock_state = 'out' AND e.stock_state <> 'out' GROUP BY o.sku_id, o.day
)
SELECT *, greatest(qty, usual_qty) AS demand FROM states LEFT JOIN usual USING (sku_id, day)"""
