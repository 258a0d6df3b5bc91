"""DuckDB SQL equivalents of the queries in ``shelfcast.queries.sales``."""


def nan_to_null_sql(column: str) -> str:
    """Return a SQL expression that converts NaN to NULL.

    Avoids ``isnan``, which DuckDB would optimize away using Parquet statistics that ignore NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


PRICE_SQL = nan_to_null_sql("price")


def build_panel_cte(source_table: str) -> str:
    """Build the CTEs that turn the order lines in ``source_table`` into a daily sales panel.

    ``gapped`` has one row per product and day; ``panel`` also forward- and back-fills its name
    and price.
    """
    return f"""
dated AS (
    SELECT * REPLACE ({PRICE_SQL} AS price, coalesce(qty, 0) AS qty),
           "timestamp"::DATE AS day
    FROM {source_table} WHERE "timestamp" IS NOT NULL AND sku_id IS NOT NULL
),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM dated),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM span
),
daily AS (
    SELECT sku_id, day, sum(qty)::BIGINT AS qty,
           first(sku ORDER BY "timestamp", sku) FILTER (sku IS NOT NULL) AS sku,
           first(price ORDER BY "timestamp", price) FILTER (price IS NOT NULL) AS price
    FROM dated GROUP BY sku_id, day
),
grid AS (
    SELECT sku_id, unnest((SELECT list(day) FROM calendar)) AS day
    FROM (SELECT DISTINCT sku_id FROM dated)
),
gapped AS (
    SELECT day, sku_id, sku, price, coalesce(qty, 0) AS qty
    FROM grid LEFT JOIN daily USING (sku_id, day)
),
panel AS (
    SELECT day, sku_id,
           coalesce(last_value(sku IGNORE NULLS) OVER past,
                    first_value(sku IGNORE NULLS) OVER future) AS sku,
           coalesce(last_value(price IGNORE NULLS) OVER past,
                    first_value(price IGNORE NULLS) OVER future) AS price,
           qty
    FROM gapped
    WINDOW past AS (PARTITION BY sku_id ORDER BY day ROWS UNBOUNDED PRECEDING),
           future AS (PARTITION BY sku_id ORDER BY day
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""


PANEL_CTE = build_panel_cte("order_lines")

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_FIVE_FIELDS_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 5)
_EXTRACT_FIELDS_SQL = ", ".join(
    f"regexp_extract(line, '^{_FIVE_FIELDS_PATTERN}$', {n})" for n in range(1, 6)
)
_TIME_PATTERN = r"( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"

PARSED_EXPORTS_CTE = rf"""
export_fields AS (
    SELECT *, regexp_full_match(line, '{_FIVE_FIELDS_PATTERN}') AS has_five,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN [{_EXTRACT_FIELDS_SQL}]] AS f
    FROM order_csv_lines WHERE line_no > 1
),
export_values AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d\d?[./-]\d\d?[./-]\d{{4}}{_TIME_PATTERN}')
                THEN try_strptime(translate(f[1], '/-', '..'),
                                  ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y'])
                WHEN regexp_full_match(f[1], '\d{{4}}-\d\d-\d\d{_TIME_PATTERN}')
                THEN try_strptime(f[1], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
           END AS "timestamp",
           if(regexp_full_match(f[2], '{INTEGER_PATTERN}'), try_cast(f[2] AS BIGINT), NULL) AS sku_id,
           f[3] AS sku,
           if(regexp_full_match(f[4], '{NUMBER_PATTERN}'), try_cast(f[4] AS DOUBLE), NULL) AS price,
           if(regexp_full_match(f[5], '{INTEGER_PATTERN}'), try_cast(f[5] AS BIGINT), NULL) AS qty
    FROM export_fields
),
exports AS (
    SELECT *, CASE WHEN NOT has_five THEN 'field_count'
                   WHEN "timestamp" IS NULL THEN 'timestamp'
                   WHEN sku_id IS NULL THEN 'sku_id'
                   WHEN price IS NULL AND f[4] IS NOT NULL THEN 'price'
                   WHEN qty IS NULL AND f[5] IS NOT NULL THEN 'qty' END AS reason
    FROM export_values
),
exported_orders AS (
    SELECT file_name, line_no, "timestamp", sku_id, sku, price, qty
    FROM exports WHERE reason IS NULL
)"""

_VARIANTS_CTE = f"""
variants AS (
    SELECT DISTINCT sku_id, sku, {PRICE_SQL} AS price
    FROM order_lines WHERE sku_id IS NOT NULL
)"""

_MATCHED_CTE = """
matched AS (
    SELECT sku_id, day, count(*) AS matches,
           sum(CASE WHEN status_id IN (1, 3, 4, 5, 6) THEN qty ELSE 0 END)::BIGINT AS qty
    FROM dated JOIN order_statuses USING (order_id) GROUP BY sku_id, day
)"""

READ_ORDERS_CSV = f"WITH {PARSED_EXPORTS_CTE} SELECT * FROM exported_orders"

REJECTED_ORDER_LINES = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT file_name, line_no, line, reason FROM exports WHERE reason IS NOT NULL"""

ORDER_FILE_STREAM = f"""
WITH {PARSED_EXPORTS_CTE}
SELECT sku_id, "timestamp"::DATE AS day, coalesce(sum(qty), 0)::BIGINT AS qty, count(*) AS lines,
       max("timestamp") AS last_order_at
FROM exported_orders GROUP BY ALL"""

DAILY_SALES_BY_STATUS = f"""
WITH {PANEL_CTE}, {_VARIANTS_CTE}, {_MATCHED_CTE},
open_days AS (
    SELECT list(DISTINCT "timestamp"::DATE) AS days FROM order_lines WHERE "timestamp" IS NOT NULL
),
offered AS (SELECT *, unnest((SELECT days FROM open_days)) AS day FROM variants)
SELECT day::VARCHAR AS day, sku_id, sku, price, coalesce(qty, 0) AS qty
FROM offered LEFT JOIN matched USING (sku_id, day) ORDER BY sku_id, 1"""

ACCEPTED_SALES_STREAM = f"WITH {PANEL_CTE}, {_MATCHED_CTE} SELECT * FROM matched"

ORDER_STATUS_RECONCILIATION = f"""
WITH {PANEL_CTE},
judged AS (
    SELECT sku_id, qty,
           (SELECT count(*) FROM order_statuses s WHERE s.order_id = d.order_id) AS records,
           (SELECT count(*) FROM order_statuses s
            WHERE s.order_id = d.order_id AND status_id IN (1, 3, 4, 5, 6)) AS accepted
    FROM dated d
)
SELECT sku_id, sum(qty)::BIGINT AS ordered_qty,
       sum(if(accepted > 0, qty, 0))::BIGINT AS accepted_qty,
       sum(if(records > 0 AND accepted = 0, qty, 0))::BIGINT AS refused_qty,
       sum(if(records = 0, qty, 0))::BIGINT AS no_status_qty,
       sum(qty * accepted)::BIGINT AS counted_qty
FROM judged GROUP BY sku_id"""

DAILY_SALES_PANEL = f"WITH {PANEL_CTE} SELECT * FROM panel"

DAILY_SALES_FIRST_PRICE = f"WITH {PANEL_CTE} SELECT * FROM gapped"

DAILY_SALES_DENSE = f"""
WITH complete AS (SELECT * FROM order_lines WHERE sku IS NOT NULL AND {PRICE_SQL} IS NOT NULL),
{build_panel_cte("complete")}, {_VARIANTS_CTE},
sums AS (SELECT day, sku_id, sku, price, sum(qty)::BIGINT AS qty FROM dated GROUP BY ALL)
SELECT day, sku_id, coalesce(sums.sku, variants.sku) AS sku,
       coalesce(sums.price, variants.price) AS price, coalesce(qty, 0) AS qty
FROM grid LEFT JOIN sums USING (sku_id, day) JOIN variants USING (sku_id) ORDER BY sku_id, day"""

SKU_CATALOG = f"""
SELECT *, count(*) OVER (PARTITION BY sku_id) AS variants
FROM (
    SELECT sku_id, sku, {PRICE_SQL} AS price, count(*) AS lines,
           min("timestamp")::DATE AS first_day, max("timestamp")::DATE AS last_day
    FROM order_lines WHERE sku_id IS NOT NULL GROUP BY 1, 2, 3
)"""

SKU_HEAD = f"""
WITH {PANEL_CTE}
SELECT (row_number() OVER (ORDER BY sku_id, day))::INT AS position, sku_id, day, qty
FROM gapped ORDER BY sku_id, day LIMIT 10"""

PRICE_HISTORY = f"""
WITH {PANEL_CTE},
islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY sku_id, price ORDER BY day))::INT AS island
    FROM panel WHERE price IS NOT NULL
)
SELECT sku_id, min(day) AS valid_from, max(day) AS valid_to, price,
       lag(price) OVER (PARTITION BY sku_id ORDER BY min(day)) AS previous_price,
       sum(qty)::BIGINT AS units
FROM islands GROUP BY sku_id, price, island"""

DAILY_SALES_UPSERT = f"""
WITH {PANEL_CTE}
SELECT sku_id, day, sum(qty)::BIGINT AS qty, count(*) AS lines, max(loaded_at) AS last_loaded_at
FROM dated GROUP BY sku_id, day"""

EXACT_WEEKLY_ACTIVITY = """
SELECT date_trunc('week', "timestamp")::DATE + 6 AS week, count(*) AS lines,
       coalesce(sum(qty), 0)::BIGINT AS units, count(DISTINCT order_id) AS orders,
       count(DISTINCT sku_id) AS products
FROM order_lines WHERE "timestamp" IS NOT NULL GROUP BY 1"""

DAILY_ACCEPTED_QTY = ACCEPTED_SALES_STREAM

DAILY_QTY_BY_VARIANT = f"""
WITH {PANEL_CTE}
SELECT day, sku_id, sku, price, sum(qty)::BIGINT AS qty
FROM dated WHERE sku IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

ORDER_CALENDAR = """
WITH dates AS (SELECT "timestamp"::DATE AS day, order_id FROM order_lines),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dates
)
SELECT day, count(order_id) AS lines FROM calendar LEFT JOIN dates USING (day) GROUP BY day"""
