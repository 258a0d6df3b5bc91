"""DuckDB SQL equivalents of the queries in ``shelfcast.queries.service``."""

from shelfcast.queries.evaluation_sql import FORECASTS_WITHOUT_NAN
from shelfcast.queries.models_sql import LABELS, OUTPUTS
from shelfcast.queries.sales_sql import INTEGER_PATTERN, NUMBER_PATTERN

FIRST_FORECASTS_CTE = f"""
forecasts AS (
    SELECT sku_id, day, {FORECASTS_WITHOUT_NAN}, count(*) OVER (PARTITION BY sku_id) AS source_rows
    FROM current_forecasts WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY row_no) = 1
)"""

_UPLOADED_VALUES_SQL = ", ".join(
    f"try_cast(f[{n}] AS DOUBLE) AS {label}" for n, label in enumerate(LABELS, 3)
)

_UPLOADS_CTE = rf"""
upload_lines AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS sku_id, try_cast(f[2] AS DATE) AS day, {_UPLOADED_VALUES_SQL}
    FROM (SELECT *, string_split(line, ',') AS f FROM forecast_upload_lines)
),
uploads AS (
    SELECT uploaded_at, count(DISTINCT file_name) AS files,
           count(*) FILTER (line_no <> 1) AS data_lines,
           count(*) FILTER (NOT CASE WHEN line_no = 1 THEN line = 'sku_id,day,{",".join(LABELS)}'
               ELSE regexp_full_match(line, '{INTEGER_PATTERN},\d{{4}}-\d\d-\d\d(,({NUMBER_PATTERN})?){{9}}')
                    AND sku_id IS NOT NULL AND day IS NOT NULL END) AS bad_lines
    FROM upload_lines GROUP BY uploaded_at
)"""


def _typed_json_field_sql(
    json_column: str, key: str, sql_type: str, default: str = "NULL"
) -> str:
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
    )
    return f"""CASE WHEN json_type({json_column}, '$.{key}') IS NULL THEN {default}
                WHEN json_type({json_column}, '$.{key}') IN ({allowed_types})
                THEN try_cast({json_column} ->> '$.{key}' AS {sql_type}) END AS {key}"""


_REQUESTS_CTE = f"""
documents AS (
    SELECT DISTINCT request_id, received_at, endpoint, try_cast(body AS JSON) AS doc,
           endpoint IN ('how_much_to_order', 'stock_level_forecast') AS single
    FROM stock_requests
),
headers AS (
    SELECT request_id, received_at, endpoint, single,
           {_typed_json_field_sql("doc", "horizon_days", "INT", "if(single, 7, NULL)")},
           {_typed_json_field_sql("doc", "confidence_level", "DOUBLE", "if(single, 0.1::DOUBLE, NULL)")},
           CASE WHEN single THEN [json_extract(doc, '$.sku')]
                WHEN endpoint = 'low_stock_sku_list' AND json_type(doc, '$.sku_stock') = 'ARRAY'
                THEN json_extract(doc, '$.sku_stock[*]') END AS items
    FROM documents
),
listed AS (
    SELECT request_id, position, {_typed_json_field_sql("item", "sku_id", "BIGINT")},
           {_typed_json_field_sql("item", "stock", "BIGINT", "0")}
    FROM (SELECT request_id, unnest(items) AS item, unnest(range(len(items)))::INT AS position
          FROM headers)
),
requests AS (
    SELECT * EXCLUDE (items), len(items)::INT AS size,
           horizon_days IS NOT NULL AND confidence_level IS NOT NULL AND items IS NOT NULL
           AND request_id NOT IN (
               SELECT request_id FROM listed WHERE sku_id IS NULL OR stock IS NULL
           ) AS valid
    FROM headers
),
entries AS (
    SELECT request_id, position, endpoint, sku_id, stock, horizon_days, confidence_level
    FROM listed JOIN requests USING (request_id) WHERE valid
)"""


def answered(positions_table: str, join_keys: str = "sku_id") -> str:
    """Build the CTEs that left-join ``positions_table`` to ``forecasts`` and evaluate each row.

    The final CTE is named ``answered``.
    """
    return f"""
labelled AS (
    SELECT p.*, source_rows IS NOT NULL AS known,
           'pred_' || horizon_days || 'd_q' || try_cast(trunc(confidence_level * 100) AS BIGINT)
           AS label,
           CASE label {" ".join(f"WHEN '{label}' THEN {label}" for label in LABELS)} END AS forecast
    FROM {positions_table} p LEFT JOIN forecasts USING ({join_keys})
),
answered AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown_sku'
                   WHEN NOT coalesce(label IN {tuple(LABELS)}, false) THEN 'unknown_column'
                   WHEN forecast IS NULL THEN 'missing_forecast' ELSE 'ok' END AS status,
           ceil(if(forecast < stock, 0, forecast - stock))::BIGINT AS quantity,
           if(stock < forecast, 0, stock - forecast) AS stock_forecast, stock <= forecast AS is_low
    FROM labelled
)"""


_OUTCOMES_CTE = """
outcomes AS (
    SELECT request_id, r.endpoint, size,
           CASE WHEN NOT valid THEN 'invalid'
                WHEN bool_or(status = 'unknown_sku') THEN 'unknown_sku'
                WHEN bool_or(status = 'unknown_column') THEN 'unknown_column'
                WHEN single AND bool_or(status = 'missing_forecast') THEN 'missing_forecast'
                ELSE 'ok' END AS outcome,
           max(quantity) AS quantity, max(stock_forecast) AS stock_forecast,
           coalesce(list(sku_id ORDER BY position) FILTER (is_low), []) AS sku_list
    FROM requests r LEFT JOIN answered USING (request_id)
    GROUP BY request_id, r.endpoint, size, valid, single
)"""

_SERVING_CTE = (
    f"{_REQUESTS_CTE}, {FIRST_FORECASTS_CTE}, {answered('entries')}, {_OUTCOMES_CTE}"
)

FORECAST_UPLOAD_JOB = f"""
WITH {_UPLOADS_CTE}
SELECT uploaded_at, file_name, line_no, sku_id, day, {", ".join(LABELS)} FROM upload_lines
WHERE line_no <> 1 AND uploaded_at = (SELECT max(uploaded_at) FROM uploads WHERE bad_lines = 0)"""

FORECAST_UPLOAD_LOG = f"""
WITH {_UPLOADS_CTE}
SELECT *, (bad_lines = 0)::INT AS success,
       max(if(bad_lines = 0, uploaded_at, NULL)) OVER (ORDER BY uploaded_at) AS active_upload
FROM uploads"""

FIRST_FORECAST_PER_SKU = f"""
WITH {FIRST_FORECASTS_CTE}
SELECT sku_id, unnest({[horizon for horizon, _ in OUTPUTS]}) AS horizon,
       unnest({[percent for _, percent in OUTPUTS]}) AS percent, unnest({LABELS}) AS label, day,
       unnest([{", ".join(LABELS)}]) AS forecast, source_rows
FROM forecasts"""

UNION_FORECASTS = f"""
SELECT 'history' AS batch, sku_id, day, {FORECASTS_WITHOUT_NAN} FROM forecast_history
UNION ALL
SELECT 'current', sku_id, day, {FORECASTS_WITHOUT_NAN} FROM current_forecasts"""

FLATTEN_STOCK_REQUESTS = f"WITH {_REQUESTS_CTE} SELECT * FROM entries"

LOOKUP_FORECAST = f"""
WITH {_SERVING_CTE}
SELECT request_id, position, sku_id, stock, label, status, forecast, quantity, stock_forecast,
       is_low
FROM answered"""

ORDER_QUANTITY = f"""
WITH {_SERVING_CTE}
SELECT request_id, sku_id, stock, forecast, quantity
FROM answered WHERE status = 'ok' AND endpoint = 'how_much_to_order'"""

PROJECTED_STOCK = f"""
WITH {_SERVING_CTE}
SELECT request_id, sku_id, stock, forecast, stock_forecast
FROM answered WHERE status = 'ok' AND endpoint = 'stock_level_forecast'"""

LOW_STOCK_SKUS = f"""
WITH {_SERVING_CTE}
SELECT request_id, size AS entries, sku_list
FROM outcomes WHERE outcome = 'ok' AND endpoint = 'low_stock_sku_list'"""

REJECTED_REQUESTS = f"""
WITH {_SERVING_CTE} SELECT request_id, endpoint, outcome AS reason FROM outcomes WHERE outcome <> 'ok'"""

REQUEST_SERVICE_STREAM = f"""
WITH {_REQUESTS_CTE}, {_UPLOADS_CTE},
forecasts AS (
    SELECT uploaded_at, sku_id, {", ".join(LABELS)}, 1 AS source_rows
    FROM upload_lines WHERE line_no <> 1
    QUALIFY row_number() OVER (PARTITION BY uploaded_at, sku_id ORDER BY file_name, line_no) = 1
),
in_force AS (
    SELECT request_id, (SELECT max(u.uploaded_at) FROM uploads u
                        WHERE bad_lines = 0 AND u.uploaded_at <= received_at) AS uploaded_at
    FROM requests
),
timed AS (SELECT * FROM entries JOIN in_force USING (request_id)),
{answered("timed", "uploaded_at, sku_id")}, {_OUTCOMES_CTE}
SELECT request_id, endpoint, uploaded_at,
       if(outcome <> 'invalid' AND uploaded_at IS NULL, 'no_forecasts', outcome) AS status,
       if(status = 'ok' AND endpoint = 'how_much_to_order', quantity, NULL) AS quantity,
       if(status = 'ok' AND endpoint = 'stock_level_forecast', stock_forecast, NULL)
       AS stock_forecast,
       if(status = 'ok' AND endpoint = 'low_stock_sku_list', sku_list, NULL) AS sku_list
FROM outcomes JOIN in_force USING (request_id)"""
