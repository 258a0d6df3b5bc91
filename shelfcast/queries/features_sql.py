"""DuckDB reference SQL for the queries in ``shelfcast.queries.features``."""

from shelfcast.queries.sales_sql import PANEL_CTE, build_panel_cte, nan_to_null_sql


def _window_aggregate_sql(
    aggregate: str, column: str, start: int, end: int, alias: str
) -> str:
    bounds = [f"{-n} PRECEDING" if n < 0 else f"{n} FOLLOWING" for n in (start, end)]
    over = (
        f"OVER (PARTITION BY sku_id ORDER BY day ROWS BETWEEN {' AND '.join(bounds)})"
    )
    is_complete = f"count({column}) {over} = {end - start + 1}"
    return f"(CASE WHEN {is_complete} THEN {aggregate} {over} END)::DOUBLE AS {alias}"


def _feature_sql(column: str, days: int, percentile: int | None = None) -> str:
    if percentile is None:
        return _window_aggregate_sql(
            f"avg({column})", column, 1 - days, 0, f"{column}_{days}d_avg"
        )
    quantile = f"quantile_cont({column}::DOUBLE, {percentile / 100})"
    return _window_aggregate_sql(
        quantile, column, 1 - days, 0, f"{column}_{days}d_q{percentile}"
    )


def _targets_sql(*horizons: int) -> str:
    return ",\n".join(
        _window_aggregate_sql("sum(qty)", "qty", 1, days, f"next_{days}d")
        for days in horizons
    )


FEATURE_NAMES = [
    f"qty_{n}d_{stat}" for n in (7, 14, 21) for stat in ("avg", "q10", "q50", "q90")
]
_FEATURE_COLUMNS_SQL = ",\n".join(
    _feature_sql("qty", n, q) for n in (7, 14, 21) for q in (None, 10, 50, 90)
)
_TRAILING_SUMS_SQL = ",\n".join(
    _window_aggregate_sql("sum(qty)", "qty", -n, -1, f"prev_{n}d") for n in (7, 14, 21)
)
ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in FEATURE_NAMES
)

FEATURES_CTE = f"""
features AS (SELECT *, {_FEATURE_COLUMNS_SQL}, {_targets_sql(7, 14, 21)} FROM panel),
training AS (SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL)"""

FEATURE_FILE_JOB = f"WITH {PANEL_CTE}, {FEATURES_CTE} SELECT * FROM features"

TRAINING_SET = f"WITH {PANEL_CTE}, {FEATURES_CTE} SELECT * FROM training"

ROLLING_FEATURES = f"""
WITH {PANEL_CTE}
SELECT sku_id, day, {_feature_sql("qty", 30)}, {_feature_sql("qty", 60)}, {_feature_sql("qty", 30, 75)},
       {_feature_sql("qty", 60, 25)}, {_feature_sql("price", 30)}, {_feature_sql("price", 14, 50)}
FROM panel"""

FORWARD_TARGETS = f"WITH {PANEL_CTE} SELECT sku_id, day, qty, {_targets_sql(7, 14, 21, 28)} FROM gapped"

TRAILING_SUM = (
    f"WITH {PANEL_CTE} SELECT sku_id, day, qty, {_TRAILING_SUMS_SQL} FROM gapped"
)

SPLIT_LAST_DAYS = f"""
WITH {PANEL_CTE}, {FEATURES_CTE}
SELECT *, if(day < cutoff, 'train', 'test') AS split
FROM (SELECT sku_id, day, qty, max(day) OVER () - 30 AS cutoff FROM training)"""

SCORING_SET = f"""
WITH {PANEL_CTE}, {FEATURES_CTE}
SELECT sku_id, day, coalesce(daily.price, 0) AS price, features.qty, {ZERO_FILLED_FEATURES}
FROM features LEFT JOIN daily USING (sku_id, day) WHERE day = (SELECT last_day FROM span)"""

FEATURE_REFRESH = f"""
WITH earlier_lines AS (
    SELECT * FROM order_lines WHERE loaded_at < (SELECT max(loaded_at) FROM order_lines)
),
earlier AS (WITH {build_panel_cte("earlier_lines")} SELECT sku_id, day, qty FROM gapped),
{PANEL_CTE}, {FEATURES_CTE},
touched AS (SELECT sku_id, day, qty FROM gapped EXCEPT SELECT * FROM earlier)
SELECT sku_id, day, f.* EXCLUDE (sku_id, day, sku, price) FROM features f
WHERE EXISTS (
    SELECT 1 FROM touched t WHERE t.sku_id = f.sku_id AND f.day BETWEEN t.day - 21 AND t.day + 20
)"""

MARKET_FEATURES = f"""
WITH {PANEL_CTE},
ahead AS (SELECT sku_id, day, unnest(range(8))::INT AS days FROM panel),
promoted AS (
    SELECT a.sku_id, day, max(discount_pct) FILTER (days = 0) AS best,
           bool_or(discount_pct IS NULL AND days = 0) AS has_blank,
           count(DISTINCT days) FILTER (days > 0) AS coming
    FROM ahead a JOIN promotions p
      ON a.sku_id = p.sku_id AND day + days BETWEEN start_day AND coalesce(end_day, day + days)
    GROUP BY ALL
),
standing AS (
    SELECT p.sku_id, day, competitor, first(c.price ORDER BY seen_at DESC, c.price) AS offer
    FROM panel p JOIN competitor_prices c
      ON p.sku_id = c.sku_id AND seen_at::DATE BETWEEN day - 29 AND day
    WHERE {nan_to_null_sql("c.price")} > 0 GROUP BY ALL
),
rivals AS (SELECT sku_id, day, min(offer) AS competitor_price FROM standing GROUP BY ALL)
SELECT sku_id, day, price, category,
       coalesce(if(has_blank, greatest(best, 0), best), 0) AS discount_pct,
       coalesce(coming, 0)::INT AS promo_days_next_7d, competitor_price,
       price / competitor_price AS price_ratio
FROM panel LEFT JOIN sku_settings USING (sku_id)
LEFT JOIN promoted USING (sku_id, day) LEFT JOIN rivals USING (sku_id, day)"""
