"""Exponential smoothing in DuckDB SQL, computed month by month with a recursive CTE."""

SMOOTHED_DEMAND_SQL = """
WITH RECURSIVE monthly AS (
    SELECT product_key, territory_key, date_trunc('month', date)::DATE AS month_start,
           sum(quantity_sold)::BIGINT AS units
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE product_key IS NOT NULL AND territory_key IS NOT NULL AND quantity_sold > 0
    GROUP BY ALL
), steps AS (
    SELECT product_key, territory_key, 1 AS month_count, arg_min(units, month_start) AS total_units,
           (min(month_start) + INTERVAL 1 MONTH)::DATE AS forecast_month,
           arg_min(units, month_start)::DOUBLE AS forecast_units
    FROM monthly
    GROUP BY 1, 2
    UNION ALL
    SELECT s.product_key, s.territory_key, month_count + 1, total_units + coalesce(units, 0),
           (forecast_month + INTERVAL 1 MONTH)::DATE,
           0.3 * coalesce(units, 0)::DOUBLE + 0.7 * forecast_units
    FROM steps s LEFT JOIN monthly m
      ON m.product_key = s.product_key AND m.territory_key = s.territory_key
     AND m.month_start = s.forecast_month
    WHERE forecast_month <= (SELECT max(month_start) FROM monthly)
)
SELECT * FROM steps WHERE forecast_month > (SELECT max(month_start) FROM monthly)
"""
