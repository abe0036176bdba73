"""Monthly revenue series with lag features, in DuckDB SQL."""

MONTHLY_SERIES_SQL = """
WITH sales AS (
    SELECT region, category, date_trunc('month', date)::DATE AS month_start, revenue AS amount
    FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_territory NATURAL JOIN dim_product
    WHERE region IS NOT NULL AND category IS NOT NULL
), months AS (
    SELECT region, category, unnest(
               (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                FROM sales))::DATE AS month_start
    FROM (SELECT DISTINCT region, category FROM sales)
), filled AS (
    SELECT region, category, month_start, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM months LEFT JOIN sales USING (region, category, month_start)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER history AS revenue_lag1, lag(revenue, 2) OVER history AS revenue_lag2
FROM filled
WINDOW history AS (PARTITION BY region, category ORDER BY month_start)
QUALIFY row_number() OVER history > 2
"""
