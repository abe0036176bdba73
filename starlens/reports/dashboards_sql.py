"""DuckDB reference SQL for the dashboard tables."""

from starlens.reports.reps_sql import REP_PERFORMANCE_SQL
from starlens.reports.trends_sql import QUARTERLY_TRENDS_SQL

REP_EFFECTIVENESS_DASHBOARD_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue_rank, rep_key))::INT AS position,
       rep_key, rep_name, region, total_revenue, marketing_roi, unique_doctors_covered,
       performance_category, position <= 10 AS in_bar_charts
FROM ({REP_PERFORMANCE_SQL})
QUALIFY position <= 20
"""

REP_CATEGORY_DISTRIBUTION_SQL = f"""
SELECT performance_category, count(*) AS rep_count
FROM ({REP_EFFECTIVENESS_DASHBOARD_SQL})
GROUP BY ALL
"""

TERRITORY_HEATMAP_SQL = """
WITH filled AS (
    SELECT territory_name, region, sum(revenue) AS amount
    FROM fact_sales JOIN dim_territory USING (territory_key)
    WHERE territory_name IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT territory_name, unnest((SELECT list(DISTINCT region) FROM filled)) AS region
    FROM (SELECT DISTINCT territory_name FROM filled)
)
SELECT territory_name, region,
       (dense_rank() OVER (ORDER BY territory_name))::INT AS row_no,
       (dense_rank() OVER (ORDER BY region))::INT AS column_no,
       coalesce(amount, 0)::DOUBLE AS revenue
FROM grid LEFT JOIN filled USING (territory_name, region)
"""

REGIONAL_TREND_SERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY year NULLS LAST, quarter NULLS LAST, region NULLS LAST))::INT
           AS position,
       printf('%d-Q%d', year, quarter) AS period, region, quarterly_revenue, quarterly_marketing,
       marketing_efficiency AS roi
FROM ({QUARTERLY_TRENDS_SQL})
"""
