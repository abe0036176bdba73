"""DuckDB batch queries that define the expected final result of each streaming job."""

from starlens.plans.rehearsals_sql import new_rows_sql
from starlens.quality.audits_sql import HIGH_WATERMARK_SQL
from starlens.quality.checks_sql import (
    VALIDATED_SALES_SQL,
    union_all_sql,
    typed_feed_sql,
)
from starlens.schema import REPS

_VALID_REPS_SQL = (
    f"SELECT * FROM ({typed_feed_sql(REPS)}) WHERE rep_key IS NOT NULL AND NOT misfit"
)

LOADED_REPS_SQL = union_all_sql(
    [new_rows_sql(REPS, _VALID_REPS_SQL), "SELECT *, NULL FROM dim_sales_rep"]
)

DELIVERY_COUNTS_SQL = f"""
SELECT delivery_no, count(*) AS line_count, count(*) - count(sale_id) AS null_id_lines,
       count(*) FILTER (sale_id <= {HIGH_WATERMARK_SQL}) AS below_mark_lines,
       count(*) FILTER (misfit) AS misfit_lines, count(*) FILTER (unknown_key) AS unknown_key_lines
FROM ({VALIDATED_SALES_SQL})
GROUP BY delivery_no
"""

WEEKLY_REGIONAL_TRENDS_SQL = """
SELECT date_trunc('week', date)::DATE AS week_start, region, count(*) AS sale_count,
       sum(revenue)::DOUBLE AS total_revenue, sum(marketing_spend)::DOUBLE AS total_marketing,
       total_revenue / nullif(total_marketing, 0) AS roi
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
GROUP BY 1, 2
"""

LIVE_DOCTOR_PROFILES_SQL = """
SELECT doctor_key, count(*) AS prescription_count, count(DISTINCT product_key) AS unique_products,
       sum(revenue)::DOUBLE AS total_value, max(date) AS last_prescription_date
FROM fact_sales LEFT JOIN dim_date USING (date_key)
WHERE doctor_key IS NOT NULL
GROUP BY ALL
"""

QUARTERLY_LEADERBOARDS_SQL = """
WITH totals AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter_start, rep_key, rep_name,
           sum(revenue)::DOUBLE AS total_revenue
    FROM fact_sales JOIN dim_sales_rep USING (rep_key) JOIN dim_date USING (date_key)
    WHERE revenue IS NOT NULL
    GROUP BY ALL
)
SELECT quarter_start,
       (row_number() OVER (PARTITION BY quarter_start ORDER BY total_revenue DESC, rep_key))::INT
           AS position,
       rep_key, rep_name, total_revenue
FROM totals
QUALIFY position <= 20
"""
