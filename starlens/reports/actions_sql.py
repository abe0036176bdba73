"""DuckDB reference SQL for the recommended action reports."""

from starlens.reports.insights_sql import (
    LOW_PENETRATION_PRODUCTS_SQL,
    UNDERPERFORMING_TERRITORIES_SQL,
)
from starlens.reports.reps_sql import REP_PERFORMANCE_SQL

REP_REALLOCATION_CANDIDATES_SQL = f"""
WITH proposals AS (
    SELECT territory_name, region,
           (row_number() OVER (
               PARTITION BY territory_name, region ORDER BY reps.total_revenue DESC, rep_key
           ))::INT AS position,
           rep_key, reps.total_revenue AS rep_revenue
    FROM ({UNDERPERFORMING_TERRITORIES_SQL}) JOIN ({REP_PERFORMANCE_SQL}) reps USING (region)
    WHERE performance_category = 'Top Performer'
    QUALIFY position <= 3
)
SELECT *, (
    SELECT count(*) FROM fact_sales s JOIN dim_territory t USING (territory_key)
    WHERE s.rep_key = p.rep_key AND t.market_potential = 'High' AND t.region = p.region
      AND t.territory_name IS NOT DISTINCT FROM p.territory_name
) AS sales_there
FROM proposals p
"""

PRESCRIBER_EXPANSION_TARGETS_SQL = f"""
WITH chosen AS (
    SELECT position AS product_no, product_name, category, prescriber_count
    FROM ({LOW_PENETRATION_PRODUCTS_SQL})
), buyers AS (
    SELECT DISTINCT product_no, doctor_key, specialty
    FROM chosen c
    JOIN dim_product p ON p.product_name IS NOT DISTINCT FROM c.product_name
                      AND p.category IS NOT DISTINCT FROM c.category
    JOIN fact_sales USING (product_key) JOIN dim_doctor USING (doctor_key)
), doctors AS (
    SELECT doctor_key, specialty, coalesce(sum(revenue), 0)::DOUBLE AS doctor_revenue
    FROM dim_doctor LEFT JOIN fact_sales USING (doctor_key)
    GROUP BY ALL
)
SELECT product_name, category,
       (row_number() OVER (PARTITION BY product_no ORDER BY doctor_revenue DESC, doctor_key))::INT
           AS position,
       doctor_key, specialty, doctor_revenue
FROM chosen
JOIN (SELECT DISTINCT product_no, specialty FROM buyers) USING (product_no)
JOIN doctors USING (specialty)
ANTI JOIN buyers USING (product_no, doctor_key)
QUALIFY position <= prescriber_count
"""
