"""Reference SQL for the exact distinct counts that the reach reports approximate."""

EXACT_PRODUCT_REACH_SQL = """
SELECT product_name, category, count(*) AS sale_count,
       count(DISTINCT doctor_key) AS prescribers, count(DISTINCT rep_key) AS reps
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
"""

EXACT_REACH_ROLLUP_SQL = """
WITH sales AS (
    SELECT region, date, doctor_key, unnest(['month', 'quarter', 'year']) AS grain
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
    WHERE doctor_key IS NOT NULL
)
SELECT region, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS sale_count,
       count(DISTINCT doctor_key) AS doctors
FROM sales
GROUP BY ALL
"""
