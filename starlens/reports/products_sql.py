"""Reference SQL for the product reports."""

PRODUCT_PERFORMANCE_SQL = """
SELECT category, product_name, unit_price, patent_status,
       sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_units_sold,
       sum(discount_percent)::DOUBLE / count(discount_percent) AS avg_discount,
       count(DISTINCT doctor_key) AS unique_prescribers,
       sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER rivals, 0) AS category_revenue_share,
       rank() OVER (rivals ORDER BY sum(revenue) DESC NULLS FIRST) AS rank_in_category
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY 1, 2, 3, 4 WINDOW rivals AS (PARTITION BY category)
"""

TOP_PRESCRIBERS_PER_PRODUCT_SQL = """
SELECT product_key,
       (row_number() OVER (product ORDER BY sum(revenue) DESC, doctor_key))::INT AS position,
       doctor_key, count(*) AS sale_count, sum(revenue)::DOUBLE AS total_revenue,
       sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER product, 0) AS product_share
FROM fact_sales
WHERE product_key IS NOT NULL AND doctor_key IS NOT NULL AND revenue IS NOT NULL
GROUP BY product_key, doctor_key WINDOW product AS (PARTITION BY product_key)
QUALIFY position <= 10
"""

HEAVY_PRESCRIBERS_SQL = """
SELECT product_key, doctor_key,
       (sum(count(*)) OVER (PARTITION BY product_key))::BIGINT AS product_sales,
       count(*) AS approx_sales
FROM fact_sales
WHERE product_key IS NOT NULL AND doctor_key IS NOT NULL
GROUP BY product_key, doctor_key
QUALIFY approx_sales * 50 >= product_sales
"""

PRODUCT_LAUNCH_UPTAKE_SQL = """
WITH periods AS (
    SELECT product_key, launch_date,
           unnest(range(date_diff('day', launch_date, (SELECT max(date) FROM dim_date)) // 60 + 1))
               AS step
    FROM dim_product
    WHERE launch_date BETWEEN (SELECT min(date) FROM dim_date) AND (SELECT max(date) FROM dim_date)
), sales AS (
    SELECT product_key, sale_id, revenue, date_diff('day', launch_date, date) // 60 AS step,
           doctor_key IS NOT NULL
               AND row_number() OVER (PARTITION BY product_key, doctor_key ORDER BY date) = 1 AS won
    FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
    WHERE date >= launch_date
), uptake AS (
    SELECT product_key, (step + 1)::INT AS period_no,
           launch_date + (step * 60)::INT AS period_start, count(sale_id) AS sale_count,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
           count(*) FILTER (won) AS new_prescribers
    FROM periods LEFT JOIN sales USING (product_key, step)
    GROUP BY 1, 2, 3
)
SELECT *, (sum(new_prescribers) OVER (PARTITION BY product_key ORDER BY period_no))::BIGINT
           AS prescribers_so_far
FROM uptake
"""

REVENUE_CONCENTRATION_SQL = """
WITH buyers AS (
    SELECT category, sum(revenue) AS spent, count(*) OVER rivals AS n,
           row_number() OVER (rivals ORDER BY spent) AS place,
           count(*) OVER (rivals ORDER BY spent) AS at_most
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE doctor_key IS NOT NULL
    GROUP BY category, doctor_key HAVING spent > 0
    WINDOW rivals AS (PARTITION BY category)
)
SELECT category, n AS doctors, sum(spent)::DOUBLE AS total_revenue,
       2 * sum(place * spent)::DOUBLE / (n * total_revenue) - (n + 1) / n AS gini,
       (sum(spent) FILTER (10 * (at_most - 1) >= 9 * (n - 1))) / total_revenue AS top_decile_share
FROM buyers
GROUP BY category, n
"""
