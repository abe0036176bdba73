"""Reference SQL for the sale-level reports."""

DERIVE_REVENUE_SQL = """
SELECT sale_id, product_key, quantity_sold, discount_percent,
       round(quantity_sold * unit_price::DECIMAL(20, 2) * (100 - discount_percent) * 0.01, 2)
           ::DECIMAL(22, 2) AS revenue
FROM fact_sales JOIN dim_product USING (product_key)
"""

SALE_VALUE_QUARTILES_SQL = """
WITH sales AS (
    SELECT category, revenue,
           quantile_cont((revenue * 100)::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY category)
               AS cents
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE revenue IS NOT NULL
)
SELECT category, count(*) AS sale_count,
       cents[1] / 100 AS p25, cents[2] / 100 AS p50, cents[3] / 100 AS p75,
       count(*) FILTER (revenue * 100 >= cents[3]) AS top_sale_count,
       (sum(revenue) FILTER (revenue * 100 >= cents[3]))::DOUBLE AS top_revenue
FROM sales
GROUP BY category, cents
"""
