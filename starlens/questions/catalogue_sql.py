"""DuckDB reference SQL for the product queries."""

from starlens.reports.doctors import YEAR_END_CLOSE

PRODUCT_VOLUMES_SQL = """
SELECT product_key, coalesce(product_name, 'unknown') AS product_name,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_units
FROM dim_product LEFT JOIN fact_sales USING (product_key)
GROUP BY 1, 2
"""

LATEST_PRODUCT_SALES_SQL = """
SELECT product_key, max(date) AS last_date, max(sale_id) AS last_entered_sale_id
FROM fact_sales LEFT JOIN dim_date USING (date_key)
WHERE product_key IS NOT NULL
GROUP BY ALL
"""

IDLE_LISTINGS_SQL = f"""
SELECT product_key, territory_key,
       date_diff('day', max(date), DATE '{YEAR_END_CLOSE}')::INT AS days_idle
FROM fact_sales JOIN dim_date USING (date_key)
WHERE product_key IS NOT NULL AND territory_key IS NOT NULL
GROUP BY ALL
"""

PRODUCT_ACTIVE_QUARTERS_SQL = """
SELECT product_key, count(DISTINCT printf('%d %d', year, quarter)) AS quarters_active
FROM fact_sales JOIN dim_date USING (date_key)
WHERE product_key IS NOT NULL
GROUP BY ALL
"""

CATEGORY_MARKETING_RETURN_SQL = """
SELECT category, sum(revenue)::DOUBLE / nullif(sum(marketing_spend), 0) AS roi
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
"""

PATENT_EXPOSURE_SQL = """
SELECT category, patent_status, sum(revenue)::DOUBLE AS total_revenue,
       total_revenue / nullif(sum(sum(revenue)) OVER (PARTITION BY category), 0) AS revenue_share
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY 1, 2
"""

CATEGORY_BEST_SELLERS_SQL = """
WITH leaders AS (
    SELECT category, coalesce(product_name, 'unknown') AS name, sum(revenue) AS earned,
           row_number() OVER (PARTITION BY category ORDER BY earned DESC, product_key) AS place
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE revenue IS NOT NULL
    GROUP BY category, product_name, product_key
    QUALIFY place <= 3
)
SELECT category, string_agg(name, ', ' ORDER BY place) AS best_sellers,
       sum(earned)::DOUBLE AS total_revenue
FROM leaders
GROUP BY ALL
"""
