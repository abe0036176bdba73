"""DuckDB reference SQL for the pricing queries."""

from starlens.reports.sales_sql import DERIVE_REVENUE_SQL

SALE_CONTRIBUTIONS_SQL = """
SELECT * EXCLUDE (revenue, marketing_spend), revenue - marketing_spend AS contribution
FROM fact_sales
"""

LOSS_MAKING_SALES_SQL = """
SELECT * FROM fact_sales WHERE quantity_sold > 0 AND revenue > 0 AND marketing_spend > revenue
"""

COMPLETE_SALES_SQL = "SELECT * FROM fact_sales WHERE COLUMNS(*) IS NOT NULL"

SALES_BY_KIND_SQL = """
SELECT CASE WHEN least(quantity_sold, revenue) < 0 THEN 'return'
            WHEN revenue = 0 THEN 'free goods'
            WHEN quantity_sold >= 100 THEN 'bulk'
            ELSE 'regular' END AS kind,
       count(*) AS sale_count, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales
GROUP BY 1
"""

REALISED_UNIT_PRICES_SQL = """
SELECT sale_id, product_key,
       (sign(revenue) * sign(quantity_sold) * 0.01 * (
           ((abs(revenue) * 200)::BIGINT + abs(quantity_sold::BIGINT))
           // nullif(2 * abs(quantity_sold::BIGINT), 0)
       ))::DECIMAL(13, 2) AS realised_price,
       floor(discount_percent)::INT AS discount_step
FROM fact_sales
"""

LIST_PRICE_GAPS_SQL = f"""
SELECT product_key, sum(gap)::DOUBLE AS total_gap, sqrt(avg(gap::DOUBLE ** 2)) AS typical_gap
FROM (SELECT billed.product_key, billed.revenue - listed.revenue AS gap
      FROM fact_sales billed JOIN ({DERIVE_REVENUE_SQL}) listed USING (sale_id))
WHERE gap IS NOT NULL
GROUP BY ALL
"""

AVERAGE_DISCOUNTS_SQL = """
SELECT category, patent_status, avg(discount_percent)::DOUBLE AS avg_discount,
       avg(quantity_sold) AS avg_quantity
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
"""

MONTHLY_LEDGER_SQL = """
SELECT date_trunc('month', date)::DATE AS month_start, unnest([1, 2, 3]) AS line_no,
       unnest(['billed', 'refunded', 'marketing']) AS account,
       unnest([sum(if(revenue > 0, revenue, 0)), sum(if(revenue < 0, revenue, 0)),
               coalesce(-sum(marketing_spend), 0)])::DOUBLE AS amount
FROM fact_sales LEFT JOIN dim_date USING (date_key)
GROUP BY 1
"""
