"""Plain SQL equivalents of the trend reports."""

QUARTERLY_TRENDS_SQL = """
SELECT year, quarter, region,
       sum(revenue)::DOUBLE AS quarterly_revenue,
       sum(quantity_sold)::BIGINT AS quarterly_units,
       count(DISTINCT rep_key) AS active_reps,
       sum(marketing_spend)::DOUBLE AS quarterly_marketing,
       (lag(sum(revenue)) OVER history)::DOUBLE AS prev_quarter_revenue,
       100 * (sum(revenue) - lag(sum(revenue)) OVER history)::DOUBLE
           / nullif(prev_quarter_revenue, 0) AS qoq_growth_rate,
       sum(revenue)::DOUBLE / nullif(sum(marketing_spend), 0) AS marketing_efficiency
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
GROUP BY 1, 2, 3
WINDOW history AS (PARTITION BY region ORDER BY year NULLS LAST, quarter NULLS LAST)
"""

REVENUE_BRIDGE_SQL = """
WITH products AS (
    SELECT region, product_key, date_trunc('quarter', date)::DATE AS sold_in,
           sum(quantity_sold) AS units, (sum(revenue) * 100)::HUGEINT AS cents
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
    WHERE quantity_sold > 0 AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(n.region, o.region) AS region,
       coalesce(n.sold_in, o.sold_in + INTERVAL 3 MONTH)::DATE AS quarter_start,
       coalesce(sum(o.cents), 0) / 100 AS previous_revenue,
       coalesce(sum(n.cents), 0) / 100 AS revenue,
       coalesce(sum(o.cents * n.units // o.units - o.cents), 0) / 100 AS volume_effect,
       coalesce(sum(n.cents - o.cents * n.units // o.units), 0) / 100 AS price_effect,
       coalesce(sum(n.cents) FILTER (o.cents IS NULL), 0) / 100 AS gained_products,
       coalesce(-sum(o.cents) FILTER (n.cents IS NULL), 0) / 100 AS lost_products
FROM products n FULL JOIN products o
  ON n.region IS NOT DISTINCT FROM o.region AND n.product_key IS NOT DISTINCT FROM o.product_key
 AND n.sold_in = o.sold_in + INTERVAL 3 MONTH
GROUP BY 1, 2
HAVING quarter_start > (SELECT min(sold_in) FROM products)
   AND quarter_start <= (SELECT max(sold_in) FROM products)
"""

PRESCRIBER_RETENTION_SQL = """
WITH sales AS (
    SELECT doctor_key, date, revenue,
           date_trunc('quarter', min(date) OVER (PARTITION BY doctor_key))::DATE AS cohort
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE doctor_key IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT doctor_key) AS won,
           unnest(range(date_diff('quarter', cohort, (SELECT max(date) FROM sales)) + 1)) AS age
    FROM sales GROUP BY cohort
)
SELECT c.cohort, age::INT AS quarters_on, count(DISTINCT doctor_key) AS active_doctors,
       sum(revenue)::DOUBLE AS total_revenue, active_doctors / won AS retention
FROM cohorts c
LEFT JOIN sales s ON s.cohort = c.cohort AND date_diff('quarter', s.cohort, date) = age
GROUP BY 1, 2, won
"""
