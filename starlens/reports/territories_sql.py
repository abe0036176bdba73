"""Plain SQL equivalents of the territory reports."""

TERRITORY_ANALYSIS_SQL = """
WITH totals AS (
    SELECT territory_key, territory_name, region, state, population, market_potential,
           count(DISTINCT doctor_key) AS doctors_covered,
           sum(revenue) AS total_revenue,
           sum(quantity_sold)::BIGINT AS total_units,
           sum(revenue)::DOUBLE / count(revenue) AS avg_sale_value,
           count(DISTINCT printf('%d %d', year, quarter)) AS quarters_active
    FROM fact_sales JOIN dim_territory USING (territory_key) JOIN dim_date USING (date_key)
    GROUP BY ALL
), compared AS (
    SELECT *,
           sign(total_revenue * count(total_revenue) OVER () - sum(total_revenue) OVER ()) AS side
    FROM totals
)
SELECT * EXCLUDE (side) REPLACE (total_revenue::DOUBLE AS total_revenue),
       1000 * total_revenue::DOUBLE / nullif(population, 0) AS revenue_per_1k_population,
       CASE WHEN side < 0 AND market_potential = 'High' THEN 'Underutilized'
            WHEN side > 0 AND market_potential = 'Low' THEN 'Overperforming'
            ELSE 'Expected' END AS market_alignment
FROM compared
"""

TERRITORY_REVENUE_SQL = """
SELECT territory_name, region, market_potential, population, sum(revenue)::DOUBLE AS total_revenue,
       1000 * sum(revenue)::DOUBLE / nullif(population, 0) AS revenue_per_1k_population
FROM fact_sales JOIN dim_territory USING (territory_key)
GROUP BY 1, 2, 3, 4
"""

CROSS_REGION_MATRIX_SQL = """
SELECT r.region AS rep_region,
       coalesce(sum(revenue) FILTER (t.region = 'Coastal'), 0)::DOUBLE AS coastal,
       coalesce(sum(revenue) FILTER (t.region = 'Frontier'), 0)::DOUBLE AS frontier,
       coalesce(sum(revenue) FILTER (t.region = 'Highlands'), 0)::DOUBLE AS highlands,
       coalesce(sum(revenue) FILTER (t.region = 'Lakeside'), 0)::DOUBLE AS lakeside,
       coalesce(sum(revenue) FILTER (t.region = 'Outer Isles'), 0)::DOUBLE AS outer_isles,
       coalesce(sum(revenue) FILTER (t.region = 'Prairie'), 0)::DOUBLE AS prairie,
       coalesce(sum(revenue) FILTER (t.region = 'Riverlands'), 0)::DOUBLE AS riverlands,
       coalesce(sum(revenue) FILTER (t.region IS NULL OR t.region NOT IN (
           'Coastal', 'Frontier', 'Highlands', 'Lakeside', 'Outer Isles', 'Prairie', 'Riverlands'
       )), 0)::DOUBLE AS other_regions
FROM fact_sales JOIN dim_sales_rep r USING (rep_key) JOIN dim_territory t USING (territory_key)
GROUP BY r.region
"""
