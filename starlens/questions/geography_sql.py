"""DuckDB reference SQL for the geographic queries."""

STATE_TOTALS_SQL = """
SELECT state, sum(revenue)::DOUBLE AS total_revenue, sum(marketing_spend)::DOUBLE AS total_marketing
FROM fact_sales JOIN dim_territory USING (territory_key)
GROUP BY ALL
"""

MARKET_MIX_SQL = """
SELECT year, region, category, specialty, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales
NATURAL JOIN dim_date NATURAL JOIN dim_territory NATURAL JOIN dim_product NATURAL JOIN dim_doctor
GROUP BY ALL
"""

TERRITORY_LEAGUE_TABLES_SQL = """
SELECT *, (rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS FIRST))::INT
           AS rank_in_region
FROM (SELECT territory_key, region, sum(revenue)::DOUBLE AS revenue
      FROM fact_sales JOIN dim_territory USING (territory_key) GROUP BY 1, 2)
"""

TERRITORY_BUDGETS_SQL = """
SELECT *, avg(marketing_spend) OVER () AS average_spend
FROM (SELECT territory_key, market_potential, sum(marketing_spend)::DOUBLE AS marketing_spend
      FROM fact_sales JOIN dim_territory USING (territory_key) GROUP BY 1, 2)
"""

REGIONAL_EXTREMES_SQL = """
SELECT region,
       first(territory_name ORDER BY roi DESC NULLS FIRST, territory_key) AS best_territory,
       last(territory_name ORDER BY roi DESC NULLS FIRST, territory_key) AS worst_territory
FROM (SELECT region, territory_key, territory_name,
             (sum(revenue) * 100)::DOUBLE / nullif(sum(marketing_spend) * 100, 0) AS roi
      FROM fact_sales JOIN dim_territory USING (territory_key) GROUP BY ALL)
GROUP BY region
"""
