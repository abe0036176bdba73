"""DuckDB reference SQL for the sales rep queries."""

from starlens.reports.reps_sql import REP_PERFORMANCE_SQL, REP_SALES_TOTALS_SQL

TEAM_REVENUE_SQL = """
SELECT region, team, count(DISTINCT rep_key) AS selling_reps, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_sales_rep USING (rep_key)
GROUP BY ALL
"""

REP_TERRITORIES_SQL = """
SELECT DISTINCT rep_key, territory_key FROM fact_sales
WHERE rep_key IS NOT NULL AND territory_key IS NOT NULL
"""

REP_BAND_THRESHOLDS_SQL = f"""
SELECT quantile_cont(round(total_revenue * 100), 0.25) / 100 AS p25,
       quantile_cont(round(total_revenue * 100), 0.75) / 100 AS p75
FROM ({REP_PERFORMANCE_SQL})
"""

DISTANCE_TO_NEXT_BAND_SQL = f"""
WITH bar AS ({REP_BAND_THRESHOLDS_SQL})
SELECT rep_key, total_revenue,
       CASE performance_category WHEN 'Underperformer' THEN (SELECT p25 FROM bar)
            WHEN 'Average Performer' THEN (SELECT p75 FROM bar) END - total_revenue AS shortfall
FROM ({REP_PERFORMANCE_SQL})
WHERE total_revenue IS NOT NULL
"""

REP_UNIT_RANKS_SQL = f"""
SELECT rep_key, total_units_sold,
       rank() OVER (ORDER BY total_units_sold DESC NULLS FIRST) AS unit_rank
FROM ({REP_PERFORMANCE_SQL})
"""

TIER_PEER_AVERAGES_SQL = f"""
SELECT rep_key, performance_tier, total_revenue,
       avg(total_revenue) OVER (PARTITION BY performance_tier) AS tier_average
FROM ({REP_PERFORMANCE_SQL})
"""

TIER_HEADCOUNTS_SQL = """
SELECT performance_tier, count(*) AS rep_count FROM dim_sales_rep
WHERE performance_tier IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""

REPS_WITH_FEW_DOCTORS_SQL = """
SELECT rep_key, count(DISTINCT doctor_key) AS doctors, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales
WHERE rep_key IS NOT NULL
GROUP BY 1 HAVING doctors < 10
"""

REP_PRODUCTIVITY_SQL = f"""
SELECT rep_key, total_revenue / nullif(unique_doctors_covered, 0) AS revenue_per_doctor,
       total_revenue / nullif(total_units_sold, 0) AS revenue_per_unit,
       total_revenue / nullif(experience_years, 0) AS revenue_per_year_of_experience
FROM ({REP_PERFORMANCE_SQL})
"""

NEWEST_HIRES_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY hire_date DESC, rep_key))::INT AS position
FROM ({REP_SALES_TOTALS_SQL})
WHERE hire_date IS NOT NULL
QUALIFY position <= 10
"""
