"""Reference SQL for the sales rep reports."""

PERFORMANCE_BAND_SQL = """CASE WHEN total_revenue::DOUBLE >= p75 THEN 'Top Performer'
            WHEN total_revenue::DOUBLE >= p25 THEN 'Average Performer'
            ELSE 'Underperformer' END"""

REP_PERFORMANCE_SQL = f"""
WITH totals AS (
    SELECT rep_key, rep_name, region, team, performance_tier, experience_years,
           count(*) AS total_transactions,
           count(DISTINCT doctor_key) AS unique_doctors_covered,
           sum(revenue)::DOUBLE AS total_revenue,
           sum(revenue)::DOUBLE / count(revenue) AS avg_transaction_value,
           sum(quantity_sold)::BIGINT AS total_units_sold,
           sum(marketing_spend)::DOUBLE AS total_marketing_spend,
           (sum(revenue) * 100)::DOUBLE / nullif(sum(marketing_spend) * 100, 0) AS marketing_roi,
           quantile_cont((sum(revenue) * 100)::DOUBLE, 0.25) OVER () / 100 AS p25,
           quantile_cont((sum(revenue) * 100)::DOUBLE, 0.75) OVER () / 100 AS p75
    FROM fact_sales JOIN dim_sales_rep USING (rep_key)
    GROUP BY rep_key, rep_name, region, team, performance_tier, experience_years
)
SELECT * EXCLUDE (p25, p75),
       rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (ORDER BY marketing_roi DESC NULLS FIRST) AS roi_rank,
       {PERFORMANCE_BAND_SQL} AS performance_category
FROM totals
"""

REP_QUARTERLY_BANDS_SQL = f"""
WITH totals AS (
    SELECT rep_key, date_trunc('quarter', date)::DATE AS quarter_start,
           sum(revenue) AS total_revenue
    FROM fact_sales JOIN dim_sales_rep USING (rep_key) JOIN dim_date USING (date_key)
    WHERE revenue IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY quarter_start ORDER BY total_revenue DESC) AS revenue_rank,
           quantile_cont((total_revenue * 100)::DOUBLE, 0.25) OVER same_quarter / 100 AS p25,
           quantile_cont((total_revenue * 100)::DOUBLE, 0.75) OVER same_quarter / 100 AS p75
    FROM totals WINDOW same_quarter AS (PARTITION BY quarter_start)
), banded AS (SELECT *, {PERFORMANCE_BAND_SQL} AS performance_category FROM ranked)
SELECT rep_key, quarter_start, banded.total_revenue::DOUBLE AS total_revenue, revenue_rank,
       performance_category, lag(performance_category) OVER history AS prev_category,
       (banded.total_revenue - lag(banded.total_revenue) OVER history)::DOUBLE
           / nullif(lag(banded.total_revenue) OVER history, 0) * 100 AS growth_rate
FROM banded WINDOW history AS (PARTITION BY rep_key ORDER BY quarter_start)
"""

REP_PEER_GAP_SQL = """
WITH totals AS (
    SELECT rep_key, region, team, sum(revenue) AS own,
           count(*) OVER peers AS peer_count, sum(sum(revenue)) OVER peers AS together
    FROM fact_sales JOIN dim_sales_rep USING (rep_key)
    WHERE revenue IS NOT NULL
    GROUP BY rep_key, region, team WINDOW peers AS (PARTITION BY region, team)
)
SELECT rep_key, region, team, own::DOUBLE AS total_revenue, peer_count,
       together::DOUBLE / peer_count AS peer_average,
       own::DOUBLE / nullif(peer_average, 0) AS peer_ratio,
       own * peer_count * 10 < together * 7 AS lagging
FROM totals
"""

REP_SALES_TOTALS_SQL = """
SELECT rep_key, rep_name, hire_date, count(sale_id) AS sale_count,
       sum(revenue)::DECIMAL(22, 2) AS total_revenue
FROM dim_sales_rep LEFT JOIN fact_sales USING (rep_key)
GROUP BY ALL
"""
