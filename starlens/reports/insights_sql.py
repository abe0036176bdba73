"""Reference SQL for the insight reports."""

UNDERPERFORMING_TERRITORIES_SQL = """
SELECT territory_name, region, sum(revenue)::DOUBLE AS total_revenue,
       (sum(sum(revenue)) OVER ())::DOUBLE / count(sum(revenue)) OVER ()
           AS avg_revenue_by_potential
FROM fact_sales JOIN dim_territory USING (territory_key)
WHERE market_potential = 'High'
GROUP BY 1, 2
QUALIFY 10 * sum(revenue) * count(sum(revenue)) OVER () < 7 * sum(sum(revenue)) OVER ()
"""

REGION_MARKETING_ROI_SQL = """
WITH returns AS (
    SELECT region, sum(revenue)::DOUBLE AS total_revenue,
           sum(marketing_spend)::DOUBLE AS total_marketing,
           (sum(revenue) * 100)::DOUBLE / nullif(sum(marketing_spend) * 100, 0) AS roi
    FROM fact_sales JOIN dim_territory USING (territory_key)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY roi DESC NULLS FIRST, region NULLS LAST))::INT AS position
FROM returns
"""

MARKETING_REALLOCATION_SQL = f"""
WITH ends AS (
    SELECT first(r ORDER BY position) AS best, last(r ORDER BY position) AS worst, count(*) AS n
    FROM ({REGION_MARKETING_ROI_SQL}) r
)
SELECT best.region AS best_roi_region, worst.region AS worst_roi_region,
       best.roi AS best_roi, worst.roi AS worst_roi,
       if(n > 1, coalesce(worst.total_marketing, 0) / 5, 0) AS moved_spend,
       coalesce(best.total_marketing, 0) + moved_spend AS best_new_spend,
       coalesce(worst.total_marketing, 0) - moved_spend AS worst_new_spend
FROM ends
WHERE n > 0
"""

LOW_PENETRATION_PRODUCTS_SQL = """
WITH reach AS (
    SELECT product_name, category, count(DISTINCT doctor_key) AS prescriber_count,
           sum(revenue)::DOUBLE AS total_revenue
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT (row_number() OVER (
           ORDER BY total_revenue DESC NULLS FIRST, product_name NULLS LAST, category NULLS LAST
       ))::INT AS position, *
FROM reach
WHERE prescriber_count < 50
QUALIFY position <= 5
"""

# Covers the structured columns of `insights_report`; the two free-text columns are omitted.
FINDING_SUBJECTS_SQL = f"""
WITH findings AS (
    SELECT 1 AS place, 'Territory Optimization' AS category, count(*) AS subject_count,
           list(coalesce(territory_name, 'unknown')
                ORDER BY total_revenue, territory_name NULLS LAST)[:3] AS names
    FROM ({UNDERPERFORMING_TERRITORIES_SQL})
    HAVING count(*) > 0
    UNION ALL
    SELECT 2, 'Marketing ROI', 2,
           [coalesce(best_roi_region, 'unknown'), coalesce(worst_roi_region, 'unknown')]
    FROM ({MARKETING_REALLOCATION_SQL})
    UNION ALL
    SELECT 3, 'Product Growth', count(*), list(coalesce(product_name, 'unknown') ORDER BY position)
    FROM ({LOW_PENETRATION_PRODUCTS_SQL})
)
SELECT (row_number() OVER (ORDER BY place))::INT AS insight_no, category, subject_count,
       coalesce(array_to_string(names, ', '), '') AS subjects
FROM findings
"""
