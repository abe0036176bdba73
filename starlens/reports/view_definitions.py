"""Spark SQL view definitions for the five main reports, referencing the six tables by name.

A DataFrame is bound to its session and to the files it was read from. SQL text can be persisted
with a warehouse and is re-resolved on every read, so the views are defined separately in SQL.
"""

from __future__ import annotations

import datetime

from starlens.operators.ranking import block_id_sql
from starlens.reports.reps import PERFORMANCE_BANDS

# Blocks per unit of ln(1 + |x|), so that one task ranks only values within 0.025% of each other.
RANK_BLOCKS = 2**12

# Null sorts as the largest value, so it gets the highest block ID.
_NULL_BLOCK = 2**63 - 1


def build_view_definitions(as_of: datetime.date | None = None) -> dict[str, str]:
    """Return each view's SQL by name. Recency is relative to `as_of` (default: the query date)."""
    return {
        "vw_rep_performance": _REP_PERFORMANCE_VIEW_SQL,
        "vw_territory_analysis": _TERRITORY_ANALYSIS_VIEW_SQL,
        "vw_doctor_insights": _doctor_insights_view_sql(
            f"DATE '{as_of}'" if as_of else "current_date()"
        ),
        "vw_product_performance": _PRODUCT_PERFORMANCE_VIEW_SQL,
        "vw_quarterly_trends": _QUARTERLY_TRENDS_VIEW_SQL,
    }


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator} * 100), double({denominator} * 100))"


def _null_safe_key_sql(value_expr: str) -> str:
    """Build a null-safe join key by wrapping the value in a struct, where nulls compare equal."""
    return f"struct({value_expr} AS value)"


def _cumulative_counts_cte(cte_name: str, value_expr: str) -> str:
    """Build the SQL equivalent of `build_cumulative_counts` for a column of `totals`.

    The result is a CTE named `cte_name`, keyed by `step`. Spark eliminates a left join to it when
    none of its columns are selected, provided it can prove that the key is unique. That works with
    `=` but not with `<=>`, so `step` and `block` must never be null.
    """
    return f"""{cte_name}_steps AS (
    SELECT *, coalesce({block_id_sql("step.value", RANK_BLOCKS)}, {_NULL_BLOCK}) AS block
    FROM (SELECT {_null_safe_key_sql(value_expr)} AS step, count(*) AS ties, count({value_expr}) AS filled
          FROM totals GROUP BY ALL)
), {cte_name}_blocks AS (
    SELECT block, sum(ties) OVER (ORDER BY block) - ties AS below,
           sum(ties) OVER () AS total, sum(filled) OVER () AS filled
    FROM (SELECT block, sum(ties) AS ties, sum(filled) AS filled FROM {cte_name}_steps GROUP BY block)
), {cte_name} AS (
    SELECT step, total, b.filled,
           below + sum(ties) OVER (PARTITION BY block ORDER BY step.value) AS reached
    FROM {cte_name}_steps JOIN {cte_name}_blocks b USING (block)
)"""


# Ranks read their values from `measures`, and the optimizer cannot prune columns through
# `element_at`. When a rank is selected, every reference to `totals` therefore needs the same
# measures and shares one scan of the sales table. When no rank is selected, the cumulative count
# CTEs are eliminated and unused measures are pruned.
_REP_PERFORMANCE_VIEW_SQL = f"""
WITH measured AS (
    SELECT rep_key, count(*) AS sales, count(DISTINCT doctor_key) AS doctors,
           sum(revenue) AS revenue, count(revenue) AS priced, sum(quantity_sold) AS units,
           sum(marketing_spend) AS spend, {_ratio_sql("sum(revenue)", "sum(marketing_spend)")} AS roi
    FROM fact_sales GROUP BY rep_key
), totals AS (
    SELECT *, element_at(array(struct(m.*)), 1) AS measures
    FROM dim_sales_rep JOIN measured m USING (rep_key)
), {_cumulative_counts_cte("by_revenue", "measures.revenue")}, {_cumulative_counts_cte("by_roi", "measures.roi")}
SELECT rep_key, rep_name, region, team, performance_tier, experience_years,
       sales AS total_transactions, doctors AS unique_doctors_covered,
       double(revenue) AS total_revenue, {_ratio_sql("revenue", "priced")} AS avg_transaction_value,
       units AS total_units_sold, double(spend) AS total_marketing_spend, roi AS marketing_roi,
       r.total - r.reached + 1 AS revenue_rank, m.total - m.reached + 1 AS roi_rank,
       CASE WHEN revenue IS NULL OR r.reached - 1 < 0.25 * (r.filled - 1) THEN '{PERFORMANCE_BANDS[2]}'
            WHEN r.reached - 1 < 0.75 * (r.filled - 1) THEN '{PERFORMANCE_BANDS[1]}'
            ELSE '{PERFORMANCE_BANDS[0]}' END AS performance_category
FROM totals LEFT JOIN by_revenue r ON {_null_safe_key_sql("measures.revenue")} = r.step
            LEFT JOIN by_roi m ON {_null_safe_key_sql("measures.roi")} = m.step
"""

_TERRITORY_ANALYSIS_VIEW_SQL = f"""
WITH totals AS (
    SELECT territory_key, count(DISTINCT doctor_key) AS doctors_covered, sum(revenue) AS revenue,
           count(revenue) AS priced, sum(quantity_sold) AS total_units,
           count(DISTINCT year, quarter) AS quarters_active
    FROM fact_sales JOIN dim_date USING (date_key) GROUP BY territory_key
), compared AS (
    SELECT *, revenue * count(revenue) OVER () - sum(revenue) OVER () AS excess_over_mean
    FROM dim_territory JOIN totals USING (territory_key)
)
SELECT territory_key, territory_name, region, state, population, market_potential, doctors_covered,
       double(revenue) AS total_revenue, total_units,
       {_ratio_sql("revenue", "priced")} AS avg_sale_value, quarters_active,
       {_ratio_sql("revenue", "bigint(population)")} * 1000 AS revenue_per_1k_population,
       CASE WHEN market_potential = 'High' AND excess_over_mean < 0 THEN 'Underutilized'
            WHEN market_potential = 'Low' AND excess_over_mean > 0 THEN 'Overperforming'
            ELSE 'Expected' END AS market_alignment
FROM compared
"""


def _doctor_insights_view_sql(as_of_expr: str) -> str:
    return f"""
WITH activity AS (
    SELECT doctor_key, count(*) AS sales, count(DISTINCT product_key) AS products,
           sum(revenue) AS revenue, avg(quantity_sold) AS mean_quantity,
           count(DISTINCT rep_key) AS reps, max(date) AS last_date
    FROM fact_sales LEFT JOIN dim_date USING (date_key) GROUP BY doctor_key
)
SELECT doctor_key, doctor_name, specialty, prescription_volume,
       coalesce(sales, 0) AS prescription_count,
       coalesce(products, 0) AS unique_products_prescribed,
       double(revenue) AS total_prescription_value, mean_quantity AS avg_quantity_per_prescription,
       coalesce(reps, 0) AS reps_interacted_with, last_date AS last_prescription_date,
       datediff({as_of_expr}, last_date) AS days_since_last_prescription
FROM dim_doctor LEFT JOIN activity USING (doctor_key)
"""


_PRODUCT_PERFORMANCE_VIEW_SQL = f"""
WITH totals AS (
    SELECT category, product_name, unit_price, patent_status, sum(revenue) AS revenue,
           sum(quantity_sold) AS total_units_sold,
           {_ratio_sql("sum(discount_percent)", "count(discount_percent)")} AS avg_discount,
           count(DISTINCT doctor_key) AS unique_prescribers
    FROM fact_sales JOIN dim_product USING (product_key) GROUP BY ALL
)
SELECT category, product_name, unit_price, patent_status, double(revenue) AS total_revenue,
       total_units_sold, avg_discount, unique_prescribers,
       {_ratio_sql("revenue", "sum(revenue) OVER (PARTITION BY category)")} AS category_revenue_share,
       bigint(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS FIRST))
           AS rank_in_category
FROM totals
"""

_QUARTERLY_TRENDS_VIEW_SQL = f"""
WITH totals AS (
    SELECT year, quarter, region, sum(revenue) AS revenue, sum(quantity_sold) AS quarterly_units,
           count(DISTINCT rep_key) AS active_reps, sum(marketing_spend) AS spend
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
    GROUP BY ALL
), compared AS (
    SELECT *, lag(revenue) OVER (PARTITION BY region ORDER BY year NULLS LAST, quarter NULLS LAST)
                  AS previous
    FROM totals
)
SELECT year, quarter, region, double(revenue) AS quarterly_revenue, quarterly_units, active_reps,
       double(spend) AS quarterly_marketing, double(previous) AS prev_quarter_revenue,
       {_ratio_sql("(revenue - previous)", "previous")} * 100 AS qoq_growth_rate,
       {_ratio_sql("revenue", "spend")} AS marketing_efficiency
FROM compared
"""
