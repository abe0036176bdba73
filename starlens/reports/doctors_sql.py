"""DuckDB reference SQL for the doctor reports."""

from starlens.reports.doctors import YEAR_END_CLOSE

DOCTOR_INSIGHTS_SQL = f"""
SELECT doctor_key, doctor_name, specialty, prescription_volume,
       count(sale_id) AS prescription_count,
       count(DISTINCT product_key) AS unique_products_prescribed,
       sum(revenue)::DOUBLE AS total_prescription_value,
       avg(quantity_sold) AS avg_quantity_per_prescription,
       count(DISTINCT rep_key) AS reps_interacted_with,
       max(date) AS last_prescription_date,
       date_diff('day', max(date), DATE '{YEAR_END_CLOSE}')::INT AS days_since_last_prescription
FROM dim_doctor LEFT JOIN fact_sales USING (doctor_key) LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
"""

DOCTOR_VALUE_BANDS_SQL = """
WITH totals AS (
    SELECT doctor_key, specialty, (sum(revenue) * 100)::DOUBLE AS cents
    FROM fact_sales JOIN dim_doctor USING (doctor_key)
    WHERE revenue IS NOT NULL
    GROUP BY ALL
)
SELECT doctor_key, specialty, cents / 100 AS total_revenue,
       rank() OVER (ORDER BY cents DESC) AS revenue_rank,
       rank() OVER (PARTITION BY specialty ORDER BY cents DESC) AS rank_in_specialty,
       CASE WHEN cents >= quantile_cont(cents, 0.75) OVER () THEN 'top'
            WHEN cents >= quantile_cont(cents, 0.25) OVER () THEN 'middle'
            ELSE 'bottom' END AS value_band
FROM totals
"""

LAPSED_PRESCRIBERS_SQL = f"""
SELECT doctor_key, doctor_name, date AS last_date, rep_key AS last_rep_key,
       product_key AS last_product_key,
       date_diff('day', date, DATE '{YEAR_END_CLOSE}')::INT AS days_inactive,
       count(*) OVER doctor AS sale_count, (sum(revenue) OVER doctor)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_doctor USING (doctor_key) JOIN dim_date USING (date_key)
WINDOW doctor AS (PARTITION BY doctor_key)
QUALIFY row_number() OVER (doctor ORDER BY date DESC, sale_id DESC) = 1 AND days_inactive > 180
"""

DOCTOR_REORDER_GAPS_SQL = """
SELECT sale_id, doctor_key, date AS sale_date, row_number() OVER history AS sale_no,
       lag(sale_id) OVER history AS prev_sale_id,
       date_diff('day', lag(date) OVER history, date)::INT AS gap_days,
       (revenue - lag(revenue) OVER history)::DOUBLE
           / nullif(lag(revenue) OVER history, 0) * 100 AS revenue_growth
FROM fact_sales JOIN dim_date USING (date_key)
WHERE doctor_key IS NOT NULL
WINDOW history AS (PARTITION BY doctor_key ORDER BY date, sale_id)
"""

DOCTOR_CALL_SHEET_SQL = """
WITH by_name AS (
    SELECT doctor_key, doctor_name, product_name, sum(revenue) AS revenue
    FROM fact_sales JOIN dim_doctor USING (doctor_key) JOIN dim_product USING (product_key)
    WHERE revenue IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT doctor_key, doctor_name, count(*) AS product_count,
       array_to_string(list(product_name ORDER BY revenue DESC, product_name)[:3], ', ')
           AS top_products,
       format('{:,.2f}', sum(revenue)::DOUBLE) AS revenue_text
FROM by_name
GROUP BY 1, 2
"""

SPECIALTY_CATEGORY_MIX_SQL = """
WITH doctors AS (SELECT *, count(*) OVER (PARTITION BY specialty) AS headcount FROM dim_doctor)
SELECT specialty, category, sum(revenue)::DOUBLE AS total_revenue,
       sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER (PARTITION BY specialty), 0)
           AS revenue_share,
       count(DISTINCT doctor_key) AS prescribers, headcount AS specialty_doctors,
       count(DISTINCT doctor_key) / headcount AS penetration
FROM fact_sales JOIN doctors USING (doctor_key) JOIN dim_product USING (product_key)
GROUP BY specialty, category, headcount
"""
