"""DuckDB reference SQL for the account queries."""

ACCOUNT_DIRECTORY_SQL = """
SELECT doctor_key, doctor_name, city, count(*) AS sale_count, sum(revenue)::DOUBLE AS total_revenue
FROM fact_sales JOIN dim_doctor USING (doctor_key)
GROUP BY ALL
ORDER BY city NULLS LAST, total_revenue DESC NULLS FIRST, doctor_key
"""

TOP_ACCOUNTS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY total_revenue DESC, doctor_key))::INT AS position
FROM ({ACCOUNT_DIRECTORY_SQL})
WHERE total_revenue IS NOT NULL
QUALIFY position <= 20
"""

ACCOUNT_NOTES_SQL = f"""
SELECT doctor_key,
       format('{{}} ({{}}): {{}} orders worth {{:,.2f}}', coalesce(doctor_name, 'unknown'),
              coalesce(city, 'unknown'), sale_count, coalesce(total_revenue, 0)) AS note
FROM ({ACCOUNT_DIRECTORY_SQL})
"""

CUSTOMER_TENURE_SQL = """
SELECT doctor_key, count(sale_id) AS sale_count, min(date) AS first_date,
       date_diff('day', min(date), max(date))::INT AS tenure_days
FROM dim_doctor LEFT JOIN fact_sales USING (doctor_key) LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
"""

UNTAPPED_DOCTORS_SQL = """
SELECT * FROM dim_doctor ANTI JOIN fact_sales USING (doctor_key) WHERE prescription_volume = 'Heavy'
"""

HOSPITAL_REACH_SQL = """
SELECT hospital, count(DISTINCT doctor_key) AS doctors, count(DISTINCT product_key) AS products,
       count(DISTINCT rep_key) AS reps
FROM fact_sales JOIN dim_doctor USING (doctor_key)
GROUP BY ALL
"""
