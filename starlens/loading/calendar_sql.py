"""The date dimension in plain DuckDB SQL."""

CALENDAR_DIMENSION_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(launch_date), DATE '2030-12-31', INTERVAL 1 DAY))::DATE
               AS date
    FROM dim_product
)
SELECT row_number() OVER (ORDER BY date) AS date_key, date, day(date)::INT AS day,
       month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year,
       isodow(date)::INT - 1 AS day_of_week, monthname(date) AS month_name,
       isodow(date) > 5 AS is_weekend
FROM days
"""
