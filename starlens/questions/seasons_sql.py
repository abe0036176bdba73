"""DuckDB reference SQL for the seasonality and time-series queries."""

from starlens.questions.seasons import WEEKDAYS

DATED_SALES = "fact_sales JOIN (SELECT date_key, date FROM dim_date) USING (date_key)"

DAILY_SALES_SQL = f"""
SELECT date, count(*) AS sale_count, sum(revenue)::DOUBLE AS revenue, day(date)::INT AS day,
       month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year
FROM {DATED_SALES}
GROUP BY date
"""

WEEKDAY_PATTERN_SQL = f"""
SELECT isodow(date)::INT - 1 AS day_of_week, isodow(date) > 5 AS is_weekend,
       count(*) AS sale_count, sum(revenue)::DOUBLE AS total_revenue
FROM {DATED_SALES}
GROUP BY ALL
"""

MONTHLY_SEASONALITY_SQL = f"""
SELECT month(date)::INT AS month, monthname(date) AS month_name,
       count(DISTINCT date) AS selling_days, sum(revenue)::DOUBLE AS total_revenue
FROM {DATED_SALES}
GROUP BY ALL
"""

QUARTER_TOTALS_SQL = f"""
SELECT printf('%d-Q%d', year(date), quarter(date)) AS period, sum(revenue)::DOUBLE AS total_revenue
FROM {DATED_SALES}
GROUP BY ALL
"""

COMMISSION_PERIODS_SQL = f"""
WITH periods AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 15 DAY))::DATE AS period_start
    FROM dim_date
)
SELECT period_start, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM periods LEFT JOIN (FROM {DATED_SALES}) ON date BETWEEN period_start AND period_start + 14
GROUP BY ALL
"""

STRONG_MONTHS_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, year(date) AS year,
           sum(revenue) AS earned
    FROM {DATED_SALES}
    GROUP BY ALL
)
SELECT month_start, earned::DOUBLE AS total_revenue, yearly::DOUBLE / n AS mean_of_year
FROM months
JOIN (SELECT year, sum(earned) AS yearly, count(earned) AS n FROM months GROUP BY 1) USING (year)
WHERE earned * n > yearly
"""

_QUARTER_PIVOT_COLUMNS = (
    f"(sum(revenue) FILTER (quarter(date) = {n}))::DOUBLE AS q{n}" for n in (1, 2, 3, 4)
)

CATEGORY_SEASONALITY_SQL = f"""
SELECT category, {", ".join(_QUARTER_PIVOT_COLUMNS)}
FROM {DATED_SALES} JOIN dim_product USING (product_key)
WHERE category IS NOT NULL
GROUP BY category
"""

_WEEKDAY_PIVOT_COLUMNS = (
    f"coalesce(sum(quantity_sold) FILTER (dayname(date) ILIKE '{day}%'), 0)::BIGINT AS {day}"
    for day in WEEKDAYS
)

DELIVERY_LOAD_BY_WEEKDAY_SQL = f"""
SELECT territory_key, {", ".join(_WEEKDAY_PIVOT_COLUMNS)}
FROM {DATED_SALES}
WHERE territory_key IS NOT NULL
GROUP BY territory_key
"""

PRODUCT_MONTH_HISTORY_SQL = f"""
SELECT *, lag(units) OVER history AS units_lag1, lag(units, 2) OVER history AS units_lag2
FROM (SELECT product_key, date_trunc('month', date)::DATE AS month_start,
             sum(quantity_sold)::BIGINT AS units
      FROM {DATED_SALES} WHERE product_key IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY product_key ORDER BY month_start)
"""

CATEGORY_GROWTH_SQL = f"""
SELECT category, quarter_start, earned::DOUBLE AS revenue,
       100 * (earned - lag(earned) OVER history)::DOUBLE / nullif(lag(earned) OVER history, 0)
           AS growth_rate
FROM (SELECT category, date_trunc('quarter', date)::DATE AS quarter_start, sum(revenue) AS earned
      FROM {DATED_SALES} JOIN dim_product USING (product_key) GROUP BY ALL)
WINDOW history AS (PARTITION BY category ORDER BY quarter_start)
"""
