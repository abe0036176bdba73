"""DuckDB SQL equivalents of the revenue model's data preparation queries."""

KEYS = "year, quarter, month, region, market_potential, category, performance_tier"

MODELING_EXTRACT_SQL = f"""
SELECT {KEYS}, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity,
       sum(discount_percent)::DOUBLE / count(discount_percent) AS avg_discount,
       sum(marketing_spend)::DOUBLE AS total_marketing, count(DISTINCT doctor_key) AS unique_doctors
FROM fact_sales NATURAL JOIN dim_date NATURAL JOIN dim_territory NATURAL JOIN dim_product
NATURAL JOIN (SELECT rep_key, performance_tier FROM dim_sales_rep)
GROUP BY ALL
"""

LAG_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT *, lag(total_revenue) OVER history AS revenue_lag1,
           lag(total_revenue, 2) OVER history AS revenue_lag2
    FROM ({MODELING_EXTRACT_SQL})
    WINDOW history AS (PARTITION BY region ORDER BY {KEYS})
)
WHERE COLUMNS(*) IS NOT NULL
"""

_ENCODED_SQL = f"""
SELECT *, flatten([
           [(x = region)::INT FOR x IN list_sort(list_distinct(levels.regions))],
           [(x = market_potential)::INT FOR x IN list_sort(list_distinct(levels.potentials))],
           [(x = category)::INT FOR x IN list_sort(list_distinct(levels.categories))],
           [(x = performance_tier)::INT FOR x IN list_sort(list_distinct(levels.tiers))]
       ]) AS indicators
FROM (
    WITH complete AS ({LAG_FEATURES_SQL})
    SELECT *, (
        SELECT struct_pack(
            regions := list(DISTINCT region), potentials := list(DISTINCT market_potential),
            categories := list(DISTINCT category), tiers := list(DISTINCT performance_tier))
        FROM complete
    ) AS levels
    FROM complete
)
"""

INDICATORS_SQL = f"""
SELECT {KEYS}, indicators,
       ['region_' || region, 'market_potential_' || market_potential, 'category_' || category,
        'performance_tier_' || performance_tier] AS active_names
FROM ({_ENCODED_SQL})
"""

LABELLED_FEATURES_SQL = f"""
SELECT {KEYS}, total_revenue AS label,
       [year, quarter, month, avg_discount, total_marketing, unique_doctors, revenue_lag1,
        revenue_lag2] || indicators::DOUBLE[] AS features
FROM ({_ENCODED_SQL})
"""

_SPLIT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY region, {KEYS}) AS position,
       if(position <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM ({LAG_FEATURES_SQL})
"""

ORDERED_SPLIT_SQL = f"SELECT {KEYS}, total_revenue, position, split FROM ({_SPLIT_SQL})"

NAIVE_FORECAST_ERRORS_SQL = f"""
SELECT split, count(*) AS row_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       if(count(DISTINCT total_revenue) = 1, (max(abs(miss)) = 0)::DOUBLE,
          1 - avg(miss * miss) / var_pop(total_revenue)) AS r2
FROM (SELECT *, total_revenue - revenue_lag1 AS miss FROM ({_SPLIT_SQL}))
GROUP BY split
"""
