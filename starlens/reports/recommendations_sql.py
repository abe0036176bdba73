"""Reference DuckDB SQL for next best products. Scores every candidate product for every doctor."""

NEXT_BEST_PRODUCTS_SQL = """
WITH bought AS (
    SELECT doctor_key, product_key, count(*) OVER (PARTITION BY product_key) AS doctors
    FROM fact_sales JOIN dim_doctor USING (doctor_key) JOIN dim_product USING (product_key)
    WHERE quantity_sold > 0
    GROUP BY doctor_key, product_key
), pairs AS (
    SELECT a.product_key AS own, b.product_key AS other, count(*) AS shared_doctors,
           count(*) / (max(a.doctors + b.doctors) - count(*)) AS score
    FROM bought a JOIN bought b USING (doctor_key)
    GROUP BY ALL
), offers AS (
    SELECT b.doctor_key, pairs.*
    FROM bought b JOIN pairs ON own = b.product_key
    ANTI JOIN bought tried ON tried.doctor_key = b.doctor_key AND tried.product_key = other
    QUALIFY row_number() OVER (PARTITION BY b.doctor_key, other ORDER BY score DESC, own) = 1
)
SELECT doctor_key,
       (row_number() OVER (PARTITION BY doctor_key ORDER BY score DESC, other))::INT AS position,
       other AS product_key, score, own AS based_on_product_key, shared_doctors
FROM offers
QUALIFY position <= 3
"""
