"""Reference DuckDB SQL for the return matching report."""

RETURN_MATCHING_SQL = """
WITH links AS (
    SELECT sale_id, date, last_value(if(quantity_sold > 0, sale_id, NULL) IGNORE NULLS)
               OVER (PARTITION BY doctor_key, product_key ORDER BY date, sale_id) AS order_sale_id
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE doctor_key IS NOT NULL AND product_key IS NOT NULL
)
SELECT r.sale_id, r.doctor_key, r.product_key, -r.quantity_sold::BIGINT AS returned_units,
       order_sale_id, o.quantity_sold::BIGINT AS order_units,
       (l.date - d.date)::INT AS days_since_order,
       sum(returned_units) OVER (PARTITION BY order_sale_id) > order_units AS over_returned
FROM fact_sales r
LEFT JOIN links l ON l.sale_id = r.sale_id
LEFT JOIN fact_sales o ON o.sale_id = order_sale_id
LEFT JOIN dim_date d ON d.date_key = o.date_key
WHERE r.quantity_sold < 0
"""
