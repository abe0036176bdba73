"""DuckDB reference queries for the expected output of the publishing jobs."""

from starlens.plans.publishing import LOOKUP_KEYS
from starlens.quality.checks_sql import union_all_sql
from starlens.schema import TABLES

EXPORT_TOTALS_SQL = union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(nullif({field.name}::VARCHAR, '')) AS filled_count,
               if('{field.type}' = 'string', coalesce(sum(length({field.name}::VARCHAR)), 0), NULL)
                   ::BIGINT AS text_chars
        FROM {spec.name}"""
    for spec in TABLES
    for field in spec.fields
)

KEY_LOOKUPS_SQL = union_all_sql(
    f"""SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS sale_count,
               sum(revenue)::DOUBLE AS total_revenue
        FROM fact_sales GROUP BY {key}""" for key in LOOKUP_KEYS
)

SALES_WIDE_TABLE_SQL = """
SELECT sale_id, date, year, quarter, rep_name, r.region AS rep_region, doctor_name, specialty,
       product_name, category, territory_name, t.region AS territory_region, market_potential,
       quantity_sold, revenue, marketing_spend
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_sales_rep r USING (rep_key)
LEFT JOIN dim_doctor USING (doctor_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_territory t USING (territory_key)
"""
