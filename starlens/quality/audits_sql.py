"""DuckDB reference queries for the audits."""

from starlens.quality.audits import MEMBER_NAME_COLUMNS
from starlens.quality.checks_sql import union_all_sql, typed_feed_sql
from starlens.schema import DOCTORS, SALES

HIGH_WATERMARK_SQL = "(SELECT coalesce(max(sale_id), 0) FROM fact_sales)"

_SAME_VALUES_PREDICATE = " AND ".join(
    f"l.{name} IS NOT DISTINCT FROM s.{name}" for name in SALES.attributes
)

SKIPPED_SALES_SQL = f"""
SELECT line_id, delivery_no, sale_id, mark, reason,
       if(reason IN ('late', 'corrected'), gap, NULL)::DECIMAL(13, 2) AS revenue_gap
FROM (
    SELECT line_id, delivery_no, sale_id, {HIGH_WATERMARK_SQL} AS mark,
           coalesce(l.revenue, 0) - coalesce(s.revenue, 0) AS gap,
           CASE WHEN sale_id IS NULL OR sale_id <= 0 THEN 'no_id'
                WHEN misfit THEN 'misfit'
                WHEN s.sale_id IS NULL THEN 'late'
                WHEN {_SAME_VALUES_PREDICATE} THEN 'unchanged'
                ELSE 'corrected' END AS reason
    FROM ({typed_feed_sql(SALES)}) l LEFT JOIN fact_sales s USING (sale_id)
)
WHERE sale_id IS NULL OR sale_id <= mark
"""

IGNORED_DOCTOR_CHANGES_SQL = union_all_sql(
    f"""SELECT line_id, '{name}' AS column_name, delivery_no, doctor_key,
               nullif(s.{name}, '') AS stored_value, nullif(l.{name}, '') AS delivered_value
        FROM feed_doctor l JOIN dim_doctor s USING (doctor_key)
        WHERE coalesce(s.{name}, '') <> coalesce(l.{name}, '')"""
    for name in DOCTORS.attributes
)

DOUBLE_ENTERED_SALES_SQL = f"""
SELECT sale_id, min(sale_id) OVER alike AS original_sale_id, count(*) OVER alike AS copies, revenue
FROM fact_sales
WINDOW alike AS (PARTITION BY {", ".join(SALES.attributes)})
QUALIFY sale_id > original_sale_id
"""

MEMBERS_WITHOUT_SALES_SQL = union_all_sql(
    f"""SELECT '{spec.name}' AS table_name, {spec.key} AS member_key, {name_col} AS member_name
        FROM {spec.name} ANTI JOIN fact_sales USING ({spec.key})"""
    for spec, name_col in MEMBER_NAME_COLUMNS.items()
)
