"""DuckDB reference SQL for the report reconciliation."""

from starlens.quality.checks_sql import union_all_sql
from starlens.schema import DIMENSIONS

_UNMATCHED_KEYS_SQL = union_all_sql(
    f"""SELECT sale_id, '{spec.key}' AS key, {spec.key} IS NULL AS is_null
        FROM fact_sales ANTI JOIN {spec.name} USING ({spec.key})"""
    for spec in DIMENSIONS
)

REPORT_RECONCILIATION_SQL = f"""
WITH reports(report_name, needs) AS (
    VALUES ('rep_performance', ['rep_key']), ('doctor_insights', ['doctor_key']),
           ('product_performance', ['product_key']),
           ('territory_analysis', ['date_key', 'territory_key']),
           ('quarterly_trends', ['date_key', 'territory_key']),
           ('modeling_extract', ['date_key', 'territory_key', 'product_key', 'rep_key'])
), dropped AS (
    SELECT report_name, sale_id, key, if(is_null, 'null_key', 'unknown_key') AS why
    FROM ({_UNMATCHED_KEYS_SQL}) JOIN reports ON list_contains(needs, key)
    QUALIFY row_number() OVER (
        PARTITION BY report_name, sale_id ORDER BY list_position(needs, key)) = 1
)
SELECT report_name, coalesce(why, 'counted') AS outcome, coalesce(key, 'none') AS key_column,
       count(*) AS sale_count, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue
FROM (FROM fact_sales, reports) LEFT JOIN dropped USING (report_name, sale_id)
GROUP BY ALL
"""
