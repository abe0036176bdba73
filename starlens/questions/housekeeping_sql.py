"""DuckDB reference SQL for the operational queries."""

from starlens.quality.audits_sql import HIGH_WATERMARK_SQL
from starlens.quality.checks_sql import union_all_sql
from starlens.schema import TABLES

TABLE_SIZES_SQL = union_all_sql(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, row_count = 0 AS is_empty "
    f"FROM {spec.name}"
    for spec in TABLES
)

SALES_BACKLOG_SQL = f"""
SELECT delivery_no, {HIGH_WATERMARK_SQL} AS mark, count(*) AS line_count,
       count(*) FILTER (sale_id > {HIGH_WATERMARK_SQL}) AS above_mark
FROM feed_sales
GROUP BY delivery_no
"""
