"""Plain SQL equivalent of the view control totals."""

from starlens.reports.doctors_sql import DOCTOR_INSIGHTS_SQL
from starlens.reports.products_sql import PRODUCT_PERFORMANCE_SQL
from starlens.reports.reps_sql import REP_PERFORMANCE_SQL
from starlens.reports.territories_sql import TERRITORY_ANALYSIS_SQL
from starlens.reports.trends_sql import QUARTERLY_TRENDS_SQL

VIEW_TOTALS_SQL = f"""
SELECT 'vw_rep_performance' AS view_name, count(*) AS row_count, sum(total_revenue) AS total_revenue
FROM ({REP_PERFORMANCE_SQL})
UNION ALL
SELECT 'vw_territory_analysis', count(*), sum(total_revenue) FROM ({TERRITORY_ANALYSIS_SQL})
UNION ALL
SELECT 'vw_doctor_insights', count(*), sum(total_prescription_value) FROM ({DOCTOR_INSIGHTS_SQL})
UNION ALL
SELECT 'vw_product_performance', count(*), sum(total_revenue) FROM ({PRODUCT_PERFORMANCE_SQL})
UNION ALL
SELECT 'vw_quarterly_trends', count(*), sum(quarterly_revenue) FROM ({QUARTERLY_TRENDS_SQL})
"""
