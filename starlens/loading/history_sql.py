"""SCD Type 2 history of the doctor dimension in plain DuckDB SQL."""

from starlens.quality.checks_sql import typed_feed_sql
from starlens.schema import DOCTORS

_ATTRIBUTE_VALUES_SQL = (
    f"[nullif(value, '') FOR value IN [{', '.join(DOCTORS.attributes)}]]"
)

DOCTOR_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, NULL::INT AS valid_from FROM dim_doctor
    UNION ALL
    SELECT {", ".join(DOCTORS.columns)}, delivery_no FROM ({typed_feed_sql(DOCTORS)})
    WHERE doctor_key IS NOT NULL AND NOT misfit
    QUALIFY line_id = max(line_id) OVER (PARTITION BY doctor_key, delivery_no)
), changes AS (
    FROM states
    QUALIFY {_ATTRIBUTE_VALUES_SQL} IS DISTINCT FROM
        lag({_ATTRIBUTE_VALUES_SQL}) OVER (PARTITION BY doctor_key ORDER BY valid_from NULLS FIRST)
)
SELECT *, lead(valid_from) OVER (PARTITION BY doctor_key ORDER BY valid_from NULLS FIRST)
           AS valid_until
FROM changes
"""
