"""DuckDB reference queries for the expected result of each load, given a snapshot and its feeds."""

import re

from starlens.quality.audits_sql import HIGH_WATERMARK_SQL
from starlens.quality.checks_sql import (
    NUMBER_PATTERN,
    VALIDATED_SALES_SQL,
    cast_failed_sql,
    union_all_sql,
    typed_feed_sql,
    cast_field_sql,
)
from starlens.reports.reps_sql import REP_PERFORMANCE_SQL
from starlens.reports.views_sql import VIEW_TOTALS_SQL
from starlens.schema import DIMENSIONS, DOCTORS, SALES, TABLES, TableSpec

SALE_COLUMNS = ", ".join(SALES.columns)


def new_rows_sql(spec: TableSpec, source_sql: str) -> str:
    """Build a query for the first source row of each key not yet in the table, with `loaded_in`."""
    return f"""
    SELECT {", ".join(spec.columns)}, delivery_no AS loaded_in
    FROM ({source_sql}) ANTI JOIN {spec.name} USING ({spec.key})
    QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY delivery_no, line_id) = 1"""


def _upsert_sql(spec: TableSpec, source_sql: str) -> str:
    select_list = ", ".join(
        f"if(l.{spec.key} IS NULL, s.{name}, l.{name}) AS {name}"
        for name in spec.columns
    )
    return f"""
    WITH latest AS (
        SELECT {", ".join(spec.columns)} FROM ({source_sql})
        QUALIFY row_number() OVER (
            PARTITION BY {spec.key} ORDER BY delivery_no DESC, line_id DESC) = 1
    )
    SELECT {select_list},
           CASE WHEN s.{spec.key} IS NULL THEN 'inserted'
                WHEN l.{spec.key} IS NULL OR l IS NOT DISTINCT FROM s THEN 'kept'
                ELSE 'updated' END AS action
    FROM {spec.name} s FULL JOIN latest l ON l.{spec.key} = s.{spec.key}"""


def _invalid_files_sql(spec: TableSpec) -> str:
    missing_required = " OR ".join(f"{name} IS NULL" for name in spec.required)
    return f"SELECT delivery_no FROM ({typed_feed_sql(spec)}) WHERE misfit OR {missing_required}"


# Tracks the high watermark across the deliveries in `sales_lines`, which has a `faulty` flag. A
# delivery is accepted if its highest invalid or duplicate ID does not exceed the watermark.
_APPENDED_SALES_CTES = f"""
sales_files AS (
    SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) AS turn, max(sale_id) AS top_id,
           max(sale_id) FILTER (bad) AS top_bad_id
    FROM (SELECT delivery_no, sale_id, bool_or(faulty) OR count(*) > 1 AS bad
          FROM sales_lines GROUP BY ALL)
    GROUP BY delivery_no
), marks(turn, mark) AS (
    SELECT 1, {HIGH_WATERMARK_SQL}
    UNION ALL
    SELECT turn + 1, if(top_bad_id > mark, mark, greatest(mark, top_id))
    FROM marks JOIN sales_files USING (turn)
), verdicts AS (
    SELECT delivery_no, mark, coalesce(top_bad_id <= mark, true) AS accepted
    FROM marks JOIN sales_files USING (turn)
), new_fact_sales AS (
    SELECT {SALE_COLUMNS}, delivery_no AS loaded_in, mark AS mark_before
    FROM sales_lines JOIN verdicts USING (delivery_no)
    WHERE accepted AND sale_id > mark
)"""

_LOAD_FAILURES_SQL = union_all_sql(
    f"SELECT delivery_no, {table_index} AS place FROM ({_invalid_files_sql(spec)})"
    for table_index, spec in enumerate(DIMENSIONS)
)

_NEW_MEMBERS_CTES = ",\n".join(
    f"new_{spec.name} AS ("
    + new_rows_sql(
        spec,
        f"""SELECT * FROM ({typed_feed_sql(spec)})
            WHERE delivery_no NOT IN (SELECT delivery_no FROM stops WHERE place <= {table_index})""",
    )
    + ")"
    for table_index, spec in enumerate(DIMENSIONS)
)

_UNKNOWN_KEY_AT_LOAD_PREDICATE = " OR ".join(
    f"""(l.{spec.key} IS NOT NULL AND l.{spec.key} NOT IN (
            SELECT {spec.key} FROM {spec.name} UNION ALL
            SELECT {spec.key} FROM new_{spec.name} WHERE loaded_in <= l.delivery_no))"""
    for spec in DIMENSIONS
)

# Defines `new_<table>` for each table: the rows that the strict load inserts into it.
INCREMENTAL_LOAD_CTES = f"""
WITH RECURSIVE stops AS ({_LOAD_FAILURES_SQL}),
{_NEW_MEMBERS_CTES},
sales_lines AS (
    SELECT *, misfit OR {_UNKNOWN_KEY_AT_LOAD_PREDICATE} AS faulty
    FROM ({typed_feed_sql(SALES)}) l ANTI JOIN stops USING (delivery_no)
), {_APPENDED_SALES_CTES}"""

_RUN_LOG_SQL = union_all_sql(f"""SELECT delivery_no, '{spec.name}' AS table_name,
               CASE WHEN stop < {table_index} THEN 'not_run' WHEN stop = {table_index} THEN 'rejected'
                    ELSE 'loaded' END AS status,
               (SELECT count(*) FROM {spec.feed} f
                WHERE f.delivery_no = r.delivery_no AND stop >= {table_index}) AS rows_read,
               (SELECT count(*) FROM new_{spec.name} WHERE loaded_in = r.delivery_no)
                   AS rows_inserted,
               (SELECT count(*) FROM new_{spec.name} WHERE loaded_in <= r.delivery_no)
                   + (SELECT count(*) FROM {spec.name}) AS rows_after
        FROM runs r""" for table_index, spec in enumerate(TABLES))

INCREMENTAL_LOAD_LOG_SQL = f"""
{INCREMENTAL_LOAD_CTES}, runs AS (
    SELECT delivery_no, min(place) AS stop
    FROM (SELECT * FROM stops
          UNION ALL SELECT delivery_no, 5 FROM verdicts WHERE NOT accepted
          UNION ALL {union_all_sql(f"SELECT delivery_no, 6 FROM {spec.feed}" for spec in TABLES)})
    GROUP BY ALL
)
SELECT * FROM ({_RUN_LOG_SQL})
"""

_LOADED_REP_PERFORMANCE_SQL = REP_PERFORMANCE_SQL.replace(
    "fact_sales JOIN dim_sales_rep", "all_sales JOIN all_reps"
)

REP_RANK_CHANGES_SQL = f"""
{INCREMENTAL_LOAD_CTES},
all_sales AS (FROM fact_sales UNION ALL BY NAME FROM new_fact_sales),
all_reps AS (FROM dim_sales_rep UNION ALL BY NAME FROM new_dim_sales_rep)
SELECT rep_key, a.total_transactions, a.total_revenue, a.revenue_rank, a.performance_category,
       b.revenue_rank AS prior_rank, b.performance_category AS prior_category,
       a.total_transactions - coalesce(b.total_transactions, 0) AS new_sales
FROM ({_LOADED_REP_PERFORMANCE_SQL}) a LEFT JOIN ({REP_PERFORMANCE_SQL}) b USING (rep_key)
"""

_LOADED_TABLES_CTES = ",\n".join(
    f"loaded_{spec.name} AS (FROM {spec.name} UNION ALL "
    f"SELECT {', '.join(spec.columns)} FROM new_{spec.name})"
    for spec in TABLES
)

VIEW_TOTALS_AROUND_LOAD_SQL = rf"""
{INCREMENTAL_LOAD_CTES}, {_LOADED_TABLES_CTES}
SELECT 'before' AS stage, * FROM ({VIEW_TOTALS_SQL})
UNION ALL
SELECT 'after', * FROM ({re.sub(r"\b(?=dim_|fact_)", "loaded_", VIEW_TOTALS_SQL)})
"""


def _export_file_stats_sql(spec: TableSpec, load_order: int) -> str:
    violations = [
        f"length({f.name}) > {f.max_length}" for f in spec.fields if f.max_length
    ] + [
        f"({f.name} IS NOT NULL AND {f.name} NOT IN (SELECT {f.name} FROM {f.refers_to}))"
        for f in spec.fields
        if f.refers_to
    ]
    amount_totals = (
        "sum(revenue), sum(marketing_spend)" if spec is SALES else "NULL, NULL"
    )
    return f"""
    SELECT '{spec.name}', {load_order}, (SELECT count(*) FROM {spec.name}),
           coalesce(bool_or({" OR ".join(violations)}), false), count(*), max({spec.key}), {amount_totals}
    FROM {spec.name} WHERE {"sale_id > 0" if spec is SALES else "true"}"""


INITIAL_LOAD_LOG_SQL = f"""
WITH files(table_name, load_order, line_count, bad, kept, top_key, revenue, marketing) AS (
    {union_all_sql(_export_file_stats_sql(spec, load_order) for load_order, spec in enumerate(TABLES, start=1))}
), judged AS (
    SELECT *, CASE WHEN min(load_order) FILTER (bad) OVER () < load_order THEN 'not_run'
                   WHEN bad THEN 'rejected' ELSE 'loaded' END AS status
    FROM files
)
SELECT table_name, load_order, status, if(status = 'not_run', 0, line_count) AS rows_read,
       if(status = 'loaded', kept, 0) AS rows_inserted,
       if(status = 'loaded', coalesce(top_key, 0), 0) AS max_key,
       if(status = 'loaded', revenue, NULL)::DOUBLE AS total_revenue,
       if(status = 'loaded', marketing, NULL)::DOUBLE AS total_marketing
FROM judged
"""

APPENDED_SALES_SQL = f"""
WITH RECURSIVE
sales_lines AS (SELECT *, misfit OR unknown_key AS faulty FROM ({VALIDATED_SALES_SQL})),
{_APPENDED_SALES_CTES}
SELECT * FROM new_fact_sales
"""

_ACCEPTED_DOCTOR_LINES_SQL = f"""
SELECT * FROM ({typed_feed_sql(DOCTORS)}) WHERE delivery_no NOT IN ({_invalid_files_sql(DOCTORS)})"""

LOADED_DOCTORS_SQL = union_all_sql(
    [
        new_rows_sql(DOCTORS, _ACCEPTED_DOCTOR_LINES_SQL),
        "SELECT *, NULL FROM dim_doctor",
    ]
)

LINE_OUTCOMES_SQL = f"""
SELECT line_id, delivery_no, sale_id,
       CASE WHEN sale_id IS NULL OR sale_id <= 0 THEN 'no_id'
            WHEN sale_id IN (SELECT sale_id FROM fact_sales) THEN 'already_stored'
            WHEN misfit THEN 'misfit'
            WHEN unknown_key THEN 'unknown_key'
            WHEN row_number() OVER (PARTITION BY sale_id, sound ORDER BY delivery_no, line_id) > 1
                THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM ({VALIDATED_SALES_SQL})
"""

_VALID_SALES_SQL = f"SELECT * FROM ({VALIDATED_SALES_SQL}) WHERE sound"

VALID_NEW_SALES_SQL = new_rows_sql(SALES, _VALID_SALES_SQL)

MERGED_SALES_SQL = _upsert_sql(SALES, _VALID_SALES_SQL)

MERGED_DOCTORS_SQL = _upsert_sql(
    DOCTORS,
    f"SELECT * FROM ({typed_feed_sql(DOCTORS)}) WHERE doctor_key IS NOT NULL AND NOT misfit",
)

QUARTERLY_SUMMARY_SQL = f"""
SELECT date_trunc('quarter', date)::DATE AS quarter_start, region, count(*) AS sale_count,
       sum(revenue)::DOUBLE AS total_revenue, count(DISTINCT rep_key) AS active_reps,
       max(loaded_in) AS last_delivery
FROM ({union_all_sql([VALID_NEW_SALES_SQL, "SELECT *, NULL FROM fact_sales"])})
JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
GROUP BY ALL
"""

TYPED_SALES_LINES_SQL = f"""
SELECT line_id, delivery_no,
       {", ".join(f"{cast_field_sql(field)} AS {field.name}" for field in SALES.fields)},
       concat_ws(',', {", ".join(f"if({cast_failed_sql(f)}, '{f.name}', NULL)" for f in SALES.fields)})
           AS misfit_columns
FROM feed_sales
"""

_FEED_VALUES_SQL = union_all_sql(
    f"""SELECT '{spec.feed}' AS feed_name, delivery_no, '{name}' AS column_name,
               trim(nullif({name}::VARCHAR, ''), ' ') AS text FROM {spec.feed}"""
    for spec in TABLES
    for name in spec.columns
)

INFERRED_TYPES_SQL = rf"""
SELECT feed_name, delivery_no, column_name, count(*) AS line_count,
       count(*) - count(text) AS missing_count,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '[-+]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(text, '{NUMBER_PATTERN}')) THEN 'number'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS inferred_type
FROM ({_FEED_VALUES_SQL})
GROUP BY ALL
"""
