"""DuckDB SQL for the delivery quality checks, plus the cast rules shared with other queries."""

from collections.abc import Iterable

from starlens.schema import DIMENSIONS, SALES, TABLES, Field, TableSpec

NUMBER_PATTERN = r"[-+]?\d+(\.\d+)?"


def union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def cast_field_sql(field: Field) -> str:
    name = field.name
    trimmed = f"trim({field.name}, ' ')"
    if field.type == "bigint":
        return name
    if field.type == "string":
        return (
            f"CASE WHEN length({name}) BETWEEN 1 AND {field.max_length} THEN {name} END"
        )
    if field.type == "boolean":
        return (
            f"CASE lower({trimmed}) WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    if field.type == "date":
        is_iso_date = rf"regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') AND {trimmed} >= '0001'"
        return f"CASE WHEN {is_iso_date} THEN TRY_CAST({trimmed} AS DATE) END"
    rounded = (
        f"TRY_CAST({trimmed} AS DECIMAL(18, 0))" if field.type == "int" else trimmed
    )
    return f"if(regexp_full_match({trimmed}, '{NUMBER_PATTERN}'), TRY_CAST({rounded} AS {field.type}), NULL)"


def cast_failed_sql(field: Field) -> str:
    return f"coalesce({field.name}::VARCHAR <> '' AND ({cast_field_sql(field)}) IS NULL, false)"


def typed_feed_sql(spec: TableSpec) -> str:
    """Build a query that casts a feed to the target schema and flags cast failures as `misfit`."""
    cast_columns = ", ".join(
        f"{cast_field_sql(field)} AS {field.name}" for field in spec.fields
    )
    any_cast_failed = " OR ".join(cast_failed_sql(field) for field in spec.fields)
    return f"SELECT line_id, delivery_no, {cast_columns}, {any_cast_failed} AS misfit FROM {spec.feed}"


_UNKNOWN_KEY_PREDICATE = " OR ".join(
    f"({spec.key} IS NOT NULL AND {spec.key} NOT IN (SELECT {spec.key} FROM {spec.name}))"
    for spec in DIMENSIONS
)

VALIDATED_SALES_SQL = f"""
SELECT *, coalesce(sale_id > 0, false) AND NOT misfit AND NOT unknown_key AS sound
FROM (SELECT *, {_UNKNOWN_KEY_PREDICATE} AS unknown_key FROM ({typed_feed_sql(SALES)}))
"""

KEY_VIOLATIONS_SQL = union_all_sql(
    f"""SELECT '{spec.feed}' AS feed_name, delivery_no, {spec.key} AS key_value,
               count(*) AS line_count, min(line_id) AS first_line_id
        FROM {spec.feed} GROUP BY ALL HAVING count(*) > 1 OR {spec.key} IS NULL"""
    for spec in TABLES
)

MISSING_VALUES_SQL = union_all_sql(
    f"""SELECT '{spec.feed}' AS feed_name, line_id, '{name}' AS column_name, delivery_no
        FROM {spec.feed} WHERE coalesce({name}::VARCHAR, '') = ''"""
    for spec in TABLES
    for name in spec.required
)

UNKNOWN_KEYS_SQL = union_all_sql(
    f"""SELECT line_id, '{spec.key}' AS column_name, delivery_no, sale_id, {spec.key} AS key_value,
               (SELECT min(delivery_no) FROM {spec.feed} m WHERE m.{spec.key} = s.{spec.key})
                   AS arrives_in
        FROM feed_sales s ANTI JOIN {spec.name} USING ({spec.key})
        WHERE {spec.key} IS NOT NULL"""
    for spec in DIMENSIONS
)

CAST_FAILURES_SQL = union_all_sql(
    f"""SELECT '{spec.feed}' AS feed_name, line_id, '{field.name}' AS column_name, delivery_no,
               {field.name} AS raw_value,
               CASE WHEN '{field.type}' = 'string' THEN 'too_long'
                    WHEN '{field.type}' IN ('date', 'boolean') THEN 'malformed'
                    WHEN regexp_full_match({field.name}, ' *{NUMBER_PATTERN} *') THEN 'out_of_range'
                    ELSE 'malformed' END AS reason
        FROM {spec.feed} WHERE {cast_failed_sql(field)}"""
    for spec in TABLES
    for field in spec.fields
    if field.type != "bigint"
)
