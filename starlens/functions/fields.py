"""Strict parsing of raw string fields into typed values.

Null and empty strings become null. Strings are kept as is and must not exceed the column's maximum
length. Other types are trimmed of spaces and must then match these formats:

* number: an optional sign, ASCII digits, and an optional decimal point followed by digits; it is
  rounded half away from zero to the column's scale and must then fit the type;
* date: a valid calendar date in yyyy-mm-dd format;
* boolean: true or false, case-insensitive.

Anything else is a cast failure. Spark's casts alone would accept '1e3', '2024-7' and 'yes'.

The functions return SQL expressions over the raw column with the same name as the field.
"""

from __future__ import annotations

from starlens.schema import Field

INTEGER_PATTERN = "[+-]?[0-9]++"
NUMBER_PATTERN = INTEGER_PATTERN + "([.][0-9]++)?"
BOOLEAN_PATTERN = "(?i)true|false"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_non_empty(column: str) -> str:
    """Return a predicate that is true unless the value is null or an empty string."""
    return f"coalesce(CAST({column} AS string) <> '', false)"


def matches_pattern(column: str, pattern: str) -> str:
    """Return a predicate that is true if the trimmed value fully matches `pattern`."""
    return rf"trim({column}) RLIKE r'\A(?:{pattern})\z'"


def try_cast_field(field: Field) -> str:
    """Cast the raw value to the field's type, yielding null if it is missing or invalid."""
    name = field.name
    if field.type == "string":
        length_check = (
            f"length({name}) <= {field.max_length}" if field.max_length else "true"
        )
        return f"CASE WHEN {name} <> '' AND {length_check} THEN {name} END"
    cast_expr = f"try_cast(trim({name}) AS {field.type})"
    if field.type in ("int", "bigint"):
        rounded_expr = (
            f"try_cast(try_cast(trim({name}) AS decimal(19,0)) AS {field.type})"
        )
        cast_expr = f"if(contains({name}, '.'), {rounded_expr}, {cast_expr})"
    return f"CASE WHEN {_is_well_formed(field)} THEN {cast_expr} END"


def cast_failure_reason(field: Field) -> str:
    """Classify a known cast failure as too_long, out_of_range or malformed."""
    if field.type == "string":
        return "'too_long'"
    if field.type in ("date", "boolean"):
        return "'malformed'"
    return f"if({_is_well_formed(field)}, 'out_of_range', 'malformed')"


def _is_well_formed(field: Field) -> str:
    return matches_pattern(
        field.name,
        {"date": DATE, "boolean": BOOLEAN_PATTERN}.get(field.type, NUMBER_PATTERN),
    )
