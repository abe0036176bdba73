"""Locale-independent formatting of human-readable labels and lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    expr,
    format_number,
    lit,
    sort_array,
    struct,
)

from starlens.functions.measures import Value, as_column


def format_quarter(year: Value, quarter: Value) -> Column:
    """Format a quarter like '2024-Q3'; return null if either part is null."""
    return concat(
        as_column(year).cast("string"), lit("-Q"), as_column(quarter).cast("string")
    )


def month_name(date_col: str) -> Column:
    """Return the full English month name of a date."""
    # Use a fixed date: formatting applies the session time zone, and some zones have skipped a day.
    return expr(f"date_format(make_date(2000, month({date_col}), 15), 'MMMM')")


def format_money(amount: Value) -> Column:
    """Format an amount like '-12,345.60'."""
    return format_number(amount, 2)


def name_or_unknown(name: Value) -> Column:
    return coalesce(name, lit("unknown"))


def ordered_string_agg(name: Value, position: Value, separator: str = ", ") -> Column:
    """Concatenate a group's names in ascending `position` order; return '' if there are no rows.

    The whole group is held in memory, so apply this only after limiting groups to their top N rows.
    """
    entries = collect_list(struct(position, as_column(name).alias("name")))
    return array_join(sort_array(entries).getField("name"), separator)


def quoted_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
