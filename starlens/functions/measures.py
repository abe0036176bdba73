"""Arithmetic on monetary amounts and counts.

Amounts are summed, compared and ranked as exact decimals and cast to double only for output,
so results do not depend on the order in which partitions are aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide

type Value = Column | str


def as_column(value: Value) -> Column:
    return col(value) if isinstance(value, str) else value


def decimal_literal(number: float) -> Column:
    """Return a number such as 0.7 as an exact decimal literal rather than the nearest double."""
    return lit(Decimal(str(number)))


def safe_divide(numerator: Value, denominator: Value) -> Column:
    """Divide counts or monetary amounts; return null if the divisor is 0 or either is null.

    Whole cents are exact in a double, so equivalent ratios such as 0.30/0.10 and 3/1 compare equal.
    """
    return try_divide(_to_cents(numerator), _to_cents(denominator))


def sum_cents(column: str) -> Column:
    """Return the exact decimal sum of a per-sale monetary column.

    Spark sums wide decimals as objects; summing integer cents takes half the time. The low 16 bits
    are summed separately from the high bits, so neither sum can overflow before the decimal does.
    """
    cents = f"bigint(rint(double({column}) * 100))"
    total = f"sum(shiftright({cents}, 16)) * 655.36 + sum({cents} & 65535) * 0.01"
    return expr(f"CAST({total} AS decimal(22,2))")


def mean(column: str) -> Column:
    """Return the mean of a per-sale measure, avoiding the rounding of a decimal `avg`."""
    return safe_divide(sum_cents(column), F.count(column))


def money_total(value: Value, alias: str = "total_revenue") -> Column:
    """Sum `value` exactly, then cast the result to a double column named `alias`."""
    return F.sum(value).cast("double").alias(alias)


def growth_percent(current: Value, previous: Value) -> Column:
    return safe_divide(as_column(current) - as_column(previous), previous) * 100


def per_thousand(amount: Value, population: Value) -> Column:
    return safe_divide(amount, population) * 1000


def coalesce_zero(value: Value) -> Column:
    return coalesce(value, lit(0))


def excess_over_mean(
    value: Value, total: Value, count: Value, factor: float = 1
) -> Column:
    """Return a number with the sign of `value - factor * total / count`, without dividing."""
    return as_column(value) * as_column(count) - as_column(total) * decimal_literal(
        factor
    )


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact totals to double for output, preserving column order."""
    return df.withColumns({name: expr(f"CAST({name} AS double)") for name in columns})


def _to_cents(value: Value) -> Column:
    return rint(as_column(value).cast("double") * 100)
