"""Exact ranks, positions and percentiles without sorting a whole group in one task.

`rank() OVER (ORDER BY x)` and `percentile(x, p)` both gather a group in a single task. This module
splits the sort order into blocks instead: rows are counted within their block, and only the block
totals go to a single task. Block IDs are a deterministic function of the values, so nothing is
sampled, the plan stays lazy, and a recomputed partition gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, lit, when
from pyspark.sql.types import DoubleType

from starlens.functions.measures import decimal_literal, sum_cents
from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import ascending, join_null_safe
from starlens.sources.storage import materialize

# Blocks per unit of ln(1 + |x|). A coarse block spans 0.4% of its values' magnitude, and amounts up
# to a trillion need about 7,000 of them. Doubles can cluster far more densely than cents can, so
# each of their coarse blocks is subdivided into at most 2**20 fine blocks.
COARSE_BLOCKS = 2**8
FINE_BLOCKS = 2**28


def build_cumulative_counts(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts per group and distinct value of a numeric column, nulls last.

    `ties` counts the rows with that value and `below` those with a smaller one. `total` counts
    the group's rows and `filled` its non-null ones. Equal values are aggregated before the shuffle.
    """
    is_double = isinstance(df.schema[column].dataType, DoubleType)
    resolutions = (COARSE_BLOCKS, FINE_BLOCKS) if is_double else (COARSE_BLOCKS,)
    block_cols = {
        f"_block_{resolution}": _block_id(column, resolution)
        for resolution in resolutions
    }
    counts = df.groupBy(*by, column).agg(
        expr("count(*) AS ties"), expr(f"if({column} IS NULL, 0, count(*)) AS filled")
    )
    levels = [[name] for name in (*block_cols, column)]
    return _add_running_totals(counts.withColumns(block_cols), by, levels).drop(
        *block_cols
    )


def build_counts_near_percentiles(
    df: DataFrame, column: str, by: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return cumulative counts of a non-null money column, per value only near given percentiles.

    Every other block is aggregated into one row under its maximum value; `amount` sums the values
    behind each row. The requested percentiles remain exact. The input is scanned twice with little
    shuffling: first for the block sizes, then for the values in the few blocks that are needed.
    """
    block_keys = [*by, "_block"]
    blocked_df = df.select(
        *by, column, _block_id(column, COARSE_BLOCKS).alias("_block")
    )
    measures = [count("*").alias("ties"), sum_cents(column).alias("amount")]
    block_sizes = blocked_df.groupBy(*block_keys).agg(
        F.max(column).alias(column), count("*").alias("filled"), *measures
    )
    bounds = col("below") - 1, col("below") + col("ties")
    is_near = reduce(
        or_, (_percentile_position(fraction).between(*bounds) for fraction in fractions)
    )
    block_counts = materialize(_add_running_totals(block_sizes, by, [["_block"]]))

    near_blocks = MaterializedLookup(
        block_counts.filter(is_near).select(*block_keys, "below", "filled", "total")
    ).hinted
    value_counts = (
        join_null_safe(blocked_df, near_blocks, block_keys)
        .groupBy(*near_blocks.columns, column)
        .agg(*measures)
    )
    below_in_block = F.sum("ties").over(
        Window.partitionBy(*block_keys).orderBy(column)
    ) - col("ties")
    return value_counts.withColumn("below", col("below") + below_in_block).unionByName(
        block_counts.filter(~is_near)
    )


def descending_rank() -> Column:
    """Compute the descending rank from cumulative counts, nulls first, with gaps after ties."""
    return expr("total - below - ties + 1")


def is_at_or_above_percentile(fraction: float) -> Column:
    """Check from cumulative counts whether a value is at least its group's interpolated percentile.

    No value lies strictly between two adjacent values, so comparing positions is enough and no
    interpolation is needed. The result is false for null.
    """
    last_position = expr("below + ties - 1")
    return expr("below < filled") & (last_position >= _percentile_position(fraction))


def quartile_band(
    labels: Sequence[str], low: float = 0.25, high: float = 0.75
) -> Column:
    """Label each value by its percentile band, using cumulative counts.

    The first label applies at or above `high`, the second at or above `low`, otherwise the third.
    """
    top, middle, bottom = labels
    band = when(is_at_or_above_percentile(high), top).when(
        is_at_or_above_percentile(low), middle
    )
    return band.otherwise(bottom)


def percentile(column: str, fraction: float) -> Column:
    """Aggregate a group's cumulative counts into its exact, linearly interpolated percentile."""
    position = _percentile_position(fraction)
    lower = F.max(when(col("below") <= floor(position), col(column)))
    upper = F.max(when(col("below") <= ceil(position), col(column)))
    return (lower + (upper - lower) * F.max(position % 1)).cast("double")


def with_position(
    df: DataFrame, block_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based `position`, ascending by `block_cols` then `order_cols`, and the `total` count.

    A task sorts one combination of `block_cols` at a time. The columns together must be unique.
    """
    counts = df.withColumns({"ties": lit(1), "filled": lit(1)})
    return _add_running_totals(counts, (), [block_cols, order_cols]).select(
        *df.columns, expr("below + 1 AS position"), "total"
    )


def block_id_sql(column: str, resolution: int) -> str:
    """Return the SQL expression for a value's block ID, which is non-decreasing in the value."""
    return f"floor(signum({column}) * log1p(abs(double({column}))) * {resolution})"


def _block_id(column: str, resolution: int) -> Column:
    return expr(block_id_sql(column, resolution))


def _percentile_position(fraction: float) -> Column:
    return decimal_literal(fraction) * expr("filled - 1")


def _add_running_totals(
    counts: DataFrame, by: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Add running totals of `ties`, ordered by `levels` from coarsest to finest.

    Each window covers one block of the next coarser level, offset by that level's running totals.
    """
    *coarser_levels, finest_level = levels
    parent_keys = [*by, *(column for level in coarser_levels for column in level)]
    window = Window.partitionBy(*parent_keys).orderBy(*ascending(*finest_level))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum("ties").over(running_window) - col("ties")
    if not coarser_levels:
        group_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            "total": F.sum("ties").over(group_window),
            "filled": F.sum("filled").over(group_window),
        }
        return counts.withColumns({"below": below, **totals})
    block_sizes = counts.groupBy(*parent_keys).agg(
        F.sum("ties").alias("ties"), F.sum("filled").alias("filled")
    )
    offsets = _add_running_totals(block_sizes, by, coarser_levels).selectExpr(
        *parent_keys, "below AS _offset", "total", "filled"
    )
    joined_df = join_null_safe(counts.drop("filled"), offsets, parent_keys)
    return joined_df.withColumn("below", below + col("_offset")).drop("_offset")
