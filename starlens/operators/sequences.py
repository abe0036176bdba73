"""Row numbers and previous-row lookups per key, for heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    row_number,
    struct,
    when,
)

from starlens.operators.rows import descending

HOT_KEY_ROW_THRESHOLD = 10_000

# Limits the broadcast list of hot keys to a few megabytes. A key that is not on the list holds at
# most 1 in 100,000 of the rows and is processed as a single block, with the same result.
MAX_BUSY_KEYS = 100_000

MAX_ID_RANGES = 4_096


def with_previous_row(
    rows: DataFrame,
    key: str,
    day: str,
    row_id: str,
    extra_cols: Sequence[str] = (),
    busy_above: int = HOT_KEY_ROW_THRESHOLD,
    predicate: str = "true",
) -> DataFrame:
    """Add the row number and previous row per `key`, ordered by `day`, then the unique `row_id`.

    None of those three columns may be null. `row_no` is 1-based, and `previous` is a struct of the
    day, ID and `extra_cols` of the last preceding row that satisfies `predicate`. A hot key, one
    with more than `busy_above` rows, is split into blocks by day and ID range. Blocks are processed
    independently, then combined using one summary row each: its row count and last matching row.
    """
    matching_row = when(expr(predicate), struct(day, row_id, *extra_cols))
    blocked_df = _with_block_id(rows, key, day, row_id, busy_above)

    key_window = Window.partitionBy(key).orderBy("_block")
    block_offsets = (
        blocked_df.filter("_busy")
        .groupBy(key, "_block")
        .agg(count("*").alias("_size"), F.max(matching_row).alias("_last"))
        .select(
            key,
            "_block",
            (F.sum("_size").over(key_window) - col("_size")).alias("_rows_before"),
            _previous_non_null(col("_last"), key_window).alias("_row_before"),
        )
    )

    block_window = Window.partitionBy(key, "_block").orderBy(day, row_id)
    return blocked_df.join(block_offsets, [key, "_block"], "left").select(
        *rows.columns,
        (row_number().over(block_window) + expr("coalesce(_rows_before, 0)")).alias(
            "row_no"
        ),
        coalesce(_previous_non_null(matching_row, block_window), "_row_before").alias(
            "previous"
        ),
    )


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_id(
    rows: DataFrame, key: str, day: str, row_id: str, busy_above: int
) -> DataFrame:
    """Add the hot-key flag `_busy` and a `_block` ID that is non-decreasing in each key's order."""
    hot_keys = (
        rows.groupBy(key)
        .agg(
            count("*").alias("_rows"),
            F.min(row_id).alias("_low"),
            F.max(row_id).alias("_high"),
        )
        .filter(col("_rows") > busy_above)
        .orderBy(*descending("_rows", key))
        .limit(MAX_BUSY_KEYS)
    )
    num_ranges = f"least(_rows DIV {busy_above}, {MAX_ID_RANGES})"
    id_range = f"coalesce(width_bucket({row_id}, _low, _high, {num_ranges}), 0)"
    block_id = f"CAST(unix_date({day}) AS bigint) * {2 * MAX_ID_RANGES} + {id_range}"
    return rows.join(broadcast(hot_keys), key, "left").selectExpr(
        *rows.columns,
        "_rows IS NOT NULL AS _busy",
        f"if(_rows IS NULL, 0, {block_id}) AS _block",
    )
