"""Small relational helpers that are resilient to key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_first,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
)


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without reading the rest.

    Spark plans `limit` as a `LocalLimit` under a `GlobalLimit`. The DataFrame API does not expose
    the local limit on its own, so it is extracted from the analyzed plan.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; with `allow_missing`, fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def ascending(*columns: str) -> list[Column]:
    """Return an ascending sort order. Throughout the library, null sorts as the largest value."""
    return [asc_nulls_last(column) for column in columns]


def descending(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order of `measure` descending, nulls first, then `tie_breakers` ascending."""
    return [desc_nulls_first(measure), *ascending(*tie_breakers)]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Spark reshuffles both sides for such a join, even one that was just grouped by `keys`. That
    lets adaptive query execution split a hot key, so this is also the way to attach a group's
    totals to its rows: a window would put the whole group in one task.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def top_n_per_group(
    df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows per group, or overall if `by` is empty, with a 1-based `position`.

    Each task limits its rows to `n` per group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order).limit(n)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.withColumn("position", position).filter(f"position <= {n:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key by `order_cols`, with partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_cols, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_cols`, with partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_cols, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")
