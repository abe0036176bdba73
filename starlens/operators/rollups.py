"""Aggregate a large fact table by dimension attributes without shuffling their string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_by_dimensions(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    *measures: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join `facts` to each dimension and aggregate by all their attributes, then by `by`.

    Each dimension has its key first, followed by the attributes to group by. Members with identical
    attributes are mapped to their lowest key. The facts are grouped by that key and the attributes
    joined afterwards, which pays off when a distinct count shuffles nearly every row.
    """
    keys, attributes = [], []
    for dimension in dimensions:
        key, *dim_attributes = dimension.columns
        key_mapping = dimension.select(
            key, F.min(key).over(Window.partitionBy(*dim_attributes)).alias("_shared")
        )
        facts = facts.join(key_mapping, key).drop(key).withColumnRenamed("_shared", key)
        keys.append(key)
        attributes += dim_attributes
    totals = enriched_df = facts.groupBy(*keys, *by).agg(*measures)
    for key, dimension in zip(keys, dimensions, strict=True):
        enriched_df = enriched_df.join(dimension, key)
    return enriched_df.select(*attributes, *totals.columns[len(keys) :])
