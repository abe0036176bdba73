"""One-hot encoding and feature vector assembly."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, from_json, lit, transform


@dataclass(frozen=True)
class FeatureSpace:
    """Ordered model features: numeric columns, then one indicator per categorical level."""

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def learn(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> FeatureSpace:
        """Collect each categorical column's distinct non-null levels, sorted by code point."""
        levels_df = (
            df.unpivot([], list(categorical_cols), "column", "level")
            .dropna()
            .distinct()
        )
        rows = sorted(levels_df.collect())
        levels = {
            name: [row.level for row in rows if row.column == name]
            for name in categorical_cols
        }
        return cls(list(numeric_cols), levels)

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicator_names]

    def indicators(self) -> Column:
        """One-hot encode the categorical columns into one array. Unseen values encode as zeros."""
        encoded_cols = (
            _one_hot(column, levels) for column, levels in self.levels.items()
        )
        return concat(array().cast("array<int>"), *encoded_cols)

    def values(self) -> Column:
        """Return all features as an unscaled array of doubles."""
        numeric_values = array(*(expr(f"double({name})") for name in self.numeric))
        return concat(numeric_values, self.indicators().cast("array<double>"))


def _one_hot(column: str, levels: list[str]) -> Column:
    """One-hot encode in a single expression; one per level fails codegen at high cardinality."""
    levels_array = from_json(lit(json.dumps(levels)), "array<string>")
    return transform(
        levels_array, lambda level: level.eqNullSafe(col(column)).cast("int")
    )
