"""Primary key, foreign key and required-value checks, implemented with joins and aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from starlens.functions.fields import is_non_empty
from starlens.operators.keys import join_dimensions
from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import union_all
from starlens.quality.conforming import conform_to_schema
from starlens.schema import DIMENSIONS, SALES, TableSpec
from starlens.sources.warehouse import StarSchema

FOREIGN_KEY_COLUMNS = ["column_name", "key_value"]


def find_key_violations(
    lines: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the null or duplicate values of `key` per group, with the first line ID of each."""
    return (
        lines.groupBy(*group_by, expr(f"{key} AS key_value"))
        .agg(expr("count(*) AS line_count"), expr("min(line_id) AS first_line_id"))
        .filter("key_value IS NULL OR line_count > 1")
    )


def find_missing_values(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return one row per line and null or empty required column, named in `column_name`."""
    missing_names_sql = ", ".join(
        f"if({is_non_empty(name)}, NULL, '{name}')" for name in required_columns
    )
    incomplete_df = lines.filter(
        " OR ".join(f"NOT {is_non_empty(name)}" for name in required_columns)
    )
    return incomplete_df.selectExpr(
        "*", f"explode(array_compact(array({missing_names_sql}))) AS column_name"
    )


def unpivot_foreign_keys(sales: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per sale and non-null foreign key, as `column_name` and `key_value`."""
    foreign_keys = sales.unpivot(
        list(id_columns), [spec.key for spec in DIMENSIONS], *FOREIGN_KEY_COLUMNS
    )
    return foreign_keys.filter("key_value IS NOT NULL")


def find_unknown_keys(sales: DataFrame, star: StarSchema) -> DataFrame:
    """Return the distinct foreign key values that have no match in their dimension.

    All five foreign keys are checked in one pass, and values are deduplicated before the lookup.
    """
    dimension_keys = union_all(
        star[spec].selectExpr(
            f"'{spec.key}' AS column_name", f"{spec.key} AS key_value"
        )
        for spec in DIMENSIONS
    )
    return (
        unpivot_foreign_keys(sales)
        .distinct()
        .join(dimension_keys, FOREIGN_KEY_COLUMNS, "left_anti")
    )


def validate_dimension_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform dimension rows to the schema and add `fault`: no_key, misfit, no_<column> or null."""
    fault_sql = f"CASE WHEN NOT {is_non_empty(f'raw.{spec.key}')} THEN 'no_key' WHEN misfit THEN 'misfit'"
    for name in spec.required[1:]:
        fault_sql += f" WHEN {name} IS NULL THEN 'no_{name}'"
    return conform_to_schema(lines, spec).selectExpr("*", f"{fault_sql} END AS fault")


def validate_sales(lines: DataFrame, star: StarSchema) -> DataFrame:
    """Conform sales rows to the schema and add `unknown_key` and the first `fault` that applies.

    `fault` is no_id (null or non-positive ID), misfit, unknown_key, or null for a valid row. Rows
    are joined to the unknown keys rather than the full dimensions. That lookup is small enough to
    broadcast unless a whole dimension is missing; only then are rows shuffled, with hot keys salted.
    """
    typed_df = joined_df = conform_to_schema(lines, SALES)
    unknown_keys = MaterializedLookup(find_unknown_keys(typed_df, star))
    flag_dfs = [
        unknown_keys.rows.filter(col("column_name") == spec.key).selectExpr(
            f"key_value AS {spec.key}", f"true AS unknown_{spec.key}"
        )
        for spec in DIMENSIONS
    ]
    if unknown_keys.is_small:
        for spec, flag_df in zip(DIMENSIONS, flag_dfs, strict=True):
            joined_df = joined_df.join(broadcast(flag_df), spec.key, "left")
    else:
        joined_df = join_dimensions(typed_df, flag_dfs, "line_id", "left")
    has_unknown_key = (
        f"coalesce({', '.join(f'unknown_{spec.key}' for spec in DIMENSIONS)}, false)"
    )
    return joined_df.selectExpr(
        *typed_df.columns,
        f"{has_unknown_key} AS unknown_key",
        f"""CASE WHEN coalesce(sale_id, 0) <= 0 THEN 'no_id'
                 WHEN misfit THEN 'misfit'
                 WHEN {has_unknown_key} THEN 'unknown_key' END AS fault""",
    )
