"""Helpers for comparing a Spark DataFrame with a DuckDB query result or with expected rows."""

import math
from pathlib import Path

import duckdb

SPARK_TYPES = {"integer": "int", "varchar": "string"}


def run_query(snapshot_dir: str, query: str):
    """Run SQL over a snapshot and return its (name, Spark type) columns and its rows."""
    with duckdb.connect() as conn:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(query)
        types = [_to_spark_type(str(dtype).lower()) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(snapshot_dir: str, query: str) -> list[tuple]:
    return run_query(snapshot_dir, query)[1]


def assert_matches_sql(df, snapshot_dir: str, query: str) -> None:
    columns, rows = run_query(snapshot_dir, query)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_rows_equal(df, rows)


def assert_rows_equal(df, expected) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual = sorted((tuple(row) for row in df.collect()), key=_sort_key)
    expected = sorted((tuple(row) for row in expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:9]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES.get(duckdb_type, duckdb_type)


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [value is None for value in row], [
        value for value in floats_last if value is not None
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
