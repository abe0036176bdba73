"""Publish and query the five analytical views used by SQL analysts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from starlens.reports.doctors import YEAR_END_CLOSE
from starlens.reports.view_definitions import build_view_definitions
from starlens.schema import TABLES
from starlens.sources.tables import Versions
from starlens.sources.warehouse import Source, Warehouse, expose_tables, find_warehouse

# Maps each view name to its revenue column.
REVENUE_COLUMNS = {
    "vw_rep_performance": "total_revenue",
    "vw_territory_analysis": "total_revenue",
    "vw_doctor_insights": "total_prescription_value",
    "vw_product_performance": "total_revenue",
    "vw_quarterly_trends": "quarterly_revenue",
}


def publish_views(
    spark: SparkSession, source: Source, as_of: datetime.date | None = None
) -> None:
    """Create or replace the five views. They are not materialized, so each query reads the tables.

    For a warehouse source, the definitions are persisted so that any session can load them with
    `open_views`. If the warehouse has a database name, the views are also registered in the
    catalog. Recency is relative to `as_of`, which defaults to the query date.
    """
    definitions = build_view_definitions(as_of)
    warehouse = find_warehouse(spark, source)
    if warehouse and _read_stored_definitions(warehouse) != definitions:
        view_store = _get_view_store(warehouse)
        with view_store.new() as version_dir:
            for name, view_sql in definitions.items():
                view_store.storage.write_text(f"{version_dir}/{name}.sql", view_sql)
    if database := warehouse and warehouse.database:
        table_ctes = ", ".join(
            f"{spec.name} AS (TABLE {database}.{spec.name})" for spec in TABLES
        )
        for name, view_sql in definitions.items():
            catalog_sql = f"WITH {table_ctes} SELECT * FROM ({view_sql})"
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {catalog_sql}")
    _create_temp_views(spark, source, definitions)


def open_views(
    spark: SparkSession, source: Source, as_of: datetime.date | None = None
) -> None:
    """Make the five views and six tables queryable by name in this session. Nothing is written.

    Uses the definitions most recently published to the warehouse by any process. Falls back to the
    built-in definitions if none were published or if `as_of` is given.
    """
    warehouse = find_warehouse(spark, source)
    stored_definitions = (
        _read_stored_definitions(warehouse) if warehouse and as_of is None else None
    )
    _create_temp_views(
        spark, source, stored_definitions or build_view_definitions(as_of)
    )


def run_sql(
    spark: SparkSession, source: Source, query: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Run a SQL query against the current state of the five views and six tables."""
    open_views(spark, source, as_of)
    return spark.sql(query)


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return control totals (row count and revenue) for each of the session's views.

    Totals differ between views because each excludes sales with no match in its own dimensions.
    """
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS view_name, count(*) AS row_count, "
            f"double(sum(CAST({column} AS decimal(28,2)))) AS total_revenue FROM {view}"
            for view, column in REVENUE_COLUMNS.items()
        )
    )


def register_views(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the year-end views and return their control totals."""
    publish_views(spark, source, YEAR_END_CLOSE)
    return compute_view_totals(spark)


def _create_temp_views(
    spark: SparkSession, source: Source, definitions: dict[str, str]
) -> None:
    expose_tables(spark, source)
    for name, view_sql in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view_sql}")


def _get_view_store(warehouse: Warehouse) -> Versions:
    return Versions(warehouse.spark, f"{warehouse.location}/_views")


def _read_stored_definitions(warehouse: Warehouse) -> dict[str, str] | None:
    view_store = _get_view_store(warehouse)
    if view_store.latest() == 0:
        return None
    version_dir = view_store.current()
    return {
        name: view_store.storage.read_text(f"{version_dir}/{name}.sql")
        for name in REVENUE_COLUMNS
    }
