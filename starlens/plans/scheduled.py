"""The scheduled job: load pending deliveries, then refresh every report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starlens.loading.deliveries import load_inbox
from starlens.loading.strict import LoadResult
from starlens.reports.dashboards import build_dashboard_tables
from starlens.reports.insights import insights_report, render_report
from starlens.reports.views import publish_views
from starlens.session import map_concurrently, run_concurrently
from starlens.sources.csv_files import CsvRules
from starlens.sources.storage import materialize
from starlens.sources.tables import Versions
from starlens.sources.warehouse import Source, Warehouse, open_star_schema


@dataclass(frozen=True)
class ScheduledRun:
    loads: dict[int, list[LoadResult]]
    reports_folder: str


def publish_reports(spark: SparkSession, source: Source, location: str) -> str:
    """Write the dashboard tables and the findings, and return the output folder.

    The previous reports are replaced atomically, so a reader never sees a mix of two runs.
    """
    star = open_star_schema(spark, source)
    findings, tables = run_concurrently(
        spark,
        lambda: materialize(insights_report(spark, star)),
        lambda: build_dashboard_tables(spark, star),
    )
    tables["findings"] = findings
    reports = Versions(spark, location)
    with reports.new() as folder:
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
        )
        reports.storage.write_text(f"{folder}/findings.txt", render_report(findings))
    return reports.current()


def load_and_report(
    spark: SparkSession,
    inbox: str,
    warehouse: Warehouse,
    reports_location: str,
    rules: CsvRules = CsvRules(),
) -> ScheduledRun:
    """Load the pending deliveries in `inbox`, publish the views, and write the reports."""
    load_results = load_inbox(spark, inbox, warehouse, rules)
    publish_views(spark, warehouse)
    return ScheduledRun(
        load_results, publish_reports(spark, warehouse, reports_location)
    )
