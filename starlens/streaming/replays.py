"""Dry runs that replay a snapshot through a streaming job and return its final result.

All output goes to shared scratch storage; the snapshot is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.schema import REPS, SALES, TableSpec
from starlens.sources.feeds import delivery_folder, list_deliveries, restore_deliveries
from starlens.sources.sandbox import Sandbox
from starlens.sources.storage import Storage, new_scratch_path
from starlens.sources.warehouse import open_star_schema, snapshot_path
from starlens.streaming.live_reports import (
    DoctorProfiles,
    LiveReport,
    RegionalTrends,
    RepLeaderboards,
)
from starlens.streaming.loads import ContinuousLoad, DeliveryMonitor
from starlens.streaming.plumbing import stream_sales


def stream_fact_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the sales appended by the continuous load, each tagged with its source delivery."""
    return _replay_load(spark, snapshot, SALES).filter("loaded_in IS NOT NULL")


def stream_dimension_load(
    spark: SparkSession, snapshot: str, spec: TableSpec = REPS
) -> DataFrame:
    """Return a dimension table after the continuous load, with `loaded_in` set on new rows."""
    return _replay_load(spark, snapshot, spec)


def stream_delivery_checks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return data quality counts for each delivery's sales file."""
    monitor = DeliveryMonitor(
        spark, open_star_schema(spark, snapshot), new_scratch_path(spark, "monitor")
    )
    _replay_deliveries_with_restart(spark, snapshot, SALES, monitor)
    return monitor.read()


def stream_regional_trends(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream all sales and return weekly revenue, marketing spend and ROI per region."""
    return _replay_sales(spark, snapshot, RegionalTrends)


def stream_doctor_insights(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream all sales and return each prescriber's profile."""
    return _replay_sales(spark, snapshot, DoctorProfiles)


def stream_rep_leaderboard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream all sales and return the top 20 reps per quarter."""
    return _replay_sales(spark, snapshot, RepLeaderboards)


def _replay_load(spark: SparkSession, snapshot: str, spec: TableSpec) -> DataFrame:
    star_schema = open_star_schema(spark, snapshot)
    load_job = ContinuousLoad(
        Sandbox(spark, star_schema).table(spec),
        new_scratch_path(spark, "load"),
        star_schema,
    )
    _replay_deliveries_with_restart(spark, snapshot, spec, load_job)
    return load_job.table.read("loaded_in")


def _replay_deliveries_with_restart(
    spark: SparkSession,
    snapshot: str,
    spec: TableSpec,
    job: ContinuousLoad | DeliveryMonitor,
) -> None:
    """Replay the archived deliveries in two halves, restarting the job in between."""
    pending = list(
        list_deliveries(spark, restore_deliveries(spark, snapshot, [spec])).items()
    )
    inbox = new_scratch_path(spark, "inbox")
    storage = Storage(spark, inbox)
    midpoint = len(pending) // 2
    for deliveries in filter(None, (pending[:midpoint], pending[midpoint:])):
        for delivery_no, folder in deliveries:
            storage.move(folder, delivery_folder(inbox, delivery_no))
        job.start(inbox).awaitTermination()


def _replay_sales(
    spark: SparkSession, snapshot: str, report_cls: type[LiveReport]
) -> DataFrame:
    report = report_cls(spark, snapshot, new_scratch_path(spark, "live_report"))
    # File streams require a directory or glob; braces turn a single file path into a glob.
    sales_df = stream_sales(spark, snapshot_path(snapshot, f"{{{SALES.name}}}"))
    report.start(sales_df).awaitTermination()
    return report.read()
