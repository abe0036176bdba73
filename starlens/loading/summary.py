"""A materialized sales summary by quarter and region, refreshed incrementally."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starlens.functions.measures import sum_cents
from starlens.sources.tables import BATCH_COLUMN, UpsertTable, Table
from starlens.sources.warehouse import StarSchema

SUMMARY_KEYS = ["quarter_start", "region"]


class QuarterlySummary:
    """Sales, revenue and active reps per calendar quarter and territory region.

    Distinct rep counts are not additive, so per-rep subtotals are kept in an intermediate table,
    sorted by quarter. A refresh reads only unprocessed sales batches and recomputes only the
    affected quarters. Both tables record the last sales batch they include, so a repeated or
    interrupted refresh never double-counts.

    A summary is tied to one version of the sales table. After a merge or a layout change, the next
    `QuarterlySummary` is rebuilt from scratch.
    """

    def __init__(self, sales: Table, location: str):
        self._sales = sales
        folder = f"{location}/of_v{sales.versions.latest()}"
        common_columns = "quarter_start date, region string, sale_count bigint"
        self._by_rep = Table(
            sales.spark,
            f"{folder}/by_rep",
            f"{common_columns}, rep_key bigint, revenue decimal(22,2), last_delivery int",
        ).create()
        self._cells = UpsertTable(
            sales.spark,
            f"{folder}/cells",
            f"{common_columns}, total_revenue double, active_reps bigint, last_delivery int",
            keys=SUMMARY_KEYS,
        )

    def read(self) -> DataFrame:
        return self._cells.read()

    def refresh(self, dimensions: StarSchema) -> list[datetime.date]:
        """Process new sales batches and return the quarters that were rewritten."""
        last_processed = self._cells.last_batch()
        latest_batch = self._sales.last_batch()
        if latest_batch <= last_processed:
            return []
        new_sales = self._sales.read("loaded_in", BATCH_COLUMN).filter(
            col(BATCH_COLUMN).between(self._by_rep.last_batch() + 1, latest_batch)
        )
        self._by_rep.append(
            _aggregate_rep_subtotals(new_sales, dimensions), latest_batch
        )

        subtotals = self._by_rep.read(BATCH_COLUMN)
        affected_quarters = (
            subtotals.filter(col(BATCH_COLUMN) > last_processed)
            .select("quarter_start")
            .distinct()
        )
        quarters = sorted(row.quarter_start for row in affected_quarters.collect())
        totals = (
            subtotals.filter(col("quarter_start").isin(quarters))
            .groupBy(*SUMMARY_KEYS)
            .agg(
                expr("sum(sale_count) AS sale_count"),
                expr("sum(revenue) AS total_revenue"),
                expr("count(DISTINCT rep_key) AS active_reps"),
                expr("max(last_delivery) AS last_delivery"),
            )
        )
        self._cells.upsert(totals, latest_batch)
        return quarters


def _aggregate_rep_subtotals(sales: DataFrame, dimensions: StarSchema) -> DataFrame:
    return (
        sales.join(dimensions.dates, "date_key")
        .join(dimensions.territories, "territory_key")
        .groupBy(expr("trunc(date, 'quarter') AS quarter_start"), "region", "rep_key")
        .agg(
            expr("count(*) AS sale_count"),
            sum_cents("revenue").alias("revenue"),
            expr("max(loaded_in) AS last_delivery"),
        )
        .sortWithinPartitions("quarter_start")
    )
