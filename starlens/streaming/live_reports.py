"""Streaming reports that update incrementally as sales arrive.

Running totals are kept in Spark's state store, and each micro-batch writes only the changed rows.
There is no watermark, because sales can arrive months late and must still be counted. The state has
one row per group and does not grow with the number of sales.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, shiftright, size, trunc
from pyspark.sql.streaming import StreamingQuery

from starlens.functions.measures import cast_to_double, safe_divide, sum_cents
from starlens.operators.rows import descending, top_n_per_group
from starlens.reports.dashboards import NUM_LEADERBOARD_REPS
from starlens.sources.tables import UpsertTable
from starlens.sources.warehouse import Source, open_star_schema
from starlens.streaming.plumbing import start

# Product keys that differ only in their low 12 bits share a set, capping each set at 4,096 keys.
PRODUCT_SET_BITS = 12


class LiveReport(ABC):
    """Running totals of a sales stream, stored under `location`.

    The dimensions are read as of the time the report is created.
    """

    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, dimensions: Source, location: str):
        self._star = open_star_schema(spark, dimensions)
        self._location = location
        self._totals = UpsertTable(spark, f"{location}/totals", self.SCHEMA, self.KEYS)

    def start(
        self, sales_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            self._aggregate(sales_df),
            self.store_batch,
            self._location,
            trigger_interval,
            "update",
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._totals.last_batch():
            self._totals.upsert(batch_df, batch_id)
        else:
            # Already stored, but Spark commits its state only when the batch is fully consumed.
            batch_df.write.save(format="noop", mode="append")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the report as of the last committed batch."""

    @abstractmethod
    def _aggregate(self, sales_df: DataFrame) -> DataFrame:
        """Return the streaming aggregation, grouped by `KEYS`."""


class RegionalTrends(LiveReport):
    """Revenue, marketing spend and ROI per territory region and Monday-to-Sunday week."""

    SCHEMA = (
        "week_start date, region string, sale_count bigint, "
        "total_revenue decimal(22,2), total_marketing decimal(20,2)"
    )
    KEYS = ("week_start", "region")

    def read(self) -> DataFrame:
        weekly_df = self._totals.read().withColumn(
            "roi", safe_divide("total_revenue", "total_marketing")
        )
        return cast_to_double(weekly_df, "total_revenue", "total_marketing")

    def _aggregate(self, sales_df: DataFrame) -> DataFrame:
        weeks_df = self._star.dates.selectExpr(
            "date_key", "date - weekday(date) AS week_start"
        )
        return (
            sales_df.join(weeks_df, "date_key")
            .join(self._star.territories, "territory_key")
            .groupBy(*self.KEYS)
            .agg(
                count("*").alias("sale_count"),
                sum_cents("revenue").alias("total_revenue"),
                sum_cents("marketing_spend").alias("total_marketing"),
            )
        )


class DoctorProfiles(LiveReport):
    """Sale count, exact distinct product count, total value and latest sale date per prescriber.

    An exact distinct count requires keeping the product keys in state. Each doctor's state is
    bucketed by product key range, which bounds the set size even for a very large product
    catalogue; usually one bucket covers all products.
    """

    SCHEMA = (
        "doctor_key bigint, product_range bigint, sales bigint, products bigint, "
        "revenue decimal(22,2), last_date date"
    )
    KEYS = ("doctor_key", "product_range")

    def read(self) -> DataFrame:
        return (
            self._totals.read()
            .groupBy("doctor_key")
            .agg(
                F.sum("sales").alias("prescription_count"),
                F.sum("products").alias("unique_products"),
                F.sum("revenue").cast("double").alias("total_value"),
                F.max("last_date").alias("last_prescription_date"),
            )
        )

    def _aggregate(self, sales_df: DataFrame) -> DataFrame:
        return (
            sales_df.filter("doctor_key IS NOT NULL")
            .join(self._star.dates, "date_key", "left")
            .withColumn("product_range", shiftright("product_key", PRODUCT_SET_BITS))
            .groupBy(*self.KEYS)
            .agg(
                count("*").alias("sales"),
                size(collect_set("product_key")).alias("products"),
                sum_cents("revenue").alias("revenue"),
                F.max("date").alias("last_date"),
            )
        )


class RepLeaderboards(LiveReport):
    """The top reps by revenue in each calendar quarter.

    Product returns can drop a rep out of the top N, so totals are kept for every rep.
    After each batch, the leaderboards of the affected quarters are recomputed.
    """

    SCHEMA = "quarter_start date, rep_key bigint, total_revenue decimal(22,2)"
    KEYS = ("quarter_start", "rep_key")

    def __init__(self, spark: SparkSession, dimensions: Source, location: str):
        super().__init__(spark, dimensions, location)
        self._boards = UpsertTable(
            spark,
            f"{location}/boards",
            "quarter_start date, position int, rep_key bigint, rep_name string, "
            "total_revenue double",
            keys=("quarter_start", "position"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(batch_df, batch_id)
        affected_quarters = (
            self._totals.changed_in(batch_id)
            .select("quarter_start")
            .distinct()
            .collect()
        )
        rep_totals_df = (
            self._totals.read()
            .filter(
                col("quarter_start").isin(
                    [row.quarter_start for row in affected_quarters]
                )
            )
            .join(self._star.reps, "rep_key")
        )
        order = descending("total_revenue", "rep_key")
        top_reps_df = top_n_per_group(
            rep_totals_df, order, NUM_LEADERBOARD_REPS, ["quarter_start"]
        )
        self._boards.upsert(top_reps_df, batch_id)

    def read(self) -> DataFrame:
        return self._boards.read()

    def _aggregate(self, sales_df: DataFrame) -> DataFrame:
        quarters_df = self._star.dates.withColumn(
            "quarter_start", trunc("date", "quarter")
        )
        return (
            sales_df.dropna(subset=["revenue", "rep_key"])
            .join(quarters_df, "date_key")
            .groupBy(*self.KEYS)
            .agg(sum_cents("revenue").alias("total_revenue"))
        )
