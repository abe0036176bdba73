"""Ad hoc queries on sales reps, for sales managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starlens.functions.measures import cast_to_double, money_total, safe_divide
from starlens.operators.ranking import (
    percentile,
    descending_rank,
    build_cumulative_counts,
)
from starlens.operators.rows import descending, join_null_safe, top_n_per_group
from starlens.reports.reps import rep_revenue, rep_sales_totals, aggregate_rep_totals
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

FEW_DOCTORS_THRESHOLD = 10
NUM_NEWEST_HIRES = 10


def team_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of reps with sales and their revenue per team and home region."""
    by_team = rep_revenue(open_star_schema(spark, source)).groupBy("region", "team")
    return by_team.agg(F.count("*").alias("selling_reps"), money_total("total_revenue"))


def rep_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct rep and territory pairs in the sales, showing actual coverage."""
    return (
        open_star_schema(spark, source)
        .sales.select("rep_key", "territory_key")
        .dropna()
        .distinct()
    )


def rep_band_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue thresholds for average (`p25`) and top (`p75`) performers."""
    return _compute_band_thresholds(
        materialize(rep_revenue(open_star_schema(spark, source)))
    )


def distance_to_next_band(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's revenue shortfall to the next performance band, or null in the top band."""
    totals = materialize(
        rep_revenue(open_star_schema(spark, source)).filter("total_revenue IS NOT NULL")
    )
    return (
        cast_to_double(totals, "total_revenue")
        .withColumn(
            "bar", _compute_band_thresholds(totals).selectExpr("struct(*)").scalar()
        )
        .selectExpr(
            "rep_key",
            "total_revenue",
            """CASE WHEN total_revenue < bar.p25 THEN bar.p25
                    WHEN total_revenue < bar.p75 THEN bar.p75 END - total_revenue AS shortfall""",
        )
    )


def rep_unit_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank reps by units sold instead of revenue, so that price does not affect the ranking."""
    units = materialize(
        aggregate_rep_totals(open_star_schema(spark, source)).select(
            "rep_key", "total_units_sold"
        )
    )
    ranks = build_cumulative_counts(units, "total_units_sold").select(
        "total_units_sold", descending_rank().alias("unit_rank")
    )
    return join_null_safe(units, ranks, ["total_units_sold"])


def tier_peer_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's revenue and the mean revenue of their manager-assigned tier."""
    reps = aggregate_rep_totals(open_star_schema(spark, source))
    totals = materialize(reps.select("rep_key", "performance_tier", "total_revenue"))
    tier_averages = totals.groupBy("performance_tier").agg(
        safe_divide(F.sum("total_revenue"), F.count("total_revenue")).alias(
            "tier_average"
        )
    )
    return cast_to_double(
        join_null_safe(totals, tier_averages, ["performance_tier"]), "total_revenue"
    )


def tier_headcounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reps in each manager-assigned tier, sorted by descending count."""
    rated_reps = open_star_schema(spark, source).reps.filter(
        "performance_tier IS NOT NULL"
    )
    counts = rated_reps.groupBy("performance_tier").agg(F.count("*").alias("rep_count"))
    return counts.orderBy(*descending("rep_count", "performance_tier"))


def reps_with_few_doctors(
    spark: SparkSession, source: Source, fewer_than: int = FEW_DOCTORS_THRESHOLD
) -> DataFrame:
    """Return reps whose sales cover fewer than `fewer_than` distinct doctors."""
    return (
        open_star_schema(spark, source)
        .sales.filter("rep_key IS NOT NULL")
        .groupBy("rep_key")
        .agg(count_distinct("doctor_key").alias("doctors"), money_total("revenue"))
        .filter(col("doctors") < fewer_than)
    )


def rep_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's revenue per doctor, unit and year of experience; null if the divisor is 0."""
    return aggregate_rep_totals(open_star_schema(spark, source)).select(
        "rep_key",
        safe_divide("total_revenue", "unique_doctors_covered").alias(
            "revenue_per_doctor"
        ),
        safe_divide("total_revenue", "total_units_sold").alias("revenue_per_unit"),
        safe_divide("total_revenue", "experience_years").alias(
            "revenue_per_year_of_experience"
        ),
    )


def newest_hires(
    spark: SparkSession, source: Source, count: int = NUM_NEWEST_HIRES
) -> DataFrame:
    """Return the most recently hired reps with their sales totals."""
    reps_with_hire_date = rep_sales_totals(spark, source).filter(
        "hire_date IS NOT NULL"
    )
    return top_n_per_group(
        reps_with_hire_date, descending("hire_date", "rep_key"), count
    )


def _compute_band_thresholds(totals: DataFrame) -> DataFrame:
    return build_cumulative_counts(totals, "total_revenue").agg(
        percentile("total_revenue", 0.25).alias("p25"),
        percentile("total_revenue", 0.75).alias("p75"),
    )
