"""Ad hoc geographic queries. Window functions run on at most one row per territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, rank, row_number

from starlens.functions.measures import (
    cast_to_double,
    money_total,
    safe_divide,
    sum_cents,
)
from starlens.operators.rows import descending
from starlens.reports.territories import aggregate_territory_totals
from starlens.sources.warehouse import Source, open_star_schema


def state_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and marketing spend per state, the level at which spend must be disclosed."""
    by_state = aggregate_territory_totals(open_star_schema(spark, source)).groupBy(
        "state"
    )
    return by_state.agg(
        money_total("revenue"), money_total("marketing_spend", "total_marketing")
    )


def market_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly revenue by region, product category and specialty, for a pivot table."""
    star = open_star_schema(spark, source)
    return (
        star.sales.join(star.dates, "date_key")
        .join(star.territories, "territory_key")
        .join(star.products, "product_key")
        .groupBy("year", "region", "category", "doctor_key")
        .agg(sum_cents("revenue").alias("revenue"))
        .join(star.doctors, "doctor_key")
        .groupBy("year", "region", "category", "specialty")
        .agg(money_total("revenue"))
    )


def territory_league_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Rank territories by revenue within each region. Ties share a rank and leave gaps."""
    region_window = Window.partitionBy("region").orderBy(*descending("revenue"))
    ranked = aggregate_territory_totals(open_star_schema(spark, source)).select(
        "territory_key",
        "region",
        "revenue",
        rank().over(region_window).alias("rank_in_region"),
    )
    return cast_to_double(ranked, "revenue")


def territory_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each territory's marketing spend and the mean across all territories."""
    global_window = Window.partitionBy()
    average_spend = safe_divide(
        F.sum("marketing_spend").over(global_window),
        count("marketing_spend").over(global_window),
    )
    budgets = aggregate_territory_totals(open_star_schema(spark, source)).select(
        "territory_key",
        "market_potential",
        "marketing_spend",
        average_spend.alias("average_spend"),
    )
    return cast_to_double(budgets, "marketing_spend")


def regional_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's best and worst territory by marketing ROI. A null ROI ranks first."""
    roi_window = Window.partitionBy("region").orderBy(
        *descending("roi", "territory_key")
    )
    return (
        aggregate_territory_totals(open_star_schema(spark, source))
        .withColumn("roi", safe_divide("revenue", "marketing_spend"))
        .withColumn("position", row_number().over(roi_window))
        .groupBy("region")
        .agg(
            min_by("territory_name", "position").alias("best_territory"),
            max_by("territory_name", "position").alias("worst_territory"),
        )
    )
