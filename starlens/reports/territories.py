"""Territory and region performance reports.

The territory dimension does not grow with sales volume, and every window function here runs after
sales have been aggregated to at most one row per territory. Unless a name says otherwise, `region`
is the territory's region, not the rep's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
)

from starlens.functions.measures import (
    cast_to_double,
    excess_over_mean,
    mean,
    coalesce_zero,
    per_thousand,
    sum_cents,
)
from starlens.schema import TERRITORIES
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

# Sales regions, spelled exactly as in the territory dimension.
REGIONS = (
    "Coastal",
    "Frontier",
    "Highlands",
    "Lakeside",
    "Outer Isles",
    "Prairie",
    "Riverlands",
)


def aggregate_territory_totals(star: StarSchema) -> DataFrame:
    """Return exact `revenue` and `marketing_spend` totals for each territory that has sales."""
    totals_df = star.sales.groupBy("territory_key").agg(
        sum_cents("revenue").alias("revenue"),
        sum_cents("marketing_spend").alias("marketing_spend"),
    )
    return star.territories.join(totals_df, "territory_key")


def territory_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each territory's dated sales and compare them with its market potential.

    A high-potential territory with revenue below the mean of all territories is underutilized; a
    low-potential territory above the mean is overperforming.
    """
    star = open_star_schema(spark, source)
    totals_df = (
        star.sales.join(star.dates, "date_key")
        .groupBy("territory_key")
        .agg(
            count_distinct("doctor_key").alias("doctors_covered"),
            sum_cents("revenue").alias("total_revenue"),
            F.sum("quantity_sold").alias("total_units"),
            mean("revenue").alias("avg_sale_value"),
            count_distinct("year", "quarter").alias("quarters_active"),
        )
    )
    global_window = Window.partitionBy()
    excess = excess_over_mean(
        "total_revenue",
        F.sum("total_revenue").over(global_window),
        count("total_revenue").over(global_window),
    )
    potential = col("market_potential")
    alignment = (
        when((potential == "High") & (excess < 0), "Underutilized")
        .when((potential == "Low") & (excess > 0), "Overperforming")
        .otherwise("Expected")
    )
    analysis_df = star.territories.join(totals_df, "territory_key").select(
        *TERRITORIES.columns,
        *totals_df.columns[1:],
        per_thousand("total_revenue", "population").alias("revenue_per_1k_population"),
        alignment.alias("market_alignment"),
    )
    return cast_to_double(analysis_df, "total_revenue")


def territory_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and revenue per 1,000 people by territory, including undated sales.

    Territories with the same name, region, market potential and population are grouped together.
    """
    revenue_df = (
        aggregate_territory_totals(open_star_schema(spark, source))
        .groupBy("territory_name", "region", "market_potential", "population")
        .agg(F.sum("revenue").alias("total_revenue"))
        .withColumn(
            "revenue_per_1k_population", per_thousand("total_revenue", "population")
        )
    )
    return cast_to_double(revenue_df, "total_revenue")


def cross_region_matrix(
    spark: SparkSession, source: Source, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Pivot revenue into one row per rep region and one column per territory region.

    Revenue from any region that does not exactly match one of `regions` goes to `other_regions`.
    """
    star = open_star_schema(spark, source)
    region_cols = [region.lower().replace(" ", "_") for region in regions]
    region_index = coalesce_zero(array_position(lit(list(regions)), col("region")))
    col_indexes = {
        **{name: i for i, name in enumerate(region_cols, start=1)},
        "other_regions": 0,
    }
    rep_revenue_df = (
        star.sales.join(
            star.territories.withColumn("slot", region_index), "territory_key"
        )
        .groupBy("rep_key", "slot")
        .agg(sum_cents("revenue").alias("revenue"))
    )
    pivot_exprs = (
        coalesce_zero(expr(f"sum(revenue) FILTER (WHERE slot = {i})"))
        .cast("double")
        .alias(name)
        for name, i in col_indexes.items()
    )
    return (
        rep_revenue_df.join(star.reps, "rep_key")
        .groupBy(col("region").alias("rep_region"))
        .agg(*pivot_exprs)
    )
