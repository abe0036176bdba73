"""Source tables for the three dashboards, ready for any charting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from starlens.functions.measures import (
    cast_to_double,
    coalesce_zero,
    safe_divide,
    sum_cents,
)
from starlens.functions.text import format_quarter
from starlens.operators.rows import ascending, descending, top_n_per_group
from starlens.reports.reps import rep_revenue, aggregate_rep_totals, with_rank_and_band
from starlens.reports.territories import aggregate_territory_totals
from starlens.reports.trends import group_by_region_and_quarter
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

NUM_LEADERBOARD_REPS = 20
NUM_BAR_CHART_REPS = 10


def rep_effectiveness_dashboard(
    spark: SparkSession, source: Source, count: int = NUM_LEADERBOARD_REPS
) -> DataFrame:
    """Return the top `count` reps by revenue, with performance bands computed over all reps."""
    return _get_top_reps(
        aggregate_rep_totals(open_star_schema(spark, source)), count
    ).select(
        "position",
        "rep_key",
        "rep_name",
        "region",
        col("total_revenue").cast("double"),
        "marketing_roi",
        "unique_doctors_covered",
        "performance_category",
        (col("position") <= NUM_BAR_CHART_REPS).alias("in_bar_charts"),
    )


def rep_category_distribution(
    spark: SparkSession, source: Source, count: int = NUM_LEADERBOARD_REPS
) -> DataFrame:
    """Count how many of the top `count` reps fall in each performance band."""
    return _count_reps_by_band(
        _get_top_reps(rep_revenue(open_star_schema(spark, source)), count)
    )


def build_rep_panels(leaderboard: DataFrame) -> dict[str, DataFrame]:
    """Build the bar, scatter and pie chart tables from the `rep_effectiveness_dashboard` output."""
    bar_chart_reps = leaderboard.filter("in_bar_charts")
    return {
        "rep_revenue_bars": bar_chart_reps.select(
            "position", "rep_name", "total_revenue"
        ),
        "rep_coverage_bars": bar_chart_reps.select(
            "position", "rep_name", "unique_doctors_covered"
        ),
        "rep_return_scatter": leaderboard.select(
            "position", "rep_name", "total_revenue", "marketing_roi"
        ),
        "rep_band_pie": _count_reps_by_band(leaderboard),
    }


def territory_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per (territory name, region) cell, with missing revenue filled with 0."""
    populated_cells = materialize(
        aggregate_territory_totals(open_star_schema(spark, source))
        .dropna(subset=["territory_name", "region"])
        .groupBy("territory_name", "region")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # `populated_cells` has at most one row per territory, which bounds both axes of the grid.
    regions = populated_cells.agg(sort_array(collect_set("region"))).scalar()
    grid_rows = (
        populated_cells.groupBy("territory_name")
        .agg(map_from_entries(collect_list(struct("region", "revenue"))).alias("cells"))
        .withColumn("row_no", row_number().over(Window.orderBy("territory_name")))
        .withColumn("regions", regions)
    )
    return grid_rows.select(
        "*", posexplode("regions").alias("offset", "region")
    ).select(
        "territory_name",
        "region",
        "row_no",
        (col("offset") + 1).alias("column_no"),
        coalesce_zero(try_element_at("cells", "region"))
        .cast("double")
        .alias("revenue"),
    )


def pivot_heatmap(cells: DataFrame) -> DataFrame:
    """Pivot `territory_heatmap` to one row per territory name and one column per region.

    Column names are case-insensitive in Spark and most file formats, so a region whose name
    collides with an existing column is suffixed with its column number: 'Lakeside', 'lakeside_9'.
    """
    regions = sorted(cells.select("column_no", "region").distinct().collect())
    column_names = {"territory_name": "territory_name"}
    for column_no, column_name in regions:
        while not column_name or column_name.lower() in column_names:
            column_name = f"{column_name}_{column_no}"
        column_names[column_name.lower()] = column_name
    pivoted = cells.groupBy("territory_name").pivot(
        "column_no", [column_no for column_no, _ in regions]
    )
    return pivoted.sum("revenue").toDF(*column_names.values())


def territory_region_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the heatmap in wide format for spreadsheet export."""
    return pivot_heatmap(territory_heatmap(spark, source))


def regional_trend_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return labelled quarterly revenue, spend and ROI per region, numbered in plotting order."""
    quarterly_totals = group_by_region_and_quarter(open_star_schema(spark, source)).agg(
        sum_cents("revenue").alias("quarterly_revenue"),
        sum_cents("marketing_spend").alias("quarterly_marketing"),
    )
    plot_order_window = Window.orderBy(*ascending("year", "quarter", "region"))
    series = quarterly_totals.select(
        row_number().over(plot_order_window).alias("position"),
        format_quarter("year", "quarter").alias("period"),
        "region",
        "quarterly_revenue",
        "quarterly_marketing",
        safe_divide("quarterly_revenue", "quarterly_marketing").alias("roi"),
    )
    return cast_to_double(series, "quarterly_revenue", "quarterly_marketing")


def build_dashboard_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Build all dashboard tables, keyed by table name."""
    star = open_star_schema(spark, source)
    leaderboard = materialize(rep_effectiveness_dashboard(spark, star))
    heatmap = territory_heatmap(spark, star)
    return {
        "rep_leaderboard": leaderboard,
        **build_rep_panels(leaderboard),
        "territory_heatmap": heatmap,
        "territory_heatmap_wide": pivot_heatmap(heatmap),
        "regional_trend_series": regional_trend_series(spark, star),
    }


def _get_top_reps(rep_totals: DataFrame, count: int) -> DataFrame:
    ranked_reps = with_rank_and_band(materialize(rep_totals))
    return top_n_per_group(ranked_reps, descending("total_revenue", "rep_key"), count)


def _count_reps_by_band(reps: DataFrame) -> DataFrame:
    return reps.groupBy("performance_category").agg(F.count("*").alias("rep_count"))
