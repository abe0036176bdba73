"""Sales rep performance reports.

The rep dimension grows with the business, so it is never shuffled into a single partition: sales
are aggregated by key before the dimension join, and ranks and bands come from `operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lag, trunc

from starlens.functions.measures import (
    cast_to_double,
    excess_over_mean,
    growth_percent,
    mean,
    safe_divide,
    sum_cents,
)
from starlens.operators.ranking import (
    quartile_band,
    descending_rank,
    build_cumulative_counts,
)
from starlens.operators.rows import join_null_safe
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

# Performance bands, from highest to lowest.
TOP_PERFORMER = "Top Performer"
PERFORMANCE_BANDS = (TOP_PERFORMER, "Average Performer", "Underperformer")

UNDERPERFORMANCE_RATIO = 0.7


def aggregate_rep_totals(star: StarSchema) -> DataFrame:
    """Aggregate volume, reach and marketing ROI per rep with sales. Monetary totals stay exact."""
    totals = star.sales.groupBy("rep_key").agg(
        count("*").alias("total_transactions"),
        count_distinct("doctor_key").alias("unique_doctors_covered"),
        sum_cents("revenue").alias("total_revenue"),
        mean("revenue").alias("avg_transaction_value"),
        F.sum("quantity_sold").alias("total_units_sold"),
        sum_cents("marketing_spend").alias("total_marketing_spend"),
        safe_divide(sum_cents("revenue"), sum_cents("marketing_spend")).alias(
            "marketing_roi"
        ),
    )
    reps = star.reps.select(
        "rep_key", "rep_name", "region", "team", "performance_tier", "experience_years"
    )
    return reps.join(totals, "rep_key")


def rep_revenue(star: StarSchema) -> DataFrame:
    """Return the region, team and exact revenue of each rep with sales.

    Cheaper than `aggregate_rep_totals`.
    """
    totals = star.sales.groupBy("rep_key").agg(
        sum_cents("revenue").alias("total_revenue")
    )
    return star.reps.select("rep_key", "region", "team").join(totals, "rep_key")


def with_rank_and_band(
    totals: DataFrame,
    partition_by: Sequence[str] = (),
    low: float = 0.25,
    high: float = 0.75,
) -> DataFrame:
    """Add `revenue_rank` and `performance_category` based on `total_revenue` within each group.

    A null total ranks first because nulls sort highest, but is assigned the lowest band.
    """
    revenue_ranks = build_cumulative_counts(
        totals, "total_revenue", partition_by
    ).select(
        *partition_by,
        "total_revenue",
        descending_rank().alias("revenue_rank"),
        quartile_band(PERFORMANCE_BANDS, low, high).alias("performance_category"),
    )
    return join_null_safe(totals, revenue_ranks, [*partition_by, "total_revenue"])


def rep_standings(star: StarSchema) -> DataFrame:
    """Return only the transaction count, revenue, revenue rank and band of `rep_performance`."""
    totals = aggregate_rep_totals(star).select(
        "rep_key", "total_transactions", "total_revenue"
    )
    return cast_to_double(with_rank_and_band(materialize(totals)), "total_revenue")


def score_reps(totals: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Add revenue rank, ROI rank and performance band to the output of `aggregate_rep_totals`.

    The plan is lazy and reads `totals` three times.
    """
    roi_ranks = build_cumulative_counts(totals, "marketing_roi").select(
        "marketing_roi", descending_rank().alias("roi_rank")
    )
    scored = join_null_safe(
        with_rank_and_band(totals, (), low, high), roi_ranks, ["marketing_roi"]
    )
    return cast_to_double(
        scored.select(
            *totals.columns, "revenue_rank", "roi_rank", "performance_category"
        ),
        "total_revenue",
        "total_marketing_spend",
    )


def rep_performance(
    spark: SparkSession, source: Source, low: float = 0.25, high: float = 0.75
) -> DataFrame:
    """Return volume, reach, marketing ROI, ranks and performance band for each rep with sales.

    Reps at or above the `high` revenue percentile are top performers; those below the `low`
    percentile are underperformers. The sales table is scanned once.
    """
    return score_reps(
        materialize(aggregate_rep_totals(open_star_schema(spark, source))), low, high
    )


def rep_quarterly_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Rank and band reps per quarter, comparing each with their previous quarter with sales."""
    star = open_star_schema(spark, source)
    totals = materialize(
        star.dated_sales()
        .filter("revenue IS NOT NULL")
        .groupBy("rep_key", trunc("date", "quarter").alias("quarter_start"))
        .agg(sum_cents("revenue").alias("total_revenue"))
        .join(star.reps, "rep_key", "left_semi")
    )
    rep_window = Window.partitionBy("rep_key").orderBy("quarter_start")
    quarterly_bands = with_rank_and_band(totals, ["quarter_start"]).withColumns(
        {
            "prev_category": lag("performance_category").over(rep_window),
            "growth_rate": growth_percent(
                "total_revenue", lag("total_revenue").over(rep_window)
            ),
        }
    )
    return cast_to_double(quarterly_bands, "total_revenue")


def rep_peer_gap(
    spark: SparkSession, source: Source, share: float = UNDERPERFORMANCE_RATIO
) -> DataFrame:
    """Compare each rep's revenue with the mean for their region and team, including the rep.

    A rep is `lagging` when their revenue is strictly below `share` of that mean.
    """
    totals = materialize(
        rep_revenue(open_star_schema(spark, source)).filter("total_revenue IS NOT NULL")
    )
    peer_totals = totals.groupBy("region", "team").agg(
        count("*").alias("peer_count"), F.sum("total_revenue").alias("peer_total")
    )
    peer_comparison = join_null_safe(totals, peer_totals, ["region", "team"]).select(
        *totals.columns,
        "peer_count",
        safe_divide("peer_total", "peer_count").alias("peer_average"),
        safe_divide(expr("total_revenue * peer_count"), "peer_total").alias(
            "peer_ratio"
        ),
        (
            excess_over_mean("total_revenue", "peer_total", "peer_count", share) < 0
        ).alias("lagging"),
    )
    return cast_to_double(peer_comparison, "total_revenue")


def rep_sales_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact revenue for every rep, with or without sales, as a downstream extract."""
    star = open_star_schema(spark, source)
    totals = star.sales.groupBy("rep_key").agg(
        count("*").alias("sale_count"), sum_cents("revenue").alias("total_revenue")
    )
    reps = star.reps.select("rep_key", "rep_name", "hire_date")
    return reps.join(totals, "rep_key", "left").fillna({"sale_count": 0})
