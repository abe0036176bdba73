"""Recommended actions: rep reallocation, prescriber targeting and revenue impact estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, format_string, lit, percentile

from starlens.functions.measures import coalesce_zero, sum_cents
from starlens.functions.text import name_or_unknown
from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import (
    descending,
    join_null_safe,
    top_n_per_group,
    union_all,
)
from starlens.reports import insights
from starlens.reports.insights import PRODUCT_COLUMNS, TERRITORY_COLUMNS
from starlens.reports.reps import TOP_PERFORMER, rep_revenue, with_rank_and_band
from starlens.reports.territories import aggregate_territory_totals
from starlens.session import map_concurrently, run_concurrently
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

CANDIDATES_PER_TERRITORY = 3

# Planning assumptions for the impact estimates. They are not derived from the sales data.
GAP_CLOSURE_RATE = 0.5
SPEND_ELASTICITY = 0.25


def rep_reallocation_candidates(
    spark: SparkSession, source: Source, count: int = CANDIDATES_PER_TERRITORY
) -> DataFrame:
    """Return up to `count` top performers from the same region for each underperforming territory.

    Candidates are ranked by revenue. `sales_there` counts their existing sales in the territory.
    """
    star = open_star_schema(spark, source)
    reps, underperforming = map_concurrently(
        spark,
        materialize,
        [
            rep_revenue(star),
            insights.find_underperforming_territories(aggregate_territory_totals(star)),
        ],
    )
    top_performers = with_rank_and_band(reps).filter(
        col("performance_category") == TOP_PERFORMER
    )
    top_by_region = top_n_per_group(
        top_performers, descending("total_revenue", "rep_key"), count, ["region"]
    )
    candidates = MaterializedLookup(
        underperforming.select(*TERRITORY_COLUMNS).join(top_by_region, "region")
    ).hinted

    high_potential = star.territories.filter(
        col("market_potential") == insights.HIGH_POTENTIAL
    )
    sale_counts = (
        star.sales.join(candidates, "rep_key", "left_semi")
        .join(high_potential, "territory_key")
        .groupBy(*TERRITORY_COLUMNS, "rep_key")
        .agg(F.count("*").alias("sales"))
    )
    return join_null_safe(
        candidates, sale_counts, [*TERRITORY_COLUMNS, "rep_key"], "left"
    ).select(
        *TERRITORY_COLUMNS,
        "position",
        "rep_key",
        col("total_revenue").cast("double").alias("rep_revenue"),
        coalesce_zero("sales").alias("sales_there"),
    )


def prescriber_expansion_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Return enough target doctors to double each low-penetration product's prescriber count.

    A target shares a specialty with a current prescriber but has never bought the product.
    Targets are ranked by their total revenue across all products, highest first.
    """
    star = open_star_schema(spark, source)
    buyers = materialize(
        _aggregate_buyer_revenue(star, insights.low_penetration_products(spark, star))
    )
    doctors = star.doctors.select("doctor_key", "specialty")
    product_specialties = (
        buyers.join(doctors, "doctor_key")
        .select("product_no", *PRODUCT_COLUMNS, "prescriber_count", "specialty")
        .distinct()
    )
    spending = star.sales.groupBy("doctor_key").agg(sum_cents("revenue").alias("spent"))
    doctors_with_spend = doctors.join(spending, "doctor_key", "left").withColumn(
        "spent", coalesce_zero("spent")
    )

    # Each product has fewer than 50 existing buyers to exclude and needs fewer than 50 targets, so
    # it is safe to prune to the top 100 doctors per specialty before the join.
    sort_order = descending("spent", "doctor_key")
    top_doctors = top_n_per_group(
        doctors_with_spend,
        sort_order,
        2 * insights.LOW_PENETRATION_THRESHOLD,
        ["specialty"],
    ).drop("position")
    prospects = product_specialties.join(top_doctors, "specialty").join(
        buyers.select("product_no", "doctor_key"),
        ["product_no", "doctor_key"],
        "left_anti",
    )
    return (
        top_n_per_group(
            prospects, sort_order, insights.LOW_PENETRATION_THRESHOLD, ["product_no"]
        )
        .filter("position <= prescriber_count")
        .selectExpr(
            *PRODUCT_COLUMNS,
            "position",
            "doctor_key",
            "specialty",
            "double(spent) AS doctor_revenue",
        )
    )


def insight_impact_estimates(
    spark: SparkSession,
    source: Source,
    gap_closure_rate: float = GAP_CLOSURE_RATE,
    elasticity: float = SPEND_ELASTICITY,
) -> DataFrame:
    """Estimate the revenue that acting on each finding would have added over the sales history.

    Returns one row per finding and subject, with a conservative `estimated_gain`, a
    `best_case_gain` and an annualized estimate. These are scenarios for ranking the actions, not
    measured effects. The `basis` column states each assumption:

    * Reallocating reps closes `gap_closure_rate` of a territory's gap to its peer mean (best case:
      the whole gap).
    * Reallocated spend earns `elasticity` times each region's average ROI (best case: the full
      average).
    * Each new prescriber generates the product's median revenue per prescriber (best case: the
      75th percentile).

    A gain is null when the underlying revenue or ROI is null.
    """
    star = open_star_schema(spark, source)
    territory_totals, buyers = run_concurrently(
        spark,
        lambda: materialize(aggregate_territory_totals(star)),
        lambda: _aggregate_buyer_revenue(
            star, insights.low_penetration_products(spark, star)
        ),
    )
    estimates = union_all(
        [
            _estimate_rep_reallocation_gains(territory_totals, gap_closure_rate),
            _estimate_spend_reallocation_gain(territory_totals, elasticity),
            _estimate_new_prescriber_gains(buyers),
        ]
    )
    history_days = (
        star.dated_sales().agg(expr("datediff(max(date), min(date)) + 1")).scalar()
    )
    annualized_gain = col("estimated_gain") * 365.25 / history_days
    return estimates.withColumn("estimated_gain_per_year", annualized_gain)


def _aggregate_buyer_revenue(star: StarSchema, products: DataFrame) -> DataFrame:
    """Sum revenue per doctor for each `low_penetration_products` row, keyed by `product_no`."""
    numbered_products = products.withColumnRenamed("position", "product_no")
    product_lookup = join_null_safe(
        star.products.select("product_key", *PRODUCT_COLUMNS),
        numbered_products,
        PRODUCT_COLUMNS,
    )
    return (
        star.sales.join(MaterializedLookup(product_lookup).hinted, "product_key")
        .groupBy(*numbered_products.columns, "doctor_key")
        .agg(sum_cents("revenue").alias("revenue"))
    )


def _estimate_rep_reallocation_gains(
    territory_totals: DataFrame, gap_closure_rate: float
) -> DataFrame:
    revenue_gap = expr("greatest(avg_revenue_by_potential - total_revenue, 0)")
    return _format_estimate(
        insights.find_underperforming_territories(territory_totals),
        insights.TERRITORY_FINDING,
        format_string("%s (%s)", *map(name_or_unknown, TERRITORY_COLUMNS)),
        revenue_gap * gap_closure_rate,
        revenue_gap,
        f"top reps close {gap_closure_rate:.0%} of the gap to the mean high-potential territory",
    )


def _estimate_spend_reallocation_gain(
    territory_totals: DataFrame, elasticity: float
) -> DataFrame:
    region_roi = insights.rank_regions_by_roi(territory_totals)
    region_revenue = region_roi.selectExpr(
        "region AS worst_roi_region", "total_revenue"
    )
    reallocation = join_null_safe(
        insights.compute_spend_reallocation(region_roi),
        region_revenue,
        ["worst_roi_region"],
    )
    gain_at_average_roi = expr("moved_spend * (best_roi - worst_roi)")
    return _format_estimate(
        reallocation,
        insights.MARKETING_FINDING,
        concat_ws(
            " to ", *map(name_or_unknown, ["worst_roi_region", "best_roi_region"])
        ),
        gain_at_average_roi * elasticity,
        gain_at_average_roi,
        f"the moved spend earns {elasticity:.0%} of each region's average return",
    )


def _estimate_new_prescriber_gains(buyers: DataFrame) -> DataFrame:
    # Each product has fewer than 50 buyers, so the built-in exact percentile is safe here.
    buyer_revenue = expr("if(doctor_key IS NULL, NULL, double(revenue))")
    product_percentiles = buyers.groupBy(
        *PRODUCT_COLUMNS, "prescriber_count", "total_revenue"
    ).agg(
        percentile(buyer_revenue, 0.5).alias("typical"),
        percentile(buyer_revenue, 0.75).alias("keen"),
    )
    return _format_estimate(
        product_percentiles,
        insights.PRODUCT_FINDING,
        format_string("%s (%s)", *map(name_or_unknown, PRODUCT_COLUMNS)),
        expr("prescriber_count * if(typical < 0, 0, typical)"),
        expr("prescriber_count * if(keen < 0, 0, keen)"),
        "the prescribers double, and each new one buys as much as today's median one",
    )


def _format_estimate(
    df: DataFrame,
    finding: str,
    subject: Column,
    gain: Column,
    best_case_gain: Column,
    basis: str,
) -> DataFrame:
    return df.select(
        lit(finding).alias("finding"),
        subject.alias("subject"),
        col("total_revenue").cast("double").alias("current_revenue"),
        gain.alias("estimated_gain"),
        best_case_gain.alias("best_case_gain"),
        lit(basis).alias("basis"),
    )
