"""Rule-based findings: underperforming territories, marketing ROI gaps, low-penetration products.

All window functions run over territory, region or product aggregates, never over raw sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count_distinct,
    format_string,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from starlens.functions.measures import (
    cast_to_double,
    decimal_literal,
    excess_over_mean,
    coalesce_zero,
    safe_divide,
    sum_cents,
)
from starlens.functions.text import ordered_string_agg, name_or_unknown
from starlens.operators.rollups import aggregate_by_dimensions
from starlens.operators.rows import ascending, descending, top_n_per_group, union_all
from starlens.reports.territories import aggregate_territory_totals
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

# Thresholds for the three business rules.
HIGH_POTENTIAL = "High"
UNDERPERFORMING_TERRITORY_RATIO = 0.7
MAX_LISTED_TERRITORIES = 3
REALLOCATED_SPEND_SHARE = 0.2
LOW_PENETRATION_THRESHOLD = 50
MAX_LISTED_PRODUCTS = 5

# Finding categories, in report order.
TERRITORY_FINDING = "Territory Optimization"
MARKETING_FINDING = "Marketing ROI"
PRODUCT_FINDING = "Product Growth"
FINDINGS = (TERRITORY_FINDING, MARKETING_FINDING, PRODUCT_FINDING)

TERRITORY_COLUMNS = ["territory_name", "region"]
PRODUCT_COLUMNS = ["product_name", "category"]


def find_underperforming_territories(
    territory_totals: DataFrame,
    potential: str = HIGH_POTENTIAL,
    share: float = UNDERPERFORMING_TERRITORY_RATIO,
) -> DataFrame:
    """Return territories of the given market potential with revenue below `share` of their mean.

    Expects the output of `aggregate_territory_totals`.
    """
    peer_window = Window.partitionBy()
    return (
        territory_totals.filter(col("market_potential") == potential)
        .groupBy(*TERRITORY_COLUMNS)
        .agg(F.sum("revenue").alias("total_revenue"))
        .withColumns(
            {
                "peer_total": F.sum("total_revenue").over(peer_window),
                "peer_count": F.count("total_revenue").over(peer_window),
            }
        )
        .filter(
            excess_over_mean("total_revenue", "peer_total", "peer_count", share) < 0
        )
        .select(
            *TERRITORY_COLUMNS,
            "total_revenue",
            safe_divide("peer_total", "peer_count").alias("avg_revenue_by_potential"),
        )
    )


def rank_regions_by_roi(territory_totals: DataFrame) -> DataFrame:
    """Rank regions by marketing ROI in descending order, nulls first.

    Expects the output of `aggregate_territory_totals`.
    """
    return (
        territory_totals.groupBy("region")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("marketing_spend").alias("total_marketing"),
        )
        .withColumn("roi", safe_divide("total_revenue", "total_marketing"))
        .withColumn(
            "position", row_number().over(Window.orderBy(*descending("roi", "region")))
        )
    )


def compute_spend_reallocation(
    ranked_regions: DataFrame, share: float = REALLOCATED_SPEND_SHARE
) -> DataFrame:
    """Reallocate `share` of the lowest-ranked region's spend to the highest-ranked region.

    Expects the output of `rank_regions_by_roi`.
    """
    region_struct = struct(
        "region", "roi", coalesce_zero("total_marketing").alias("spend")
    )
    best_and_worst = ranked_regions.agg(
        min_by(region_struct, "position").alias("best"),
        max_by(region_struct, "position").alias("worst"),
        F.count("*").alias("regions"),
    ).filter("regions > 0")
    moved_spend = coalesce_zero(
        when(col("regions") > 1, col("worst.spend") * decimal_literal(share))
    )
    return best_and_worst.withColumn("moved", moved_spend).selectExpr(
        "best.region AS best_roi_region",
        "worst.region AS worst_roi_region",
        "best.roi AS best_roi",
        "worst.roi AS worst_roi",
        "CAST(moved AS double) AS moved_spend",
        "CAST(best.spend + moved AS double) AS best_new_spend",
        "CAST(worst.spend - moved AS double) AS worst_new_spend",
    )


def underperforming_territories(
    spark: SparkSession,
    source: Source,
    potential: str = HIGH_POTENTIAL,
    share: float = UNDERPERFORMING_TERRITORY_RATIO,
) -> DataFrame:
    """Return territories with revenue strictly below `share` of their peer group's mean.

    Defaults to high-potential territories and a 70% threshold.
    """
    underperformers = find_underperforming_territories(
        aggregate_territory_totals(open_star_schema(spark, source)), potential, share
    )
    return cast_to_double(underperformers, "total_revenue")


def region_marketing_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Rank regions by revenue per unit of marketing spend."""
    ranked_regions = rank_regions_by_roi(
        aggregate_territory_totals(open_star_schema(spark, source))
    )
    return cast_to_double(ranked_regions, "total_revenue", "total_marketing")


def marketing_reallocation(
    spark: SparkSession, source: Source, share: float = REALLOCATED_SPEND_SHARE
) -> DataFrame:
    """Return the best and worst regions by marketing ROI and their budgets after reallocation."""
    return compute_spend_reallocation(
        rank_regions_by_roi(
            aggregate_territory_totals(open_star_schema(spark, source))
        ),
        share,
    )


def low_penetration_products(
    spark: SparkSession,
    source: Source,
    fewer_than: int = LOW_PENETRATION_THRESHOLD,
    count: int = MAX_LISTED_PRODUCTS,
) -> DataFrame:
    """Return the top `count` products by revenue with a prescriber count below `fewer_than`."""
    star = open_star_schema(spark, source)
    low_penetration = aggregate_by_dimensions(
        star.sales,
        [star.products.select("product_key", *PRODUCT_COLUMNS)],
        count_distinct("doctor_key").alias("prescriber_count"),
        sum_cents("revenue").alias("total_revenue"),
    ).filter(col("prescriber_count") < fewer_than)
    return top_n_per_group(
        low_penetration, descending("total_revenue", *PRODUCT_COLUMNS), count
    ).select(
        "position",
        *PRODUCT_COLUMNS,
        "prescriber_count",
        col("total_revenue").cast("double"),
    )


def insights_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the numbered business findings, each with its subjects and a recommendation.

    The territory and marketing findings are omitted when they have no subjects.
    """
    star = open_star_schema(spark, source)
    territory_totals = materialize(aggregate_territory_totals(star))
    findings = union_all(
        [
            _build_territory_finding(
                find_underperforming_territories(territory_totals)
            ),
            _build_marketing_finding(
                compute_spend_reallocation(rank_regions_by_roi(territory_totals))
            ),
            _build_product_finding(low_penetration_products(spark, star)),
        ]
    )
    report_order = Window.orderBy(array_position(lit(list(FINDINGS)), col("category")))
    return findings.select(row_number().over(report_order).alias("insight_no"), "*")


def render_report(findings: DataFrame) -> str:
    """Render the output of `insights_report` (at most three rows) as plain text."""
    sections = [
        f"{row.insight_no}. {row.category}\n   {row.finding}\n   Next step: {row.recommendation}"
        for row in findings.orderBy("insight_no").take(len(FINDINGS))
    ]
    return "\n\n".join(["Sales findings", *sections]) + "\n"


def _build_territory_finding(underperformers: DataFrame) -> DataFrame:
    with_count = underperformers.withColumn(
        "weak_count", F.count("*").over(Window.partitionBy())
    )
    bottom_territories = top_n_per_group(
        with_count,
        ascending("total_revenue", *TERRITORY_COLUMNS),
        MAX_LISTED_TERRITORIES,
    )
    summary = bottom_territories.groupBy(col("weak_count").alias("subject_count")).agg(
        _collect_subjects("territory_name")
    )
    return _format_finding(
        summary,
        TERRITORY_FINDING,
        concat(
            lit(
                f"High-potential territories under {UNDERPERFORMING_TERRITORY_RATIO:.0%} "
            ),
            format_string("of their peers' mean revenue: %s.", "subject_count"),
        ),
        format_string("Move top reps to the weakest of them: %s.", "subjects"),
    )


def _build_marketing_finding(reallocation: DataFrame) -> DataFrame:
    best_region = name_or_unknown("best_roi_region")
    worst_region = name_or_unknown("worst_roi_region")
    summary = reallocation.withColumns(
        {
            "subject_count": lit(2),
            "subjects": concat_ws(", ", best_region, worst_region),
        }
    )
    return _format_finding(
        summary,
        MARKETING_FINDING,
        format_string(
            "Marketing pays back most in %s and least in %s.", best_region, worst_region
        ),
        concat(
            lit(f"Move {REALLOCATED_SPEND_SHARE:.0%} "),
            format_string(
                "of the marketing spend of %s to %s.", worst_region, best_region
            ),
        ),
    )


def _build_product_finding(products: DataFrame) -> DataFrame:
    summary = products.agg(
        F.count("*").alias("subject_count"), _collect_subjects("product_name")
    )
    has_products = col("subject_count") > 0
    threshold_text = f"fewer than {LOW_PENETRATION_THRESHOLD} prescribers"
    return _format_finding(
        summary,
        PRODUCT_FINDING,
        when(
            has_products,
            format_string(
                f"The top earners among products with {threshold_text}: %s.", "subjects"
            ),
        ).otherwise(f"No product that sells has {threshold_text}."),
        when(
            has_products, format_string("Widen the prescriber base of %s.", "subjects")
        ).otherwise("Keep widening the prescriber base across the catalogue."),
    )


def _collect_subjects(column: str) -> Column:
    return ordered_string_agg(name_or_unknown(column), "position").alias("subjects")


def _format_finding(
    summary: DataFrame, category: str, finding: Column, recommendation: Column
) -> DataFrame:
    return summary.select(
        lit(category).alias("category"),
        col("subject_count").cast("bigint"),
        "subjects",
        finding.alias("finding"),
        recommendation.alias("recommendation"),
    )
