"""Product performance, launch uptake and prescriber concentration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from starlens.functions.measures import (
    cast_to_double,
    decimal_literal,
    mean,
    money_total,
    coalesce_zero,
    safe_divide,
    sum_cents,
)
from starlens.operators.lookups import MaterializedLookup
from starlens.operators.ranking import (
    is_at_or_above_percentile,
    build_cumulative_counts,
)
from starlens.operators.rollups import aggregate_by_dimensions
from starlens.operators.rows import descending, top_n_per_group
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

NUM_TOP_PRESCRIBERS = 10
HEAVY_PRESCRIBER_SHARE = 0.02
LAUNCH_PERIOD_DAYS = 60


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales per product, with its revenue share and rank within its category.

    Products with the same category, name, price and patent status are grouped together.
    """
    star = open_star_schema(spark, source)
    group_columns = ["category", "product_name", "unit_price", "patent_status"]
    totals = aggregate_by_dimensions(
        star.sales,
        [star.products.select("product_key", *group_columns)],
        sum_cents("revenue").alias("total_revenue"),
        F.sum("quantity_sold").alias("total_units_sold"),
        mean("discount_percent").alias("avg_discount"),
        count_distinct("doctor_key").alias("unique_prescribers"),
    )
    category_window = Window.partitionBy("category")
    rank = F.rank().over(category_window.orderBy(*descending("total_revenue")))
    ranked = totals.withColumns(
        {
            "category_revenue_share": safe_divide(
                "total_revenue", F.sum("total_revenue").over(category_window)
            ),
            "rank_in_category": rank.cast("bigint"),
        }
    )
    return cast_to_double(ranked, "total_revenue")


def top_prescribers_per_product(
    spark: SparkSession, source: Source, count: int = NUM_TOP_PRESCRIBERS
) -> DataFrame:
    """Return each product's top `count` prescribers by revenue and their share of its revenue."""
    sales = open_star_schema(spark, source).sales.dropna(
        subset=["product_key", "doctor_key", "revenue"]
    )
    prescriber_totals = sales.groupBy("product_key", "doctor_key").agg(
        F.count("*").alias("sale_count"), sum_cents("revenue").alias("total_revenue")
    )
    product_totals = sales.groupBy("product_key").agg(
        sum_cents("revenue").alias("product_revenue")
    )
    top_prescribers = top_n_per_group(
        prescriber_totals,
        descending("total_revenue", "doctor_key"),
        count,
        ["product_key"],
    )
    return top_prescribers.join(product_totals, "product_key").select(
        "product_key",
        "position",
        "doctor_key",
        "sale_count",
        col("total_revenue").cast("double"),
        safe_divide("total_revenue", "product_revenue").alias("product_share"),
    )


def heavy_prescribers(
    spark: SparkSession, source: Source, share: float = HEAVY_PRESCRIBER_SHARE
) -> DataFrame:
    """Return the doctors who account for at least `share` of a product's sale count.

    Map-side aggregation makes counting product-doctor pairs cheap, so `approx_sales` is exact
    despite its name.
    """
    sales = open_star_schema(spark, source).sales.dropna(
        subset=["product_key", "doctor_key"]
    )
    prescriber_counts = sales.groupBy("product_key", "doctor_key").agg(
        F.count("*").alias("approx_sales")
    )
    product_counts = sales.groupBy("product_key").agg(
        F.count("*").alias("product_sales")
    )
    return (
        MaterializedLookup(product_counts)
        .join_to(prescriber_counts, ["product_key"], "doctor_key")
        .filter(col("approx_sales") >= col("product_sales") * decimal_literal(share))
        .select("product_key", "doctor_key", "product_sales", "approx_sales")
    )


def product_launch_uptake(
    spark: SparkSession, source: Source, period_days: int = LAUNCH_PERIOD_DAYS
) -> DataFrame:
    """Return sales and new prescribers per period since each product's launch.

    Only products launched within the date dimension's range are included. Periods run from the
    launch date to the end of that range, including periods with no sales.
    """
    star = open_star_schema(spark, source)
    min_date, max_date = (
        star.dates.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    products = star.products.select(
        "product_key", "launch_date", max_date.alias("last_day")
    )
    launched_in_range = col("launch_date").between(min_date, col("last_day"))
    launches = MaterializedLookup(products.filter(launched_in_range)).hinted

    def build_period_sql(date_column: str) -> str:
        return (
            f"CAST(datediff({date_column}, launch_date) DIV {period_days:d} + 1 AS int)"
        )

    period_keys = ["product_key", "period_no"]
    periods = launches.selectExpr(
        "product_key",
        "launch_date",
        f"explode(sequence(1, {build_period_sql('last_day')})) AS period_no",
    )
    sales = (
        star.dated_sales()
        .join(launches, "product_key")
        .filter("date >= launch_date")
        .withColumn("period_no", expr(build_period_sql("date")))
    )
    period_totals = sales.groupBy(*period_keys).agg(
        F.count("*").alias("sale_count"), sum_cents("revenue").alias("revenue")
    )
    new_prescribers = (
        sales.filter("doctor_key IS NOT NULL")
        .groupBy("product_key", "doctor_key")
        .agg(F.min("period_no").alias("period_no"))
        .groupBy(*period_keys)
        .agg(F.count("*").alias("won"))
    )
    cumulative_window = Window.partitionBy("product_key").orderBy("period_no")
    return (
        periods.join(period_totals, period_keys, "left")
        .join(new_prescribers, period_keys, "left")
        .select(
            *period_keys,
            expr(
                f"date_add(launch_date, (period_no - 1) * {period_days:d}) AS period_start"
            ),
            coalesce_zero("sale_count").alias("sale_count"),
            coalesce_zero("revenue").cast("double").alias("total_revenue"),
            coalesce_zero("won").alias("new_prescribers"),
            F.sum(coalesce_zero("won"))
            .over(cumulative_window)
            .alias("prescribers_so_far"),
        )
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each category's revenue concentration across doctors with positive revenue.

    `gini` is 0 when all doctors have equal revenue and approaches 1 when one accounts for all of
    it. `top_decile_share` is the revenue share of doctors at or above the 90th percentile.
    """
    star = open_star_schema(spark, source)
    doctor_revenue = materialize(
        star.sales.filter("doctor_key IS NOT NULL")
        .join(star.products, "product_key")
        .groupBy("category", "doctor_key")
        .agg(sum_cents("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    amount = expr("revenue * ties")
    # Weight each doctor by the number of doctors with lower revenue minus the number with higher
    # revenue. This gives the sum of all pairwise differences without a self-join.
    gini_weight = expr("below - (total - below - ties)")
    return (
        build_cumulative_counts(doctor_revenue, "revenue", ["category"])
        .groupBy("category")
        .agg(
            F.sum("ties").alias("doctors"),
            money_total(amount),
            (
                safe_divide(F.sum(amount * gini_weight), F.sum(amount)) / F.sum("ties")
            ).alias("gini"),
            safe_divide(
                F.sum(when(is_at_or_above_percentile(0.9), amount)), F.sum(amount)
            ).alias("top_decile_share"),
        )
    )
