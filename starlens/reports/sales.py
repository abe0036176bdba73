"""Sale-level reports: derived revenue and revenue distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, trunc, when

from starlens.functions.measures import money_total
from starlens.operators.ranking import (
    build_counts_near_percentiles,
    percentile,
    is_at_or_above_percentile,
)
from starlens.sources.warehouse import Source, open_star_schema

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Bounds the rank error of an approximate quartile to 1/10,000 of the group size.
QUARTILE_ACCURACY = 10_000


def compute_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `revenue` from quantity, list price and discount, dropping sales of unknown products.

    The multiplication is exact and the result is rounded to cents once, half away from zero.
    """
    revenue_sql = "quantity_sold * unit_price * (100 - discount_percent) * 0.01"
    return (
        sales.join(products.select("product_key", "unit_price"), "product_key")
        .withColumn("revenue", expr(f"CAST({revenue_sql} AS decimal(22,2))"))
        .drop("unit_price")
    )


def derive_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each sale's revenue at the current list price, ignoring the billed amount."""
    star = open_star_schema(spark, source)
    return compute_revenue(star.sales, star.products).select(
        "sale_id", "product_key", "quantity_sold", "discount_percent", "revenue"
    )


def sale_value_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact sale revenue quartiles per category, plus top-quartile count and revenue."""
    star = open_star_schema(spark, source)
    sales = star.sales.filter("revenue IS NOT NULL").join(star.products, "product_key")
    is_top_quartile = is_at_or_above_percentile(QUARTILES["p75"])
    return (
        build_counts_near_percentiles(
            sales, "revenue", ["category"], list(QUARTILES.values())
        )
        .groupBy("category")
        .agg(
            F.sum("ties").alias("sale_count"),
            *(percentile("revenue", p).alias(name) for name, p in QUARTILES.items()),
            F.sum(when(is_top_quartile, col("ties"))).alias("top_sale_count"),
            money_total(when(is_top_quartile, col("amount")), "top_revenue"),
        )
    )


def approx_sale_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate sale revenue quartiles per region and quarter in a single pass.

    Only mergeable quantile sketches are shuffled. Each estimate is an actual value from its group.
    """
    star = open_star_schema(spark, source)
    estimates = percentile_approx(
        col("revenue").cast("double"), list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        star.dated_sales()
        .filter("revenue IS NOT NULL")
        .join(star.territories, "territory_key")
        .groupBy("region", trunc("date", "quarter").alias("quarter_start"))
        .agg(count("*").alias("sale_count"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUARTILES)})
        .drop("estimates")
    )
