"""Approximate distinct counts of doctors and reps.

An exact distinct count shuffles every distinct pair. HyperLogLog shuffles a few kilobytes per
group, regardless of how many sales the group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    trunc,
)

from starlens.operators.rollups import aggregate_by_dimensions
from starlens.sources.storage import new_scratch_path
from starlens.sources.tables import Table, publish_table
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

# 2**14 registers: at most 16 KiB per sketch, with a standard error below 1%.
HLL_LG_CONFIG_K = 14

GRAINS = ("month", "quarter", "year")


def approx_product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct prescribers and reps per product. Repeat sales don't affect estimates."""
    star = open_star_schema(spark, source)
    return aggregate_by_dimensions(
        star.sales,
        [star.products.select("product_key", "product_name", "category")],
        count("*").alias("sale_count"),
        _deterministic_hll_estimate("doctor_key").alias("approx_prescribers"),
        _deterministic_hll_estimate("rep_key").alias("approx_reps"),
    )


def store_monthly_reach(star: StarSchema, location: str) -> Table:
    """Write one mergeable HLL sketch of distinct doctors per region and month."""
    monthly_sketches = (
        star.dated_sales()
        .filter("doctor_key IS NOT NULL")
        .join(star.territories, "territory_key")
        .groupBy("region", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("doctor_key", HLL_LG_CONFIG_K).alias("doctors"),
        )
    )
    return publish_table(monthly_sketches, location)


def roll_up_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct doctors per region by month, quarter and year."""
    return (
        monthly_sketches.withColumn("grain", explode(lit(list(GRAINS))))
        .groupBy("region", "grain", expr("trunc(month_start, grain) AS period_start"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("doctors")).alias("approx_doctors"),
        )
    )


def approx_reach_rollup(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the monthly sketches to `location` (a scratch path by default) and roll them up."""
    location = location or new_scratch_path(spark, "monthly_reach")
    return roll_up_reach(
        store_monthly_reach(open_star_schema(spark, source), location).read()
    )


def _deterministic_hll_estimate(column: str) -> Column:
    # An unmerged sketch's estimate depends on update order. After a union, even with itself, the
    # estimate depends only on the set of values, regardless of how the rows were partitioned.
    sketch = hll_sketch_agg(column, HLL_LG_CONFIG_K)
    return hll_sketch_estimate(hll_union(sketch, sketch))
