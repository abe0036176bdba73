"""Ad hoc queries for product managers. Window functions run on product or category aggregates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starlens.functions.measures import (
    cast_to_double,
    money_total,
    coalesce_zero,
    safe_divide,
    sum_cents,
)
from starlens.functions.text import ordered_string_agg, name_or_unknown, format_quarter
from starlens.operators.rows import descending, top_n_per_group
from starlens.reports.doctors import YEAR_END_CLOSE, days_since
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

NUM_BEST_SELLERS = 3


def product_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold for every product, with nulls filled in: unsold products show 0."""
    star = open_star_schema(spark, source)
    units = star.sales.groupBy("product_key").agg(F.sum("quantity_sold").alias("units"))
    return star.products.join(units, "product_key", "left").select(
        "product_key",
        name_or_unknown("product_name").alias("product_name"),
        coalesce_zero("units").alias("total_units"),
    )


def latest_product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's latest sale date and highest sale ID.

    The sale with the highest ID may have an earlier date or no date.
    """
    star = open_star_schema(spark, source)
    return (
        star.sales.join(star.dates, "date_key", "left")
        .filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(
            F.max("date").alias("last_date"),
            F.max("sale_id").alias("last_entered_sale_id"),
        )
    )


def idle_listings(
    spark: SparkSession, source: Source, as_of: datetime.date | None = YEAR_END_CLOSE
) -> DataFrame:
    """Return the days since the last sale for each product and territory pair with sales."""
    return (
        open_star_schema(spark, source)
        .dated_sales()
        .dropna(subset=["product_key", "territory_key"])
        .groupBy("product_key", "territory_key")
        .agg(F.min(days_since("date", as_of)).alias("days_idle"))
    )


def product_active_quarters(spark: SparkSession, source: Source) -> DataFrame:
    """Count the quarters with sales per product, to distinguish recurring from one-off demand."""
    star = open_star_schema(spark, source)
    quarters = star.dates.select(
        "date_key", format_quarter("year", "quarter").alias("period")
    )
    return (
        star.sales.filter("product_key IS NOT NULL")
        .join(quarters, "date_key")
        .groupBy("product_key")
        .agg(count_distinct("period").alias("quarters_active"))
    )


def category_marketing_return(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue over marketing spend per category, as a ratio of sums, not a mean of ratios."""
    by_category = _aggregate_product_totals(open_star_schema(spark, source)).groupBy(
        "category"
    )
    return by_category.agg(
        safe_divide(F.sum("revenue"), F.sum("marketing_spend")).alias("roi")
    )


def patent_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's revenue share by patent status, to show exposure to patent expiry."""
    category_total = F.sum("total_revenue").over(Window.partitionBy("category"))
    shares = (
        _aggregate_product_totals(open_star_schema(spark, source))
        .groupBy("category", "patent_status")
        .agg(F.sum("revenue").alias("total_revenue"))
        .withColumn("revenue_share", safe_divide("total_revenue", category_total))
    )
    return cast_to_double(shares, "total_revenue")


def category_best_sellers(
    spark: SparkSession, source: Source, count: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return the concatenated names and combined revenue of each category's top products."""
    products_with_revenue = _aggregate_product_totals(
        open_star_schema(spark, source)
    ).filter("revenue IS NOT NULL")
    return (
        top_n_per_group(
            products_with_revenue,
            descending("revenue", "product_key"),
            count,
            ["category"],
        )
        .groupBy("category")
        .agg(
            ordered_string_agg(name_or_unknown("product_name"), "position").alias(
                "best_sellers"
            ),
            money_total("revenue"),
        )
    )


def _aggregate_product_totals(star: StarSchema) -> DataFrame:
    totals = star.sales.groupBy("product_key").agg(
        sum_cents("revenue").alias("revenue"),
        sum_cents("marketing_spend").alias("marketing_spend"),
    )
    return star.products.join(totals, "product_key")
