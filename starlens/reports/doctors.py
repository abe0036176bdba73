"""Reports on prescriber purchasing patterns and recency.

Sales can be heavily skewed toward one account, such as a mail-order pharmacy. To handle this,
sales are aggregated by doctor before the dimension join, and no doctor's sales are sorted in a
single task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    datediff,
    expr,
    struct,
)

from starlens.functions.measures import (
    cast_to_double,
    growth_percent,
    mean,
    safe_divide,
    sum_cents,
)
from starlens.functions.text import ordered_string_agg, format_money
from starlens.operators.ranking import (
    quartile_band,
    descending_rank,
    build_cumulative_counts,
)
from starlens.operators.rows import descending, join_null_safe, top_n_per_group
from starlens.operators.sequences import with_previous_row
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

# The day after the last closed fiscal year. Year-end reports measure recency as of this date so
# that reruns are reproducible.
YEAR_END_CLOSE = datetime.date(2026, 7, 1)

LAPSED_AFTER_DAYS = 180
VALUE_BANDS = ("top", "middle", "bottom")
CALL_SHEET_PRODUCTS = 3


def days_since(date_col: str, as_of: datetime.date | None) -> Column:
    """Return the number of days from `date_col` to `as_of`, or to today if `as_of` is None."""
    return datediff(
        current_date() if as_of is None else expr(f"DATE '{as_of}'"), date_col
    )


def doctor_profiles(
    spark: SparkSession, source: Source, as_of: datetime.date | None = None
) -> DataFrame:
    """Return frequency, breadth, value and recency metrics for every doctor, with or without sales.

    Recency is measured up to `as_of`, today by default. Undated sales count in all other metrics.
    """
    star = open_star_schema(spark, source)
    activity = (
        star.sales.join(star.dates, "date_key", "left")
        .groupBy("doctor_key")
        .agg(
            count("*").alias("prescription_count"),
            count_distinct("product_key").alias("unique_products_prescribed"),
            sum_cents("revenue").cast("double").alias("total_prescription_value"),
            mean("quantity_sold").alias("avg_quantity_per_prescription"),
            count_distinct("rep_key").alias("reps_interacted_with"),
            F.max("date").alias("last_prescription_date"),
        )
    )
    return (
        star.doctors.select(
            "doctor_key", "doctor_name", "specialty", "prescription_volume"
        )
        .join(activity, "doctor_key", "left")
        .fillna(
            0,
            [
                "prescription_count",
                "unique_products_prescribed",
                "reps_interacted_with",
            ],
        )
        .withColumn(
            "days_since_last_prescription", days_since("last_prescription_date", as_of)
        )
    )


def doctor_insights(
    spark: SparkSession, source: Source, as_of: datetime.date | None = YEAR_END_CLOSE
) -> DataFrame:
    """Return `doctor_profiles` with `as_of` defaulting to the fiscal year-end close."""
    return doctor_profiles(spark, source, as_of)


def doctor_value_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Rank doctors with revenue, overall and within their specialty, and assign value bands."""
    star = open_star_schema(spark, source)
    doctor_revenue = (
        star.sales.filter("revenue IS NOT NULL")
        .groupBy("doctor_key")
        .agg(sum_cents("revenue").alias("total_revenue"))
    )
    totals = materialize(
        star.doctors.select("doctor_key", "specialty").join(
            doctor_revenue, "doctor_key"
        )
    )
    overall_ranks = build_cumulative_counts(totals, "total_revenue").select(
        "total_revenue",
        descending_rank().alias("revenue_rank"),
        quartile_band(VALUE_BANDS).alias("value_band"),
    )
    specialty_ranks = build_cumulative_counts(
        totals, "total_revenue", ["specialty"]
    ).select("specialty", "total_revenue", descending_rank().alias("rank_in_specialty"))
    ranked = join_null_safe(totals, overall_ranks, ["total_revenue"])
    ranked = join_null_safe(ranked, specialty_ranks, ["specialty", "total_revenue"])
    return cast_to_double(
        ranked.select(
            *totals.columns, "revenue_rank", "rank_in_specialty", "value_band"
        ),
        "total_revenue",
    )


def lapsed_prescribers(
    spark: SparkSession,
    source: Source,
    as_of: datetime.date | None = YEAR_END_CLOSE,
    after_days: int = LAPSED_AFTER_DAYS,
) -> DataFrame:
    """Return doctors whose latest dated sale is over `after_days` days old, and that sale's rep."""
    star = open_star_schema(spark, source)
    lapsed_doctors = (
        star.dated_sales()
        .groupBy("doctor_key")
        .agg(
            F.max(struct("date", "sale_id", "rep_key", "product_key")).alias("last"),
            count("*").alias("sale_count"),
            sum_cents("revenue").cast("double").alias("total_revenue"),
        )
        .withColumn("days_inactive", days_since("last.date", as_of))
        .filter(col("days_inactive") > after_days)
    )
    return star.doctors.join(lapsed_doctors, "doctor_key").selectExpr(
        "doctor_key",
        "doctor_name",
        "last.date AS last_date",
        "last.rep_key AS last_rep_key",
        "last.product_key AS last_product_key",
        "days_inactive",
        "sale_count",
        "total_revenue",
    )


def doctor_reorder_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dated sale with the days and revenue growth since the doctor's previous sale."""
    sales = (
        open_star_schema(spark, source)
        .dated_sales()
        .filter("doctor_key IS NOT NULL")
        .selectExpr("sale_id", "doctor_key", "date AS sale_date", "revenue")
    )
    return with_previous_row(
        sales, "doctor_key", "sale_date", "sale_id", ["revenue"]
    ).select(
        "sale_id",
        "doctor_key",
        "sale_date",
        col("row_no").alias("sale_no"),
        col("previous.sale_id").alias("prev_sale_id"),
        datediff("sale_date", "previous.sale_date").alias("gap_days"),
        growth_percent("revenue", "previous.revenue").alias("revenue_growth"),
    )


def doctor_call_sheet(
    spark: SparkSession, source: Source, products: int = CALL_SHEET_PRODUCTS
) -> DataFrame:
    """Return each doctor's top products and total revenue, formatted for a rep's next visit."""
    star = open_star_schema(spark, source)
    product_revenue = (
        star.sales.join(star.products, "product_key")
        .dropna(subset=["revenue", "product_name", "doctor_key"])
        .groupBy("doctor_key", "product_name")
        .agg(sum_cents("revenue").alias("revenue"))
    )
    # Each window partition has at most one row per product name, regardless of sales volume.
    doctor_window = Window.partitionBy("doctor_key")
    with_totals = product_revenue.withColumns(
        {
            "product_count": count("*").over(doctor_window),
            "total": F.sum("revenue").over(doctor_window),
        }
    )
    summaries = (
        top_n_per_group(
            with_totals, descending("revenue", "product_name"), products, ["doctor_key"]
        )
        .groupBy("doctor_key")
        .agg(
            F.max("product_count").alias("product_count"),
            ordered_string_agg("product_name", "position").alias("top_products"),
            format_money(F.max("total")).alias("revenue_text"),
        )
    )
    return star.doctors.select("doctor_key", "doctor_name").join(
        summaries, "doctor_key"
    )


def specialty_category_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue share and prescriber penetration per specialty and product category."""
    star = open_star_schema(spark, source)
    category_totals = (
        star.sales.join(star.products, "product_key")
        .groupBy("doctor_key", "category")
        .agg(sum_cents("revenue").alias("revenue"))
        .join(star.doctors, "doctor_key")
        .groupBy("specialty", "category")
        .agg(F.sum("revenue").alias("total_revenue"), count("*").alias("prescribers"))
    )
    doctor_counts = star.doctors.groupBy("specialty").agg(
        count("*").alias("specialty_doctors")
    )
    specialty_total = F.sum("total_revenue").over(Window.partitionBy("specialty"))
    shares = join_null_safe(category_totals, doctor_counts, ["specialty"]).select(
        "specialty",
        "category",
        "total_revenue",
        safe_divide("total_revenue", specialty_total).alias("revenue_share"),
        "prescribers",
        "specialty_doctors",
        safe_divide("prescribers", "specialty_doctors").alias("penetration"),
    )
    return cast_to_double(shares, "total_revenue")
