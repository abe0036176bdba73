"""Ad hoc queries on doctors as customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, format_string

from starlens.functions.measures import cast_to_double, coalesce_zero, sum_cents
from starlens.functions.text import format_money, name_or_unknown
from starlens.operators.keys import join_dimensions
from starlens.operators.rows import ascending, descending, top_n_per_group
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

NUM_TOP_ACCOUNTS = 20


def top_accounts(
    spark: SparkSession, source: Source, count: int = NUM_TOP_ACCOUNTS
) -> DataFrame:
    """Return the top `count` doctors by revenue."""
    accounts = _aggregate_accounts(open_star_schema(spark, source)).filter(
        "total_revenue IS NOT NULL"
    )
    top_doctors = top_n_per_group(
        accounts, descending("total_revenue", "doctor_key"), count
    )
    return cast_to_double(top_doctors, "total_revenue")


def account_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctors with sales, sorted by city and then descending revenue for visit planning."""
    accounts = cast_to_double(
        _aggregate_accounts(open_star_schema(spark, source)), "total_revenue"
    )
    return accounts.orderBy(
        *ascending("city"), *descending("total_revenue", "doctor_key")
    )


def account_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-line summary per doctor with sales, to paste into the customer record."""
    note = format_string(
        "%s (%s): %s orders worth %s",
        name_or_unknown("doctor_name"),
        name_or_unknown("city"),
        "sale_count",
        format_money(coalesce_zero("total_revenue")),
    )
    return _aggregate_accounts(open_star_schema(spark, source)).select(
        "doctor_key", note.alias("note")
    )


def customer_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's first order date and days from first to last order.

    Both are null for doctors with no dated orders.
    """
    star = open_star_schema(spark, source)
    tenures = (
        star.sales.join(star.dates, "date_key", "left")
        .groupBy("doctor_key")
        .agg(
            F.count("*").alias("sale_count"),
            F.min("date").alias("first_date"),
            datediff(F.max("date"), F.min("date")).alias("tenure_days"),
        )
    )
    doctors = star.doctors.select("doctor_key")
    return doctors.join(tenures, "doctor_key", "left").fillna({"sale_count": 0})


def untapped_doctors(
    spark: SparkSession, source: Source, volume: str = "Heavy"
) -> DataFrame:
    """Return doctors with the given prescription volume who have no sales."""
    star = open_star_schema(spark, source)
    target_doctors = star.doctors.filter(col("prescription_volume") == volume)
    return target_doctors.join(
        star.sales.select("doctor_key").distinct(), "doctor_key", "left_anti"
    )


def hospital_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct doctors, products and reps in each hospital's sales."""
    star = open_star_schema(spark, source)
    return (
        join_dimensions(
            star.sales, [star.doctors.select("doctor_key", "hospital")], "sale_id"
        )
        .groupBy("hospital")
        .agg(
            count_distinct("doctor_key").alias("doctors"),
            count_distinct("product_key").alias("products"),
            count_distinct("rep_key").alias("reps"),
        )
    )


def _aggregate_accounts(star: StarSchema) -> DataFrame:
    totals = star.sales.groupBy("doctor_key").agg(
        F.count("*").alias("sale_count"), sum_cents("revenue").alias("total_revenue")
    )
    return star.doctors.select("doctor_key", "doctor_name", "city").join(
        totals, "doctor_key"
    )
