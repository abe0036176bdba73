"""Audits for rows the insert-only load silently drops and issues that key constraints miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from starlens.operators.keys import join_dimensions, prefilter_by_keys
from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import union_all
from starlens.quality.conforming import conform_to_schema
from starlens.schema import DOCTORS, PRODUCTS, REPS, SALES, TERRITORIES
from starlens.sources.feeds import read_feed
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

MEMBER_NAME_COLUMNS = {
    REPS: "rep_name",
    DOCTORS: "doctor_name",
    PRODUCTS: "product_name",
    TERRITORIES: "territory_name",
}


def skipped_sales_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the delivered sales that the high watermark would skip, with their revenue impact.

    A skipped row is harmless if `unchanged`. If it is `late` or `corrected`, `revenue_gap` is the
    delivered revenue minus the stored revenue.
    """
    star = open_star_schema(spark, snapshot)
    watermark = star.high_water_mark
    skipped_df = read_feed(spark, snapshot, SALES).filter(
        f"sale_id IS NULL OR sale_id <= {watermark}"
    )
    attributes_struct = f"struct({', '.join(SALES.attributes)})"
    candidates_df = prefilter_by_keys(star.sales, skipped_df, "sale_id", watermark)
    stored_lookup = MaterializedLookup(
        candidates_df.selectExpr("sale_id", f"{attributes_struct} AS stored")
    )
    classified_df = stored_lookup.join_to(
        conform_to_schema(skipped_df, SALES), ["sale_id"], "line_id", "left"
    ).selectExpr(
        "*",
        f"""CASE WHEN coalesce(sale_id, 0) <= 0 THEN 'no_id'
                 WHEN misfit THEN 'misfit'
                 WHEN stored IS NULL THEN 'late'
                 WHEN stored = {attributes_struct} THEN 'unchanged'
                 ELSE 'corrected' END AS reason""",
    )
    revenue_gap = (
        "CAST(coalesce(revenue, 0) - coalesce(stored.revenue, 0) AS decimal(13,2))"
    )
    return classified_df.selectExpr(
        "line_id",
        "delivery_no",
        "sale_id",
        f"bigint({watermark}) AS mark",
        "reason",
        f"CASE WHEN reason IN ('late', 'corrected') THEN {revenue_gap} END AS revenue_gap",
    )


def ignored_dimension_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the delivered updates to existing doctors that an insert-only load discards."""
    stored_df = open_star_schema(spark, snapshot).doctors.selectExpr(
        "doctor_key", "struct(*) AS stored"
    )
    comparison_structs = ", ".join(
        f"struct('{name}' AS column_name, nullif(stored.{name}, '') AS stored_value, "
        f"nullif({name}, '') AS delivered_value)"
        for name in DOCTORS.attributes
    )
    return (
        join_dimensions(read_feed(spark, snapshot, DOCTORS), [stored_df], "line_id")
        .selectExpr(
            "line_id",
            "delivery_no",
            "doctor_key",
            f"inline(array({comparison_structs}))",
        )
        .filter("stored_value IS DISTINCT FROM delivered_value")
        .select(
            "line_id",
            "column_name",
            "delivery_no",
            "doctor_key",
            "stored_value",
            "delivered_value",
        )
    )


def double_entered_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales that duplicate an earlier sale in every column except the ID.

    Sales are first counted by a hash of their attributes. The few that share a hash are then
    compared in full, so a hash collision costs time but never affects the result.
    """
    sales = open_star_schema(spark, source).sales.withColumn(
        "fingerprint", xxhash64(*SALES.attributes)
    )
    duplicate_hashes = MaterializedLookup(
        sales.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates_df = materialize(
        duplicate_hashes.join_to(sales, ["fingerprint"], "sale_id")
    )
    entries_df = candidates_df.withColumn("entry", struct(*SALES.attributes))
    duplicate_groups = entries_df.groupBy("entry").agg(
        F.min("sale_id").alias("original_sale_id"), count("*").alias("copies")
    )
    return (
        MaterializedLookup(duplicate_groups)
        .join_to(entries_df, ["entry"], "sale_id")
        .filter("sale_id <> original_sale_id")
        .select("sale_id", "original_sale_id", "copies", "revenue")
    )


def members_without_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reps, doctors, products and territories that no sale references."""
    star = open_star_schema(spark, source)
    members = union_all(
        star[spec].selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS member_key",
            f"{name_col} AS member_name",
        )
        for spec, name_col in MEMBER_NAME_COLUMNS.items()
    )
    key_cols = [col(spec.key).alias(spec.name) for spec in MEMBER_NAME_COLUMNS]
    referenced_keys = star.sales.unpivot(
        [], key_cols, "table_name", "member_key"
    ).distinct()
    return members.join(referenced_keys, ["table_name", "member_key"], "left_anti")
