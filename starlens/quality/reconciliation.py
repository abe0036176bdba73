"""Reconcile each report's revenue total against the sales fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starlens.functions.measures import sum_cents
from starlens.operators.keys import join_dimensions
from starlens.schema import (
    DATES,
    DIMENSIONS,
    DOCTORS,
    PRODUCTS,
    REPS,
    TERRITORIES,
    TableSpec,
)
from starlens.sources.warehouse import Source, open_star_schema

# The dimensions that a sale must match to be included in each report. A dropped sale is
# attributed to the first one it fails to match.
REQUIRED_DIMENSIONS = {
    "rep_performance": (REPS,),
    "doctor_insights": (DOCTORS,),
    "product_performance": (PRODUCTS,),
    "territory_analysis": (DATES, TERRITORIES),
    "quarterly_trends": (DATES, TERRITORIES),
    "modeling_extract": (DATES, TERRITORIES, PRODUCTS, REPS),
}


def report_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each report's sales by outcome: counted, or dropped for a null or unknown key.

    Sales are scanned once and pre-aggregated to the few combinations of key failures, from which
    every report's outcomes are derived. Each report's rows add up to the whole sales table.
    """
    star = open_star_schema(spark, source)
    dimension_keys = [
        star[spec].selectExpr(spec.key, f"true AS in_{spec.name}")
        for spec in DIMENSIONS
    ]
    key_failures = (
        expr(
            f"""CASE WHEN {spec.key} IS NULL THEN 'null_key'
                        WHEN in_{spec.name} IS NULL THEN 'unknown_key' END AS {spec.name}"""
        )
        for spec in DIMENSIONS
    )
    outcome_structs = ", ".join(
        _report_outcome_sql(*report) for report in REQUIRED_DIMENSIONS.items()
    )
    return (
        join_dimensions(star.sales, dimension_keys, "sale_id", "left")
        .groupBy(*key_failures)
        .agg(count("*").alias("sales"), sum_cents("revenue").alias("revenue"))
        .selectExpr(f"inline(array({outcome_structs}))", "sales", "revenue")
        .groupBy("report_name", "outcome", "key_column")
        .agg(
            expr("sum(sales) AS sale_count"),
            expr("CAST(coalesce(sum(revenue), 0) AS decimal(22,2)) AS total_revenue"),
        )
    )


def _report_outcome_sql(report_name: str, dimensions: Sequence[TableSpec]) -> str:
    outcome = f"coalesce({', '.join(spec.name for spec in dimensions)}, 'counted')"
    when_clauses = " ".join(
        f"WHEN {spec.name} IS NOT NULL THEN '{spec.key}'" for spec in dimensions
    )
    key_column = f"CASE {when_clauses} ELSE 'none' END"
    return f"struct('{report_name}' AS report_name, {outcome} AS outcome, {key_column} AS key_column)"
