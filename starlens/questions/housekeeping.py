"""Operational queries for monitoring warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starlens.operators.rows import union_all
from starlens.schema import SALES, TABLES
from starlens.sources.feeds import read_feed
from starlens.sources.warehouse import Source, open_star_schema


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each warehouse table."""
    star = open_star_schema(spark, source)
    return union_all(
        star[spec].selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            "count(*) = 0 AS is_empty",
        )
        for spec in TABLES
    )


def sales_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the stored high watermark and the number of lines above it per pending delivery."""
    high_watermark = lit(open_star_schema(spark, snapshot).high_water_mark).cast(
        "bigint"
    )
    return (
        read_feed(spark, snapshot, SALES)
        .withColumn("mark", high_watermark)
        .groupBy("delivery_no", "mark")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(sale_id > mark) AS above_mark"),
        )
    )
