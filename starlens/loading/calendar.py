"""Build the date dimension."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import day, month, quarter, weekday, year

from starlens.functions.text import month_name
from starlens.sources.warehouse import Source, open_star_schema

CALENDAR_END_DATE = datetime.date(2030, 12, 31)


def build_calendar(
    spark: SparkSession, start: datetime.date | None, end: datetime.date
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive, keyed from 1. Monday is weekday 0.

    The result is empty if `start` is None or later than `end`.
    """
    day_count = 0 if start is None else max((end - start).days + 1, 0)
    days = spark.range(day_count).selectExpr(
        "id + 1 AS date_key", f"date_add(DATE '{start or end}', int(id)) AS date"
    )
    return days.withColumns(
        {
            "day": day("date"),
            "month": month("date"),
            "quarter": quarter("date"),
            "year": year("date"),
            "day_of_week": weekday("date"),
            "month_name": month_name("date"),
            "is_weekend": weekday("date") >= 5,
        }
    )


def calendar_dimension(
    spark: SparkSession, source: Source, end: datetime.date = CALENDAR_END_DATE
) -> DataFrame:
    """Build a calendar covering all possible sale dates, from the first product launch to `end`."""
    first_launch = (
        open_star_schema(spark, source)
        .products.selectExpr("min(launch_date)")
        .first()[0]
    )
    return build_calendar(spark, first_launch, end)
