"""Seasonality and time-series queries. Date parts are derived from the non-null `date` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    lag,
    month,
    quarter,
    trunc,
    year,
)

from starlens.functions.measures import (
    cast_to_double,
    growth_percent,
    money_total,
    sum_cents,
)
from starlens.functions.text import month_name, format_quarter
from starlens.sources.warehouse import Source, StarSchema, open_star_schema

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
COMMISSION_PERIOD_DAYS = 15


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count and revenue per day, with date part columns for drill-down."""
    daily_totals = _aggregate_daily_sales(open_star_schema(spark, source)).withColumns(
        {part: expr(f"{part}(date)") for part in ("day", "month", "quarter", "year")}
    )
    return cast_to_double(daily_totals, "revenue")


def weekday_pattern(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count and revenue by day of the week (Monday is 0)."""
    weekday = F.weekday("date")
    return (
        _aggregate_daily_sales(open_star_schema(spark, source))
        .groupBy(weekday.alias("day_of_week"), (weekday >= 5).alias("is_weekend"))
        .agg(F.sum("sale_count").alias("sale_count"), money_total("revenue"))
    )


def monthly_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and the number of days with sales by month of the year."""
    return (
        _aggregate_daily_sales(open_star_schema(spark, source))
        .groupBy(month("date").alias("month"), month_name("date").alias("month_name"))
        .agg(count("*").alias("selling_days"), money_total("revenue"))
    )


def quarter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per quarter, labelled like '2024-Q3'."""
    period = format_quarter(year("date"), quarter("date")).alias("period")
    return (
        _aggregate_daily_sales(open_star_schema(spark, source))
        .groupBy(period)
        .agg(money_total("revenue"))
    )


def commission_periods(
    spark: SparkSession, source: Source, days: int = COMMISSION_PERIOD_DAYS
) -> DataFrame:
    """Return revenue per `days`-day period across the date dimension, including empty periods."""
    star = open_star_schema(spark, source)
    periods = star.dates.selectExpr(
        "min(date) AS first_day",
        f"sequence(0, datediff(max(date), min(date)), {days:d}) AS steps",
    ).selectExpr("first_day", "explode(steps) AS step")
    elapsed_days = datediff("date", star.dates.agg(F.min("date")).scalar())
    period_revenue = (
        _aggregate_daily_sales(star)
        .withColumn("step", elapsed_days - elapsed_days % days)
        .groupBy("step")
        .agg(money_total("revenue"))
    )
    return periods.join(period_revenue, "step", "left").selectExpr(
        "first_day + step AS period_start",
        "coalesce(total_revenue, 0) AS total_revenue",
    )


def strong_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months whose revenue exceeds the monthly mean for their year."""
    star = open_star_schema(spark, source)
    return spark.sql(
        """
        WITH months AS (
            SELECT trunc(date, 'month') AS month_start, sum(revenue) AS revenue
            FROM {days} GROUP BY ALL
        ), compared AS (
            SELECT *, sum(revenue) OVER same_year AS yearly, count(revenue) OVER same_year AS n
            FROM months WINDOW same_year AS (PARTITION BY year(month_start))
        )
        SELECT month_start, double(revenue) AS total_revenue, double(yearly) / n AS mean_of_year
        FROM compared WHERE revenue * n > yearly
        """,
        days=_aggregate_daily_sales(star),
    )


def category_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category, pivoted to one column per quarter of the year."""
    star = open_star_schema(spark, source)
    return (
        star.dated_sales()
        .join(star.products.filter("category IS NOT NULL"), "product_key")
        .withColumn("quarter", quarter("date"))
        .groupBy("category")
        .pivot("quarter", [1, 2, 3, 4])
        .agg(money_total("revenue"))
        .toDF("category", "q1", "q2", "q3", "q4")
    )


def delivery_load_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold per territory, pivoted by weekday, with missing values filled with 0."""
    return (
        open_star_schema(spark, source)
        .dated_sales()
        .filter("territory_key IS NOT NULL")
        .withColumn("weekday", F.weekday("date"))
        .groupBy("territory_key")
        .pivot("weekday", list(range(len(WEEKDAYS))))
        .sum("quantity_sold")
        .toDF("territory_key", *WEEKDAYS)
        .fillna(0)
    )


def product_month_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly units per product, with lag columns for its two previous months with sales."""
    product_window = Window.partitionBy("product_key").orderBy("month_start")
    return (
        open_star_schema(spark, source)
        .dated_sales()
        .filter("product_key IS NOT NULL")
        .groupBy("product_key", trunc("date", "month").alias("month_start"))
        .agg(F.sum("quantity_sold").alias("units"))
        .withColumns(
            {f"units_lag{n}": lag("units", n).over(product_window) for n in (1, 2)}
        )
    )


def category_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly revenue per category and percent growth on the prior quarter with sales."""
    star = open_star_schema(spark, source)
    category_window = Window.partitionBy("category").orderBy("quarter_start")
    growth = (
        star.dated_sales()
        .join(star.products, "product_key")
        .groupBy("category", trunc("date", "quarter").alias("quarter_start"))
        .agg(sum_cents("revenue").alias("revenue"))
        .withColumn(
            "growth_rate",
            growth_percent("revenue", lag("revenue").over(category_window)),
        )
    )
    return cast_to_double(growth, "revenue")


def _aggregate_daily_sales(star: StarSchema) -> DataFrame:
    by_day = star.dated_sales().groupBy("date")
    return by_day.agg(
        count("*").alias("sale_count"), sum_cents("revenue").alias("revenue")
    )
