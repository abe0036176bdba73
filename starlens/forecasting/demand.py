"""Baseline demand forecast per product and territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, max_by, months_between, trunc

from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

SMOOTHING_WEIGHT = 0.3


def smoothed_product_demand(
    spark: SparkSession, source: Source, alpha: float = SMOOTHING_WEIGHT
) -> DataFrame:
    """Forecast next month's units using simple exponential smoothing, excluding returns.

    The level is initialised to a series' first month and updated with smoothing factor `alpha`
    through the latest month across all series. The recurrence is computed in closed form as a
    weighted sum. Months without sales contribute zero, so no gap filling or iteration is needed.
    """
    series_keys = ["product_key", "territory_key"]
    monthly_df = materialize(
        open_star_schema(spark, source)
        .dated_sales()
        .dropna(subset=series_keys)
        .filter("quantity_sold > 0")
        .groupBy(*series_keys, trunc("date", "month").alias("month_start"))
        .agg(F.sum("quantity_sold").alias("units"))
    )
    with_age_df = monthly_df.withColumn(
        "latest", monthly_df.agg(F.max("month_start")).scalar()
    ).withColumn("age", months_between("latest", "month_start").cast("int"))
    decayed_units = col("units") * F.pow(1 - alpha, "age")
    # The first month initialises the level with weight 1, not `alpha`, so add the other 1 - alpha.
    level = alpha * F.sum(decayed_units) + (1 - alpha) * max_by(decayed_units, "age")
    return with_age_df.groupBy(*series_keys).agg(
        (F.max("age") + 1).alias("month_count"),
        F.sum("units").alias("total_units"),
        add_months(F.max("latest"), 1).alias("forecast_month"),
        level.alias("forecast_units"),
    )
