"""Revenue trend reports. `region` is the territory's region."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, trunc

from starlens.functions.measures import (
    cast_to_double,
    growth_percent,
    money_total,
    coalesce_zero,
    safe_divide,
    sum_cents,
)
from starlens.operators.rows import ascending
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, StarSchema, open_star_schema


def group_by_region_and_quarter(star: StarSchema) -> GroupedData:
    """Inner join sales to dates and territories, then group by year, quarter and region."""
    return (
        star.sales.join(star.dates, "date_key")
        .join(star.territories, "territory_key")
        .groupBy("year", "quarter", "region")
    )


def quarterly_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each region's quarterly revenue, growth and marketing efficiency.

    Growth is relative to the region's previous quarter with sales; gaps are not filled.
    """
    quarterly_df = group_by_region_and_quarter(open_star_schema(spark, source)).agg(
        sum_cents("revenue").alias("quarterly_revenue"),
        F.sum("quantity_sold").alias("quarterly_units"),
        count_distinct("rep_key").alias("active_reps"),
        sum_cents("marketing_spend").alias("quarterly_marketing"),
    )
    region_window = Window.partitionBy("region").orderBy(*ascending("year", "quarter"))
    trends_df = quarterly_df.withColumn(
        "prev_quarter_revenue", lag("quarterly_revenue").over(region_window)
    ).withColumns(
        {
            "qoq_growth_rate": growth_percent(
                "quarterly_revenue", "prev_quarter_revenue"
            ),
            "marketing_efficiency": safe_divide(
                "quarterly_revenue", "quarterly_marketing"
            ),
        }
    )
    return cast_to_double(
        trends_df, "quarterly_revenue", "quarterly_marketing", "prev_quarter_revenue"
    )


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each region's QoQ change in order revenue by volume, price and product range.

    Returns are excluded. For a product sold in both quarters, the volume effect is the change in
    units at the previous price, and the price effect is the change in price on the current units.
    Any other product counts as gained or lost. The four effects sum to the change, to the cent.
    Between the company's first and last quarter with orders, a region's quarter with no orders
    counts as 0, so a drop to zero and the subsequent recovery each produce a row.
    """
    star = open_star_schema(spark, source)
    group_cols = ["region", "quarter_start"]
    product_totals_df = materialize(
        star.dated_sales()
        .filter("quantity_sold > 0 AND revenue IS NOT NULL")
        .join(star.territories, "territory_key")
        .groupBy("region", "product_key", trunc("date", "quarter").alias("sold_in"))
        .agg(
            F.sum("quantity_sold").alias("units"), sum_cents("revenue").alias("amount")
        )
    )
    # Emit each total twice: as its own quarter's current value and as the next quarter's baseline.
    comparison_df = (
        product_totals_df.selectExpr(
            "*",
            "stack(2, 'now', sold_in, 'old', add_months(sold_in, 3)) AS (side, quarter_start)",
        )
        .groupBy(*group_cols, "product_key")
        .agg(
            *(
                expr(
                    f"max(if(side = '{period}', {measure}, NULL)) AS {period}_{measure}"
                )
                for period in ("old", "now")
                for measure in ("units", "amount")
            )
        )
        .withColumn(
            "at_old_price", expr("(old_amount * 100 * now_units DIV old_units) * 0.01")
        )
    )
    first_quarter, last_quarter = (
        product_totals_df.agg(agg_fn("sold_in")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        comparison_df.filter(
            (col("quarter_start") > first_quarter)
            & (col("quarter_start") <= last_quarter)
        )
        .groupBy(*group_cols)
        .agg(
            money_total(coalesce_zero("old_amount"), "previous_revenue"),
            money_total(coalesce_zero("now_amount"), "revenue"),
            money_total(
                coalesce_zero(expr("at_old_price - old_amount")), "volume_effect"
            ),
            money_total(
                coalesce_zero(expr("now_amount - at_old_price")), "price_effect"
            ),
            money_total(
                expr("if(old_amount IS NULL, now_amount, 0)"), "gained_products"
            ),
            money_total(
                expr("if(now_amount IS NULL, -old_amount, 0)"), "lost_products"
            ),
        )
    )


def prescriber_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quarterly retention for cohorts of doctors, grouped by quarter of first purchase.

    Every cohort extends to the last quarter in which any doctor made a purchase. Quarters in which
    a cohort had no active doctors are reported as 0.
    """
    first_quarter = F.min("quarter_start").over(Window.partitionBy("doctor_key"))
    cohort_activity_df = materialize(
        open_star_schema(spark, source)
        .dated_sales()
        .filter("doctor_key IS NOT NULL")
        .groupBy("doctor_key", trunc("date", "quarter").alias("quarter_start"))
        .agg(sum_cents("revenue").alias("revenue"))
        .withColumn("cohort", first_quarter)
        .groupBy("cohort", "quarter_start")
        .agg(count("*").alias("doctors"), money_total("revenue"))
    )
    quarter_spine_df = (
        cohort_activity_df.filter("quarter_start = cohort")
        .withColumn("last", cohort_activity_df.agg(F.max("quarter_start")).scalar())
        .selectExpr(
            "cohort",
            "doctors AS won",
            "posexplode(sequence(cohort, last, INTERVAL 3 MONTHS)) AS (quarters_on, quarter_start)",
        )
    )
    return quarter_spine_df.join(
        cohort_activity_df, ["cohort", "quarter_start"], "left"
    ).select(
        "cohort",
        "quarters_on",
        coalesce_zero("doctors").alias("active_doctors"),
        "total_revenue",
        safe_divide(coalesce_zero("doctors"), "won").alias("retention"),
    )
