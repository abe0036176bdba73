"""Ad hoc queries on pricing, discounts and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    sqrt,
    trunc,
    try_divide,
    when,
)

from starlens.functions.measures import mean, money_total
from starlens.operators.rows import union_all
from starlens.reports.sales import compute_revenue
from starlens.sources.storage import materialize
from starlens.sources.warehouse import Source, open_star_schema

BULK_UNITS_THRESHOLD = 100

# Ledger accounts in posting order, mapped to the SQL expression for the amount posted per sale.
LEDGER_ACCOUNTS = {
    "billed": "greatest(revenue, 0)",
    "refunded": "least(revenue, 0)",
    "marketing": "-coalesce(marketing_spend, 0)",
}


def sale_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales with `revenue` and `marketing_spend` replaced by their difference."""
    sales = open_star_schema(spark, source).sales
    contribution = col("revenue") - col("marketing_spend")
    return sales.withColumn("contribution", contribution).drop(
        "revenue", "marketing_spend"
    )


def loss_making_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid orders whose marketing spend exceeds their revenue."""
    sales = open_star_schema(spark, source).sales
    return sales.filter(
        "quantity_sold > 0 AND revenue > 0 AND revenue < marketing_spend"
    )


def complete_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales with no null keys or measures, for tools that cannot handle nulls."""
    return open_star_schema(spark, source).sales.dropna()


def sales_by_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sale count and revenue for returns, free goods, bulk orders and regular orders."""
    sale_type = (
        when(expr("quantity_sold < 0 OR revenue < 0"), "return")
        .when(col("revenue") == 0, "free goods")
        .when(col("quantity_sold") >= BULK_UNITS_THRESHOLD, "bulk")
        .otherwise("regular")
    )
    by_sale_type = open_star_schema(spark, source).sales.groupBy(
        sale_type.alias("kind")
    )
    return by_sale_type.agg(count("*").alias("sale_count"), money_total("revenue"))


def realised_unit_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale's unit price rounded to cents and its discount floored to a whole percent."""
    return open_star_schema(spark, source).sales.select(
        "sale_id",
        "product_key",
        F.round(try_divide("revenue", "quantity_sold"), 2).alias("realised_price"),
        floor("discount_percent").cast("int").alias("discount_step"),
    )


def list_price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and root mean square billing gap per product.

    The gap is billed revenue minus revenue at the current list price less the agreed discount.
    """
    star = open_star_schema(spark, source)
    gap = col("billed") - col("revenue")
    return (
        compute_revenue(
            star.sales.withColumnRenamed("revenue", "billed"), star.products
        )
        .filter(gap.isNotNull())
        .groupBy("product_key")
        .agg(
            F.sum(gap).cast("double").alias("total_gap"),
            sqrt(avg(F.pow(gap, 2))).alias("typical_gap"),
        )
    )


def average_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unweighted mean discount and order size by category and patent status."""
    star = open_star_schema(spark, source)
    return (
        star.sales.join(star.products, "product_key")
        .groupBy("category", "patent_status")
        .agg(
            mean("discount_percent").alias("avg_discount"),
            mean("quantity_sold").alias("avg_quantity"),
        )
    )


def monthly_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly billings, refunds and marketing spend as signed ledger lines for accounting.

    Undated sales are grouped under a null month, so the ledger reconciles with total sales.
    """
    star = open_star_schema(spark, source)
    monthly_totals = materialize(
        star.sales.join(star.dates, "date_key", "left")
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            *(
                expr(f"sum({amount_sql}) AS {account}")
                for account, amount_sql in LEDGER_ACCOUNTS.items()
            )
        )
    )
    return union_all(
        monthly_totals.selectExpr(
            "month_start",
            f"{line_no} AS line_no",
            f"'{account}' AS account",
            f"double({account}) AS amount",
        )
        for line_no, account in enumerate(LEDGER_ACCOUNTS, start=1)
    )
