"""Match product returns to their original orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from starlens.operators.lookups import MaterializedLookup
from starlens.operators.sequences import HOT_KEY_ROW_THRESHOLD, with_previous_row
from starlens.sources.storage import spill
from starlens.sources.warehouse import Source, open_star_schema

DOCTOR_PRODUCT_KEYS = ["doctor_key", "product_key"]


def return_matching(
    spark: SparkSession, source: Source, busy_above: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Match each return to the latest preceding order for the same doctor and product, if any.

    `over_returned` flags orders with more units returned than ordered. Returns with a null date,
    doctor or product stay unmatched. Only doctor-product pairs with a return are sorted, and hot
    keys (pairs with more than `busy_above` sales) are split across tasks to mitigate skew.
    """
    star = open_star_schema(spark, source)
    sales = star.sales.join(star.dates, "date_key", "left").selectExpr(
        "sale_id", *DOCTOR_PRODUCT_KEYS, "date", "bigint(quantity_sold) AS units"
    )
    is_matchable = expr(
        " AND ".join(
            f"{column} IS NOT NULL" for column in (*DOCTOR_PRODUCT_KEYS, "date")
        )
    )
    returns = sales.filter("units < 0")
    return_keys = MaterializedLookup(
        returns.filter(is_matchable).select(*DOCTOR_PRODUCT_KEYS).distinct()
    )
    transactions = return_keys.join_to(
        sales.filter(is_matchable).filter("units <> 0"), DOCTOR_PRODUCT_KEYS, "sale_id"
    )
    keyed_transactions = spill(transactions).withColumn(
        "pair", struct(*DOCTOR_PRODUCT_KEYS)
    )
    with_previous_order = with_previous_row(
        keyed_transactions,
        "pair",
        "date",
        "sale_id",
        ["units"],
        busy_above,
        "units > 0",
    )
    return_matches = spill(
        with_previous_order.filter("units < 0")
        .unionByName(returns.filter(~is_matchable), allowMissingColumns=True)
        .selectExpr(
            "sale_id",
            *DOCTOR_PRODUCT_KEYS,
            "-units AS returned_units",
            "previous.sale_id AS order_sale_id",
            "previous.units AS order_units",
            "datediff(date, previous.date) AS days_since_order",
        )
    )
    order_flags = return_matches.groupBy("order_sale_id").agg(
        expr("sum(returned_units) > max(order_units) AS over_returned")
    )
    flagged_returns = MaterializedLookup(order_flags).join_to(
        return_matches, ["order_sale_id"], "sale_id", "left"
    )
    return flagged_returns.select(*return_matches.columns, "over_returned")
