"""Row-level data quality checks on pending deliveries, run before anything is loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import union_all
from starlens.quality.conforming import infer_types, misfit_fields
from starlens.quality.constraints import (
    FOREIGN_KEY_COLUMNS,
    unpivot_foreign_keys,
    find_key_violations,
    find_missing_values,
    find_unknown_keys,
)
from starlens.schema import DIMENSIONS, SALES, TABLES, TableSpec
from starlens.session import map_concurrently, create_local_df
from starlens.sources.csv_files import read_csv
from starlens.sources.feeds import (
    delivery_file_path,
    delivery_folder,
    list_deliveries,
    read_feed,
)
from starlens.sources.warehouse import open_star_schema


def check_primary_key(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the primary keys that are null or duplicated within a delivered file."""
    return _check_all_feeds(
        spark,
        snapshot,
        lambda feed_df, spec: find_key_violations(feed_df, spec.key, ["delivery_no"]),
    )


def check_not_null(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the delivered rows that are missing a required value."""

    def check_feed(feed_df: DataFrame, spec: TableSpec) -> DataFrame:
        return find_missing_values(feed_df, spec.required).select(
            "line_id", "column_name", "delivery_no"
        )

    return _check_all_feeds(spark, snapshot, check_feed)


def conform_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every delivered value that cannot be cast to its column's type, with the reason."""
    return _check_all_feeds(spark, snapshot, misfit_fields).select(
        "feed_name", "line_id", "column_name", "delivery_no", "raw_value", "reason"
    )


def check_foreign_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return one row per delivered sale and foreign key that has no match in the warehouse.

    `arrives_in` is the first delivery containing the missing dimension member, or null if none does.
    """
    feed_df = read_feed(spark, snapshot, SALES)
    first_deliveries = (
        union_all(
            read_feed(spark, snapshot, spec).selectExpr(
                f"'{spec.key}' AS column_name",
                f"{spec.key} AS key_value",
                "delivery_no",
            )
            for spec in DIMENSIONS
        )
        .groupBy(*FOREIGN_KEY_COLUMNS)
        .agg(F.min("delivery_no").alias("arrives_in"))
    )
    unknown_keys = find_unknown_keys(feed_df, open_star_schema(spark, snapshot)).join(
        first_deliveries, FOREIGN_KEY_COLUMNS, "left"
    )
    references_df = unpivot_foreign_keys(feed_df, "line_id", "delivery_no", "sale_id")
    violations_df = MaterializedLookup(unknown_keys).join_to(
        references_df, FOREIGN_KEY_COLUMNS, "line_id"
    )
    return violations_df.select(
        "line_id", "column_name", "delivery_no", "sale_id", "key_value", "arrives_in"
    )


def infer_delivered_types(spark: SparkSession, inbox: str) -> DataFrame:
    """Read an inbox's files without a schema and infer each field's type per delivery."""
    if not list_deliveries(spark, inbox):
        empty_df = create_local_df(spark, [], "delivery_no int, field string")
        return infer_types(empty_df, ["delivery_no"]).selectExpr("'' AS feed_name", "*")

    def infer_feed_types(spec: TableSpec) -> DataFrame:
        feed_df = read_csv(
            spark, delivery_file_path(delivery_folder(inbox, "*"), spec), basePath=inbox
        )
        return infer_types(feed_df, ["delivery_no"]).selectExpr(
            f"'{spec.feed}' AS feed_name", "*"
        )

    return union_all(map_concurrently(spark, infer_feed_types, TABLES))


def _check_all_feeds(
    spark: SparkSession,
    snapshot: str,
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    return union_all(
        check(read_feed(spark, snapshot, spec), spec).selectExpr(
            f"'{spec.feed}' AS feed_name", "*"
        )
        for spec in TABLES
    )
