"""Rebuild SCD Type 2 history for an insert-only dimension from its archived feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_first, expr, lag, lead, struct

from starlens.operators.rows import last_per_key
from starlens.quality.constraints import validate_dimension_rows
from starlens.schema import DOCTORS, TableSpec
from starlens.sources.feeds import read_feed
from starlens.sources.warehouse import open_star_schema


def build_scd2_history(
    stored: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row per member version, valid for deliveries in [`valid_from`, `valid_until`).

    `valid_from` is null for the stored version and `valid_until` is null for the latest. Only a
    member's last valid record in each delivery is used, so a window partition has at most one row
    per delivery. A record with unchanged attributes does not create a new version. Empty strings
    and nulls compare equal because the source files cannot distinguish them.
    """
    valid_rows = validate_dimension_rows(feed, spec).filter("fault IS NULL")
    latest_per_delivery = last_per_key(
        valid_rows.selectExpr("delivery_no AS valid_from", "line_id", *spec.columns),
        [spec.key, "valid_from"],
        ["line_id"],
    )
    version_window = Window.partitionBy(spec.key).orderBy(asc_nulls_first("valid_from"))
    attribute_exprs = (
        f"nullif({f.name}, '')" if f.type == "string" else f.name
        for f in spec.fields[1:]
    )
    attributes = struct(*map(expr, attribute_exprs))
    return (
        stored.unionByName(latest_per_delivery, allowMissingColumns=True)
        .withColumn(
            "repeats", attributes.eqNullSafe(lag(attributes).over(version_window))
        )
        .filter("NOT repeats")
        .withColumn("valid_until", lead("valid_from").over(version_window))
        .select(*spec.columns, "valid_from", "valid_until")
    )


def doctor_dimension_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every version of each doctor, with the range of deliveries it was valid for."""
    stored = open_star_schema(spark, snapshot).doctors
    return build_scd2_history(stored, read_feed(spark, snapshot, DOCTORS), DOCTORS)
