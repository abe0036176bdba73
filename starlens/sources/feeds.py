"""Delivery folders of CSV files, and the feed tables that archive their raw lines.

An inbox contains one folder per delivery, each with one file per table:

    <inbox>/delivery_no=7/dim_doctor.csv

A feed is a Parquet table stored alongside a snapshot, with one row per delivered line: `line_id`,
which increases with the position in the file, `delivery_no`, and the raw field values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starlens.schema import TABLES, TableSpec
from starlens.session import map_concurrently
from starlens.sources.csv_files import write_csv
from starlens.sources.storage import Storage, new_scratch_path
from starlens.sources.warehouse import snapshot_path

DELIVERY_PREFIX = "delivery_no="

# Columns that sort lines in arrival order.
ARRIVAL_ORDER_COLUMNS = ("delivery_no", "line_id")


def delivered_columns(spec: TableSpec) -> list[str]:
    """Return the default column order of a delivery file: table order, with revenue last."""
    return sorted(spec.columns, key=lambda column: column == "revenue")


def delivery_folder(inbox: str, delivery_no: int | str) -> str:
    return f"{inbox}/{DELIVERY_PREFIX}{delivery_no}"


def parse_delivery_number(folder: str) -> int | None:
    """Return the delivery number in a folder name, or None if there is none."""
    match = re.search(rf"(?:^|/){DELIVERY_PREFIX}(-?\d+)/*$", folder)
    return int(match[1]) if match else None


def delivery_file_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.csv"


def list_deliveries(spark: SparkSession, inbox: str) -> dict[int, str]:
    """Map each delivery number in an inbox to its folder, in ascending order."""
    delivery_numbers = Storage(spark, inbox).numbered(inbox, DELIVERY_PREFIX)
    return {
        delivery_no: delivery_folder(inbox, delivery_no)
        for delivery_no in delivery_numbers
    }


def read_feed(spark: SparkSession, snapshot: str, spec: TableSpec) -> DataFrame:
    """Read a table's archived lines. IDs and keys are numeric; other fields are raw strings."""
    key_columns = {field.name for field in spec.fields if field.type == "bigint"}
    fields = (
        f"{c} {'bigint' if c in key_columns else 'string'}"
        for c in delivered_columns(spec)
    )
    schema = f"line_id bigint, delivery_no int, {', '.join(fields)}"
    return spark.read.schema(schema).parquet(snapshot_path(snapshot, spec.feed))


def iter_deliveries(feed_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the number and lines of each delivery in a feed, in ascending order."""
    for (delivery_no,) in sorted(feed_df.select("delivery_no").distinct().collect()):
        yield delivery_no, feed_df.filter(col("delivery_no") == delivery_no)


def restore_deliveries(
    spark: SparkSession, snapshot: str, specs: Sequence[TableSpec] = TABLES
) -> str:
    """Export the archived deliveries as CSV files to a new scratch inbox and return its path.

    Line order is preserved. A table with no lines in a delivery gets a header-only file.
    """
    root = new_scratch_path(spark, "deliveries")
    storage = Storage(spark, root)

    def write_feed(spec: TableSpec) -> dict[int, str]:
        lines_df = (
            read_feed(spark, snapshot, spec)
            .orderBy(*ARRIVAL_ORDER_COLUMNS)
            .drop("line_id")
        )
        write_csv(lines_df, f"{root}/{spec.feed}", ["delivery_no"])
        return list_deliveries(spark, f"{root}/{spec.feed}")

    folders_per_table = map_concurrently(spark, write_feed, specs)
    inbox = f"{root}/inbox"
    storage.make_folder(inbox)
    for delivery_no in set().union(*folders_per_table):
        for spec, folders in zip(specs, folders_per_table, strict=True):
            target = delivery_file_path(delivery_folder(inbox, delivery_no), spec)
            if delivery_no in folders:
                storage.move(folders[delivery_no], target)
            else:
                storage.write_text(target, ",".join(delivered_columns(spec)) + "\n")
    return inbox
