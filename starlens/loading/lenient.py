"""Lenient loading: append all valid new records and quarantine invalid ones individually.

No high-water mark is used, so late-arriving sales load too. A key is new if the table lacks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starlens.operators.lookups import MaterializedLookup
from starlens.operators.rows import first_per_key
from starlens.quality.constraints import validate_sales
from starlens.schema import TableSpec
from starlens.sources.csv_files import RAGGED_LINE
from starlens.sources.feeds import ARRIVAL_ORDER_COLUMNS
from starlens.sources.storage import materialize
from starlens.sources.tables import Table
from starlens.sources.warehouse import StarSchema, WarehouseTable


class Quarantine(Table):
    """A table of rejected records, with their raw field values and the rejection `reason`."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        string_columns = ", ".join(
            f"{name} string" for name in ("reason", *spec.columns, RAGGED_LINE)
        )
        super().__init__(
            spark, location, f"delivery_no int, line_id string, {string_columns}"
        )

    @staticmethod
    def entries(screened: DataFrame) -> DataFrame:
        """Return the records that failed validation, projected to the quarantine schema."""
        ragged_expr = (
            RAGGED_LINE if RAGGED_LINE in screened.columns else f"NULL AS {RAGGED_LINE}"
        )
        return screened.filter("fault IS NOT NULL").selectExpr(
            "delivery_no",
            "string(line_id) AS line_id",
            "fault AS reason",
            "raw.*",
            ragged_expr,
        )


def append_new(table: WarehouseTable, screened: DataFrame) -> int:
    """Append the first valid record for each new key and return the number of rows appended."""
    spec = table.spec
    valid_rows = screened.filter("fault IS NULL").select(
        *ARRIVAL_ORDER_COLUMNS, *spec.columns
    )
    new_rows = first_per_key(valid_rows, [spec.key], ARRIVAL_ORDER_COLUMNS).join(
        table.among(valid_rows), spec.key, "left_anti"
    )
    return table.append(new_rows.withColumnRenamed("delivery_no", "loaded_in"))


def load_valid_sales(
    table: WarehouseTable,
    feed: DataFrame,
    dimensions: StarSchema,
    quarantine: Quarantine,
) -> DataFrame:
    """Load numbered sales records and return each one's `outcome`, the first that applies of:

    no_id, already_stored, misfit, unknown_key, duplicate (an earlier record loaded the id), loaded.
    The no_id, misfit and unknown_key records are quarantined. Writes to both tables are idempotent.
    """
    validated = materialize(validate_sales(feed, dimensions))
    existing_ids = MaterializedLookup(
        table.among(validated).selectExpr("sale_id", "true AS stored")
    )
    valid_rows = validated.filter("fault IS NULL").select(
        "sale_id", *ARRIVAL_ORDER_COLUMNS
    )
    # Join back on arrival order rather than sale_id to avoid skew from heavily duplicated ids.
    first_rows = first_per_key(
        valid_rows, ["sale_id"], ARRIVAL_ORDER_COLUMNS
    ).selectExpr(*ARRIVAL_ORDER_COLUMNS, "true AS is_first")
    outcome_expr = """CASE WHEN fault = 'no_id' THEN fault
                      WHEN stored THEN 'already_stored'
                      ELSE coalesce(fault, if(is_first, 'loaded', 'duplicate')) END"""
    classified = materialize(
        existing_ids.join_to(validated, ["sale_id"], "line_id", "left")
        .join(first_rows, list(ARRIVAL_ORDER_COLUMNS), "left")
        .withColumn("outcome", expr(outcome_expr))
    )

    # Write the quarantine first: once an id is stored, a retry would not report its invalid rows.
    rejected = Quarantine.entries(classified.filter("outcome = fault"))
    quarantine.create().append(
        rejected.join(quarantine.read(), list(ARRIVAL_ORDER_COLUMNS), "left_anti")
    )
    table.append(
        classified.filter("outcome = 'loaded'").withColumnRenamed(
            "delivery_no", "loaded_in"
        )
    )
    return classified.select("line_id", "delivery_no", "sale_id", "outcome")
